"""Size checks that guard broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows below which a dimension-like side is shipped to every task.  The
# check runs a LIMIT job, which stops as soon as the bound is passed, so it
# costs little even when the side turns out to be large.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[bool, DataFrame]:
    """(is_small, df) with a broadcast hint only when df has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and the join planner
    falls back to a shuffle join.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return small, (F.broadcast(df) if small else df)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (reliable checkpoint in spark.checkpoint.dir).

    Used where a result feeds several later jobs or an iterative loop, so
    it is neither recomputed nor carried as an ever-growing plan.
    """
    from marquee.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
