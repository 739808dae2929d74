import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from marquee.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=4)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows, and columns whose names the operators use themselves."""
    long = "the same few words again " * 3000
    rows = [(1, "A plain text of a few words.", "a"), (2, None, "b"), (3, "", None), (4, " \n\t ", "c"), (5, long, "d"),
            (6, "A plain text of a few words.", "e"), (6, "A plain text of a few words.", "e"), (None, "no id here", "f"),
            (8, "x" * 5000, "g"), (9, "Zürich 中文 🙂 \0 <|endoftext|>", "h")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").selectExpr(
        "*", "score as key", "score as fp", "score as length", "score as kept", "score as component_id", "score as toxic")
