"""Prefix trie of conversations: every distinct beginning that conversations share, and what sharing it saves.

Turns lie in positional columns, ``WIDTH`` to a row, and one SQL ROLLUP over
these columns aggregates all prefixes together; grouping_id tells how long each
prefix is.  A longer conversation goes on in further rows, keyed by the node
that its earlier rows lead to, so the same rollup serves every depth.  A second
rollup adds up subtrees within a row's columns, and pointer doubling over the
nodes at which rows end carries the sums across rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored

WIDTH = 8  # positional columns
_SPAN = 1 << 10  # turn numbers ranked together
_IDS = 1 << 8  # conversation ids written out together
_TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
_ROOT = "named_struct('a', 0L, 'b', 0L)"


def in_order(turns: DataFrame, *ties: str) -> DataFrame:
    """Add ``position`` (from 1) to the turns of every ``conv_id``: by ``turn``, null first, then ``ties``.

    Ranks are taken over short spans of turn numbers and moved by the number of
    turns before, so a conversation of any length is spread over many tasks.
    """
    spans = turns.withColumn("_span", F.coalesce(F.shiftright("turn", _SPAN.bit_length() - 1), F.lit(-(1 << 62))))
    before = Window.partitionBy("conv_id").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    counts = (spans.groupBy("conv_id", "_span").agg(F.count("*").alias("_n"))
              .select("conv_id", "_span", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    rank = F.row_number().over(Window.partitionBy("conv_id", "_span").orderBy(F.col("turn").asc_nulls_first(), *ties))
    return (spans.withColumn("_rank", rank).join(counts, ["conv_id", "_span"])
            .withColumn("position", F.col("_before") + F.col("_rank")).drop("_span", "_rank", "_before"))


def _hash(side: str, position: str, turn: str) -> str:
    """One of two hashes of a turn at its place; a prefix is named by the exclusive or of its turns' hashes."""
    return f"xxhash64('{side}', {position}, {turn})"


def _columns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and ``WIDTH`` turns of it, with the node they start from and its depth."""
    # Every conversation has a first row, if only an empty one.
    turns = turns.unionByName(conversations.withColumn("position", F.lit(1).cast("long")), allowMissingColumns=True)
    hashes = [F.bit_xor(F.expr(f"IF(t IS NOT NULL, {_hash(side, 'position', 't')}, 0)")).alias(side) for side in "ab"]
    slot = (F.col("position") - 1) % WIDTH
    rows = (turns.withColumn("slot", slot).withColumn("base", F.col("position") - 1 - slot)
            .groupBy("conv_id", "base").agg(*hashes, *(F.expr(f"max(IF(slot = {i}, t, NULL))").alias(name) for i, name in enumerate(_TURNS))))
    before = Window.partitionBy("conv_id").orderBy("base").rowsBetween(Window.unboundedPreceding, -1)
    start = F.struct(*(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in "ab"))
    end = F.struct(*(F.coalesce(F.bit_xor(c).over(Window.partitionBy("conv_id")), F.lit(0)).alias(c) for c in "ab"))
    return rows.select("conv_id", "base", start.alias("start"), end.alias("end"), *_TURNS)


def _levels(rows: DataFrame, sums: str) -> DataFrame:
    """``sums`` for every prefix of the positional columns: ``level`` of them, after ``start``."""
    names = ", ".join(_TURNS)
    found = rows.sparkSession.sql(
        f"SELECT base, start, {names}, {WIDTH} - bit_count(grouping_id()) AS level, {sums} "
        f"FROM {{rows}} GROUP BY base, start, ROLLUP({names})", rows=rows)
    last = F.expr(f"IF(level = 0, NULL, element_at(array({names}), level))")
    # A null in the last column stands for conversations that ended before; level 0 repeats the row before, but for the root.
    return found.withColumn("last", last).filter("last IS NOT NULL OR (level = 0 AND base = 0)")


def _node(upto: str) -> Column:
    """Name of the node that the first ``upto`` positional columns lead to."""
    sides = (" ^ ".join([f"start.{side}", *(f"IF({i} <= {upto}, {_hash(side, f'base + {i}', name)}, 0)" for i, name in enumerate(_TURNS, 1))])
             for side in "ab")
    return F.expr("named_struct('a', {}, 'b', {})".format(*sides))


def _below(nodes: DataFrame) -> DataFrame:
    """For the nodes at which a row's columns end: sums over all that lies deeper, by pointer doubling.

    Each step adds what the nodes within reach have gathered and doubles the
    reach, so there are as many steps as the number of rows of the longest
    conversation has binary digits.
    """
    own = nodes.filter("depth > 0").groupBy("start").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"))
    ends = nodes.filter(f"level = {WIDTH}").select("node", F.col("start").alias("up"))
    state = stored(ends.join(own.withColumnRenamed("start", "node"), "node", "left").na.fill(0, ["leaves", "saved"])
                   .withColumn("up", F.when(F.expr(f"up != {_ROOT}"), F.col("up"))))
    while state.filter("up IS NOT NULL").limit(1).count():
        gained = (state.filter("up IS NOT NULL").groupBy(F.col("up").alias("node"))
                  .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
        above = state.select(F.col("node").alias("up"), F.col("up").alias("upper"))
        state = stored(state.join(gained, "node", "left").join(above, "up", "left")
                       .select("node", F.col("upper").alias("up"),
                               (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                               (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")))
    return state.select("node", F.col("leaves").alias("deeper_leaves"), F.col("saved").alias("deeper_saved"))


def ends_digest(ends: DataFrame) -> DataFrame:
    """``(end, ends_sha256)``: SHA-256 of each group's decimal ``conv_id`` in rising order, comma-joined.

    Ids are sorted and written out in spans of their range, in many tasks; only
    the hash itself, which has to read a group from end to end, runs in one,
    and holds no more of it than a batch.
    """
    texts = (ends.groupBy("end", F.shiftright("conv_id", _IDS.bit_length() - 1).alias("span"))
             .agg(F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))
             .repartition("end").sortWithinPartitions("end", "span").select("end.a", "end.b", "ids"))

    def digest(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for table in tables:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in table.columns)):
                if (a, b) == current:
                    state.update(b"," + ids.encode())
                else:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "ends_sha256"])
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*current, state.hexdigest())], ["a", "b", "ends_sha256"])

    return texts.mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("end"), "ends_sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, the root being the empty one.

    ``turns`` has conv_id, turn, role and text.  Turns follow ``turn``, null
    first, equal ones in an arbitrary but fixed order; repeated rows are turns of
    their own, a null role or text is an empty one, and rows without a
    ``conv_id`` belong to no conversation.  ``conversations`` may name further
    ``conv_id`` without turns.  An empty table has no nodes.

    conv_id
        smallest conversation that starts with the sequence; with ``depth``, it names the node
    parent_conv_id
        that of the sequence without its last turn, null for the root
    n_convs, n_children, n_leaves
        conversations that start so, next turns, and childless nodes from here on
    saved_tokens
        characters that need not be stored or read again when conversations share their turns from here on
    ends_sha256
        digest of the conversations that end here
    """
    text = F.coalesce("text", F.lit(""))
    known = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.concat_ws(":", F.length(text), F.md5(F.to_json(F.struct(F.coalesce("role", F.lit("")).alias("r"), text.alias("t"))))).alias("t"))
    named = known if conversations is None else conversations.filter("conv_id IS NOT NULL")
    rows = stored(_columns(in_order(known, "t"), named.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()))

    counted = _levels(rows, "min(conv_id) AS conv_id, count(*) AS n_convs")
    chars = F.coalesce(F.substring_index("last", ":", 1).cast("long"), F.lit(0))
    nodes = stored(counted.select(
        "conv_id", "n_convs", "base", "start", "level", *_TURNS, (F.col("base") + F.col("level")).alias("depth"),
        _node("level").alias("node"), F.when(F.col("last").isNotNull(), _node("level - 1")).alias("parent"),
        ((F.col("n_convs") - 1) * chars).alias("saved")))
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").na.fill(0, ["n_children"])
                   .withColumn("leaf", (F.col("n_children") == 0).cast("long")))

    deeper = _below(nodes)
    totals = _levels(
        nodes.join(deeper, "node", "left").na.fill(0, ["deeper_leaves", "deeper_saved"]),
        "min(depth) AS depth, min(conv_id) AS conv_id, sum(leaf + deeper_leaves) AS n_leaves, sum(saved + deeper_saved) AS saved_tokens")
    ends = rows.filter("base = 0").select("conv_id", "end")
    digests = ends_digest(ends).withColumnRenamed("end", "node")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals.select("conv_id", "depth", "n_leaves", "saved_tokens"), ["conv_id", "depth"])
            .join(parents, "parent", "left").join(digests, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
