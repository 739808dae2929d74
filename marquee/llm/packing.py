"""Best-fit packing: documents placed whole into as few fixed-length token sequences as possible.

Documents of equal length are interchangeable, so the packing works on runs: a
row stands for all pieces of one length, or for all sequences with one free
gap.  There are never more runs than lengths, however many documents there
are.  The packing itself is bulk-synchronous.  In each superstep

1. runs of documents and of gaps are sorted into ranges of size,
2. every range is swept from its longest document down, each document taking
   the smallest gap that holds it (its successor among the gaps),
3. where more documents than gaps meet, the lowest ranks win and the others
   stay for the next superstep,
4. the gaps are updated, and the ranges widened, until one range is left, in
   which documents without a gap open new sequences.

Ranks are then turned back into documents with a join.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.hashing import batches
from marquee.llm.tables import read, stored, tokenizer_file
from marquee.llm.word_tokens import WordTokenizer

CAPACITY = 4096  # tokens in a sequence
END_OF_DOCUMENT = 1  # id that closes every document
_BUCKETS = 64  # parts in which the documents of one length are ranked

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: kind D: documents of one length, from rank `first`; G: sequences from id `first` with `size` tokens free;
#: P: documents of length `size` from rank `rank`, `per` of them side by side in each sequence from `first`.
_RUNS = "kind string, size long, first long, n long, rank long, per long, offset long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token counts and checksums of every document, cut into pieces of ``capacity`` where it is longer.

    One row per piece; a null or empty text is the closing id alone.
    """
    def pieces(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for table in tables:
            row = 0
            for texts in batches(table.column(1)):
                ids, offsets = words.encode_batch(texts)
                found = []
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    data = ids[a:b].tobytes() + end
                    for k, at in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[at: at + 4 * capacity]
                        found.append((row + i, k, at // 4, len(part) // 4, zlib.crc32(part)))
                rows, *rest = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [table.column(0).take(pa.array(rows)), pa.array(rest[0], pa.int32()),
                     *(pa.array(c, pa.int64()) for c in rest[1:])],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
                row += len(texts)

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(pieces, _PIECES)


def _sweep(capacity: int, opens: bool):
    """Best fit over the runs of one size range, from the longest documents down."""
    def sweep(runs: pd.DataFrame) -> pd.DataFrame:
        rows = list(runs.itertuples(index=False))
        gaps = sorted((r.size, r.first, r.n) for r in rows if r.kind == "G")
        out = []

        def place(length: int, rank: int, room: int, sequence: int, n: int, per: int) -> None:
            out.append(("P", length, sequence, n, rank, per, capacity - room))
            if room > per * length:
                insort(gaps, (room - per * length, sequence, n))

        for doc in sorted((r for r in rows if r.kind == "D"), key=lambda r: -r.size):
            length, rank, left = doc.size, doc.first, doc.n
            while left:
                at = bisect_left(gaps, (length,))
                if at < len(gaps):
                    room, sequence, n = gaps.pop(at)
                elif opens or 2 * length > capacity:  # no two such documents share a sequence
                    # Ranks are used once, so length and rank name a new sequence.
                    room, sequence, n = capacity, length << 40 | rank, -(-left // (capacity // length))
                else:
                    out.append(("D", length, rank, left, 0, 0, 0))
                    break
                per = min(room // length, left)
                full = min(n, left // per)
                if full < n:
                    insort(gaps, (room, sequence + full, n - full))
                place(length, rank, room, sequence, full, per)
                rank, left = rank + full * per, left - full * per
        out += [("G", room, sequence, n, 0, 0, 0) for room, sequence, n in gaps]
        return pd.DataFrame(out, columns=["kind", "size", "first", "n", "rank", "per", "offset"])

    return sweep


def place_runs(lengths: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Placements of all documents, given ``(length, n)``: runs of kind P."""
    state = lengths.select(F.lit("D").alias("kind"), F.col("length").alias("size"), F.lit(0).cast("long").alias("first"),
                           F.col("n").cast("long").alias("n"), *(F.lit(0).cast("long").alias(c) for c in ("rank", "per", "offset")))
    placed = None
    width = max(1, capacity // 64)
    while True:
        last = width > capacity
        swept = stored(state.groupBy((F.col("size") / width).cast("long").alias("range"))
                       .applyInPandas(_sweep(capacity, last), _RUNS))
        found = swept.filter("kind = 'P'")
        placed = found if placed is None else placed.unionByName(found)
        if last:
            return placed
        state = swept.filter("kind != 'P'")
        width *= 8 if width * 8 <= capacity else capacity + 1


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Sequences are filled without gaps from offset 0.  Repeated rows are packed
    as often as they occur.  An empty table gives an empty result.
    """
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(_BUCKETS)))
    counts = stored(bucketed.groupBy("length", "_bucket").agg(F.count("*").alias("_n")))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (bucketed.withColumn("_row", F.row_number().over(order) - 1)
              .join(starts, ["length", "_bucket"])
              .withColumn("_rank", F.col("_start") + F.col("_row")))
    placed = place_runs(counts.groupBy("length").agg(F.sum("_n").alias("n")), capacity)
    # A few runs for each length up to the capacity, whatever the number of documents.
    runs = F.broadcast(placed.select(F.col("size").alias("_size"), F.col("first").alias("_first"), "n", "rank", "per",
                                     F.col("offset").alias("_offset")))
    inside = F.col("_rank") - F.col("rank")
    return (ranked.join(runs, (F.col("length") == F.col("_size")) & (inside >= 0) & (inside < F.col("n") * F.col("per")))
            .select(*pieces.columns,
                    (F.col("_first") + F.floor(inside / F.col("per"))).alias("sequence_id"),
                    (F.col("_offset") + inside % F.col("per") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them: one row per piece, with its sequence and place there."""
    return pack(stored(token_pieces(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), capacity)), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 4096 tokens for all documents of a corpus folder."""
    return pack_documents(read(spark, folder, "documents"))
