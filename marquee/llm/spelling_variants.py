"""Spelling variants: words one edit apart, each led back to the common word it most likely stands for.

Words that differ by one inserted, deleted or replaced character agree before
and after it.  So each word is put into one block for every short window of it,
together with the words that have the same length (or one more or less) and are
equal outside that window.  All pairs of a block are compared densely, as rows
of a padded matrix of code points: two words are one edit apart exactly if their
common prefix and suffix together reach the longer one's length minus one.
Only letters within a window vary in a block, so blocks stay small however large
the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored

MIN_LENGTH = 7  # code points
MIN_COUNT = 2
TIMES_COMMONER = 10  # a form occurs at least so many times as often as its variant
_WINDOWS = 8  # at most, for a word; they are two characters or more
_CELLS = 1 << 21  # code points compared at a time


def _blocks(word: Column, length: Column) -> Column:
    """Blocks of a word: for each length that the longer word of a pair may have, one for every window.

    A block is the longer length, the place where its window starts and ends,
    and a hash of what stands around it.
    """
    def of(longer: Column) -> Column:
        width = F.greatest(F.lit(2), F.ceil(longer / _WINDOWS)).cast("int")

        def block(start: Column) -> Column:
            end = F.least(start + width, longer)
            around = F.xxhash64(F.substring(word, F.lit(1), start), F.substring(word, length - (longer - end) + 1, longer - end))
            return F.struct(longer.alias("longer"), start.alias("start"), end.alias("end"), around.alias("around"))

        return F.transform(F.sequence(F.lit(0), longer - 1, width), block)

    return F.concat(of(length), of(length + 1))


def _same_until(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of rows."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _near(words: np.ndarray, lengths: np.ndarray, i: np.ndarray, j: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Which pairs of rows ``(i, j)`` are one edit apart, each told by one block only."""
    longer = np.maximum(lengths[i], lengths[j])
    width = words.shape[1]
    prefix = np.minimum(_same_until(words[i], words[j]), longer)
    back = np.arange(width)
    from_end = [np.take_along_axis(words[k], np.maximum(lengths[k][:, None] - 1 - back, 0), axis=1)
                * (back < lengths[k][:, None]) for k in (i, j)]
    suffix = np.minimum(_same_until(*from_end), longer)
    edit = longer - 1 - suffix  # first place where the edit may be; several may do, as in "aab" and "ab"
    longest, start, end = block[i].T
    return (prefix < longer) & (prefix + suffix >= longer - 1) & (longer == longest) & (start <= edit) & (edit < end)


def near_pairs(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for each word and each other one that is one edit away, given distinct ``(word, n)``."""
    blocks = (words.select("word", "n", F.explode(_blocks(F.col("word"), F.length("word"))).alias("b"))
              .select("b.longer", "b.start", "b.end", "b.around", "word", "n")
              .repartition("longer", "start", "around").sortWithinPartitions("longer", "start", "around"))

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        block = np.column_stack([table.column(c).to_numpy() for c in ("longer", "start", "end")])
        around, names = table.column("around").to_numpy(), table.column("word").combine_chunks()
        changes = np.flatnonzero((around[1:] != around[:-1]) | (block[1:, :2] != block[:-1, :2]).any(axis=1)) + 1
        sizes = np.diff([0, *changes, len(around)])
        stop = np.repeat([*changes, len(around)], sizes)  # where each row's block ends
        alike = np.flatnonzero(np.repeat(sizes, sizes) > 1)
        if not len(alike):
            return
        lengths = pa.compute.utf8_length(names).to_numpy(zero_copy_only=False).astype(np.int64)
        found, width = [], int(lengths[alike].max())
        chunk = max(1, _CELLS // width)
        place = np.zeros(len(around), np.int64)
        place[alike] = np.arange(len(alike))
        points = np.array(names.take(pa.array(alike)).to_pylist(), f"<U{width}").view("<u4").reshape(-1, width)
        lengths, block = lengths[alike], block[alike]
        i, step = alike, 1
        while len(i := i[i + step < stop[i]]):
            for at in range(0, len(i), chunk):
                a, b = i[at: at + chunk], i[at: at + chunk] + step
                near = _near(points, lengths, place[a], place[b], block)
                found.append((a[near], b[near]))
            step += 1
        a, b = (np.concatenate(side) for side in zip(*found))
        if len(a):
            one, other = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
            yield pa.RecordBatch.from_arrays([names.take(one), names.take(other), table.column("n").combine_chunks().take(other)],
                                             ["word", "near", "near_n"])

    def blockwise(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare batch after batch; the last block of each waits for the next one, which may hold more of it."""
        waiting: list[pa.RecordBatch] = []
        for table in tables:
            keys = [table.column(c).to_numpy() for c in ("longer", "start", "around")]
            last = int(np.logical_and.reduce([k == k[-1] for k in keys])[::-1].argmin()) if len(table) else 0
            last = last or len(table)  # rows of the batch's last block
            if last < len(table):
                yield from compare(pa.Table.from_batches([*waiting, table.slice(0, len(table) - last)]))
                waiting = []
            waiting.append(table.slice(len(table) - last))
        if waiting:
            yield from compare(pa.Table.from_batches(waiting))

    return blocks.mapInArrow(blockwise, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``(word, form)`` ends.  Each step doubles how far a word has gone."""
    reached = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while reached.filter("moved").limit(1).count():
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = stored(reached.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
    return reached.select("word", "root")


def spelling_variants(words: DataFrame, word_column: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      times: int = TIMES_COMMONER) -> DataFrame:
    """Group the words of a corpus, given one row per occurrence, by the word they are variants of.

    One row per distinct word of at least ``min_length`` code points that
    occurs at least ``min_count`` times: ``word``, its ``form`` (the commonest
    word one edit away, the first in code-point order among equals, if it is at
    least ``times`` as common; else null), ``root`` (the last of its form, that
    form's form and so on; itself without one), ``n``, ``n_near`` (words one
    edit away) and ``form_n``.  Null and empty words count for nothing; an
    empty table gives an empty result.
    """
    word = F.col(word_column).alias("word")
    counted = stored(words.select(word).filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                     .filter(F.col("n") >= min_count))
    best = (near_pairs(counted).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")))
    judged = stored(counted.join(best, "word", "left").withColumn("best", F.when(-F.col("best.n") >= times * F.col("n"), F.col("best")))
                    .select("word", F.col("best.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                            (-F.col("best.n")).alias("form_n")))
    roots = _roots(judged.filter("form IS NOT NULL"))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
