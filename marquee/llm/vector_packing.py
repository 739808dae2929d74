"""Vector bin packing: training examples placed under limits on tokens, segments and loss-bearing tokens at once.

A sequence has three kinds of room: tokens, segments (examples side by side)
and tokens that bear loss.  The next example is the one whose direction has the
largest dot product with the room left: it asks for the kinds of room in the
proportion in which they are left.  Kinds that the waiting examples will run
short of weigh more.

Every task packs what it reads, some half a million tokens at a time, and carries the
rest over.  Nothing is shuffled, and a sequence never waits for another task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.hashing import batches
from marquee.llm.tables import read, tokenizer_file
from marquee.llm.word_tokens import WordTokenizer

END_OF_EXAMPLE = 1  # id that closes every example
SLIVER = 64  # a cut leaves no piece shorter than this where a longer example is at hand
_WAITING = 1 << 19  # tokens gathered before packing starts

_PACKED = ("doc_id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, "
           "sequence_id long, offset long")


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss: int = 2048


class Piece(NamedTuple):
    """Tokens ``start`` up to ``start + length`` of an example; the last ``loss`` of them bear loss."""

    example: int
    start: int
    length: int
    loss: int

    def cut(self, head: int) -> tuple[Piece, Piece]:
        """The first ``head`` tokens, and the others."""
        free = self.length - self.loss
        return (self._replace(length=head, loss=max(0, head - free)),
                Piece(self.example, self.start + head, self.length - head, min(self.loss, self.length - head)))


class Waiting:
    """Pieces not yet placed, with their demands as one matrix: a row each for tokens, segments and loss."""

    def __init__(self, limits: Limits, pieces: list[Piece] = ()):
        self.limits = np.array(limits, float)
        self.pieces: list[Piece | None] = []
        self.demand = np.full((3, max(16, 2 * len(pieces))), np.inf)  # a place without a piece never fits
        self.total = np.zeros(3)
        for piece in pieces:
            self.put(piece)

    def take(self, at: int) -> Piece:
        piece, self.pieces[at] = self.pieces[at], None
        self.total -= self.demand[:, at]
        self.demand[:, at] = np.inf
        return piece

    def put(self, piece: Piece) -> None:
        if len(self.pieces) == self.demand.shape[1]:
            self.__init__(self.limits, self.left())
        self.demand[:, len(self.pieces)] = piece.length, 1, piece.loss
        self.total += self.demand[:, len(self.pieces)]
        self.pieces.append(piece)

    def left(self) -> list[Piece]:
        return [p for p in self.pieces if p]

    def best(self, among: np.ndarray, room: list[float]) -> int:
        """Which of these places has the piece whose direction fits the room best."""
        scarce = self.total / self.limits
        share = self.demand[:, among] / self.limits[:, None]
        worth = (scarce / scarce.max()) ** 4 * room / self.limits
        return int(((worth @ share) / np.sqrt((share * share).sum(axis=0))).argmax())


def _next(waiting: Waiting, room: list[float], cut: bool, empty: bool) -> Piece | None:
    """The piece to place next: whole if one fits well, else a head cut to fill the sequence."""
    tokens, _, loss = waiting.demand[:, : len(waiting.pieces)]
    fitting = np.flatnonzero((tokens <= room[0]) & (loss <= room[2]))
    if len(fitting):
        best = int(fitting[waiting.best(fitting, room)])
        gap = room[0] - tokens[best]
        if not cut or gap == 0 or gap >= SLIVER:
            return waiting.take(best)
    elif not cut and not empty:
        return None
    # How many tokens of each longer piece the room holds; the tail should be no sliver either.
    longer = np.flatnonzero((tokens < np.inf) & ((tokens > room[0]) | (loss > room[2])))
    heads = np.minimum(room[0], tokens[longer] - loss[longer] + room[2])
    roomy = tokens[longer] - heads >= SLIVER
    if len(fitting) and not roomy.any():
        return waiting.take(best)
    usable = (heads >= 1) & (roomy | ~roomy.any())
    longer, heads = longer[usable], heads[usable]
    if not len(longer):
        return None
    at = waiting.best(longer, room)
    head, tail = waiting.take(int(longer[at])).cut(int(heads[at]))
    waiting.put(tail)
    return head


def pack_pieces(waiting: Waiting, cut: bool = True, keep: int = 0) -> Iterator[list[Piece]]:
    """Sequences of pieces, until at most ``keep`` tokens wait.

    With ``cut``, examples may be cut anywhere, and a sequence that can't be
    filled (too many segments or loss tokens, or nothing left) is closed at the
    largest power of two it reaches, a size that trainers take without padding;
    what lies beyond waits again.  Without it only examples beyond a limit are cut.
    """
    while waiting.total[0] > keep:
        room, chosen = waiting.limits.tolist(), []
        while room[0] and room[1] and (piece := _next(waiting, room, cut, not chosen)):
            chosen.append(piece)
            room = [room[0] - piece.length, room[1] - 1, room[2] - piece.loss]
        over = 0
        if cut and room[0]:
            total = int(waiting.limits[0] - room[0])
            over = total - (1 << total.bit_length() - 1)
        while over:
            piece = chosen.pop()
            if piece.length > over:
                kept, piece = piece.cut(piece.length - over)
                chosen.append(kept)
            over -= piece.length
            waiting.put(piece)
        yield chosen


def pack_examples(examples: DataFrame, tokenizer: str, limits: Limits = Limits(), cut: bool = True,
                  id_column: str = "doc_id", text_column: str = "text", prompt_column: str | None = None) -> DataFrame:
    """Tokenize examples and pack them: one row per piece, with its ids, sequence and place there.

    An example's ids are those of its prompt (if ``prompt_column`` is given),
    its text and a closing id; all but the prompt's bear loss.  Null and empty
    texts have no ids but the closing one, repeated rows are packed as often as
    they occur, rows without an id keep a null ``doc_id``, and an empty table
    gives an empty result.  ``ids`` holds 32-bit little-endian numbers.
    Sequences fill gaplessly from offset 0.  Tasks name their sequences by
    their own number, so a repeated task gives the same names.
    """
    def pack(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        end = np.array([END_OF_EXAMPLE], "<u4")
        held: dict[int, tuple[int | None, np.ndarray]] = {}  # document id and token ids by example
        waiting, count, sequence = Waiting(limits), 0, TaskContext.get().partitionId() << 32

        def place(keep: int) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, sequence
            rows = []
            for chosen in pack_pieces(waiting, cut, keep):
                offset = 0
                for p in chosen:
                    doc_id, ids = held[p.example]
                    rows.append((doc_id, p.start, p.length, ids[p.start: p.start + p.length].tobytes(), len(ids), p.loss,
                                 sequence, offset))
                    offset += p.length
                sequence += 1
            left = waiting.left()
            waiting = Waiting(limits, left)
            for example in held.keys() - {p.example for p in left}:
                del held[example]
            if rows:
                kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 [c.split()[0] for c in _PACKED.split(", ")])

        for table in tables:
            row = 0
            for texts in batches(table.column(1)):
                found, ends = words.encode_batch(texts)
                if prompt_column:
                    asked, asked_ends = words.encode_batch(table.column(2).slice(row, len(texts)))
                for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                    prompt = asked[asked_ends[i]: asked_ends[i + 1]] if prompt_column else end[:0]
                    ids = np.concatenate([prompt, found[a:b], end])
                    held[count] = table.column(0)[row + i].as_py(), ids
                    waiting.put(Piece(count, 0, len(ids), len(ids) - len(prompt)))
                    count += 1
                row += len(texts)
                if waiting.total[0] >= _WAITING:
                    yield from place(_WAITING // 8)
        yield from place(0)

    columns = [F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")]
    if prompt_column:
        columns.append(F.col(prompt_column).alias("prompt"))
    return examples.select(*columns).mapInArrow(pack, _PACKED)


def packed_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of 2048 tokens for all documents of a corpus folder, with a checksum of every piece."""
    packed = pack_examples(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "loss_tokens")
