"""SentencePiece encoding and decoding of documents of any length, with a max-plus scan over giant ones.

A document longer than a part is cut up and encoded by many tasks.  A cut in
front of a space is harmless, as no piece goes on past one.  Text without
spaces has to be cut inside a piece, and which piece that is depends on all the
text before.  There every part yields a transfer matrix: its entry for a pair
of boundary states is 0 if pieces can lead from one to the other and minus
infinity if not.  Max-plus products of the matrices, which may be grouped in any
way, give the state at every boundary, and each part then traces its own pieces
back alone.

What makes this exact is a property of byte-pair merges: a row of pieces is the
encoding of its text if and only if every two neighbours are the encoding of
theirs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece as spm
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from marquee.llm.tables import read, stored, tokenizer_file

PART = 1 << 16  # characters of a giant document that one task encodes at a time
_SPACE = "▁"  # stands for a space in pieces

State = tuple[int, str]  # a piece and where it ends, counted back from a boundary


class Pieces:
    """A byte-pair SentencePiece model that leaves white space as it is."""

    def __init__(self, path: str):
        self.model = spm.SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            spec.ParseFromString(f.read())
        norm = spec.normalizer_spec
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or norm.remove_extra_whitespaces or norm.precompiled_charsmap \
                or not norm.add_dummy_prefix:
            raise ValueError(f"{path}: not a byte-pair model that keeps its text and starts it with a space")
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == p.NORMAL}
        self.longest = max(map(len, self.ids))
        self.bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else b"" if p.type == p.CONTROL
                      else p.piece.replace(_SPACE, " ").encode() for p in spec.pieces]
        norm.add_dummy_prefix = False
        self.inner = spm.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.fits = lru_cache(1 << 18)(self._fits)

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)

    def decode(self, ids: list[int]) -> str:
        """The text of an encoding, without the space put in front."""
        return b"".join(map(self.bytes.__getitem__, ids))[1:].decode("utf-8", "replace")

    def _fits(self, a: str, b: str) -> bool:
        """Whether two pieces stay apart when they are neighbours."""
        if a not in self.ids or b not in self.ids:
            return True  # a character without a piece is never merged
        return self.inner.encode(a + b) == [self.ids[a], self.ids[b]]

    def ending(self, text: str, end: int) -> list[str]:
        """All pieces that end at ``end``; a character without a piece stands for itself."""
        found = [text[i:end] for i in range(max(0, end - self.longest), end) if text[i:end] in self.ids]
        return found if text[end - 1] in self.ids else [*found, text[end - 1]]

    def states(self, before: str) -> list[State]:
        """Possible boundary states after ``before``, the text in front of a boundary."""
        return [(len(before) - end, piece) for end in range(max(1, len(before) - self.longest + 1), len(before) + 1)
                for piece in self.ending(before, end)]

    def paths(self, before: str, text: str, starts: list[State]) -> list[dict[str, tuple[int, str | None]]]:
        """Pieces that paths from ``starts`` reach, by the place where they end, in ``before + text``.

        With each piece comes a bit mask of the starts that lead to it and the piece before it.
        """
        whole, edge = before + text, len(before)
        reached: list[dict] = [{} for _ in range(len(whole) + 1)]
        for k, (back, piece) in enumerate(starts):
            reached[edge - back][piece] = (1 << k, None)
        for end in range(edge + 1, len(whole) + 1):
            for piece in self.ending(whole, end):
                mask, last = 0, None
                for previous, (bits, _) in reached[end - len(piece)].items():
                    if bits and (previous == "" or self.fits(previous, piece)):
                        mask, last = mask | bits, previous
                if mask:
                    reached[end][piece] = (mask, last)
        return reached

    def transfer(self, before: str, text: str, starts: list[State], ends: list[State]) -> np.ndarray:
        """Max-plus transfer matrix from the states in front of ``text`` to those after it."""
        reached, size = self.paths(before, text, starts), len(before) + len(text)
        matrix = np.full((len(starts), len(ends)), -np.inf)
        for j, (back, piece) in enumerate(ends):
            mask = reached[size - back].get(piece, (0, None))[0]
            matrix[[k for k in range(len(starts)) if mask >> k & 1], j] = 0
        return matrix

    def trace(self, before: str, text: str, start: State, end: State) -> list[int]:
        """Ids of the pieces after ``start`` up to and with ``end``."""
        reached = self.paths(before, text, [start])
        place, piece, found = len(before) + len(text) - end[0], end[1], []
        while piece is not None and (place, piece) != (len(before) - start[0], start[1]):
            found.append(piece)
            place, piece = place - len(piece), reached[place][piece][1]
        return [i for p in reversed(found) for i in ([self.ids[p]] if p in self.ids else self.inner.encode(p))]


def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Max-plus product of two transfer matrices."""
    return (first[:, :, None] + second[None, :, :]).max(axis=1)


#: Where a text begins, nothing is in front.
_START: list[State] = [(0, "")]


def cut(text: str, size: int) -> list[tuple[str, str, bool, bool]]:
    """Parts ``(context, text, open_left, open_right)`` of a giant text, with spaces as in pieces.

    A part ends in front of a space if it has one; else it is open there.
    """
    text = _SPACE + text.replace(" ", _SPACE)
    parts, start, open_left = [], 0, False
    while start < len(text):
        end, open_right = min(len(text), start + size), False
        if end < len(text):
            at = end
            while at > start and not (text[at] == _SPACE and text[at - 1] != _SPACE):
                at = text.rfind(_SPACE, start, at)
            end, open_right = (at, False) if at > start else (end, True)
        parts.append((text[max(0, start - 64): start] if open_left else "", text[start:end], open_left, open_right))
        start, open_left = end, open_right
    return parts


def _head(text: str) -> int:
    """Where the first stretch of a part ends: in front of the first space after other text."""
    at = text.find(_SPACE, 1)
    while at > 0 and text[at - 1] == _SPACE:
        at = text.find(_SPACE, at + 1)
    return at if at > 0 else len(text)


def _edges(pieces: Pieces, context: str, text: str, open_left: bool, open_right: bool) -> tuple[str, list[State], list[State]]:
    """The stretch of a part that hangs together with its neighbours, and the states on both sides."""
    stretch = text if open_right else text[: _head(text)]
    starts = pieces.states(context) if open_left else _START
    if open_right:
        return stretch, starts, pieces.states((context + stretch)[-64:])
    return stretch, starts, [(0, p) for p in pieces.ending(context + stretch, len(context + stretch))]


def encode_giants(docs: DataFrame, model: str, part: int = PART) -> DataFrame:
    """``(doc_id, ids)`` of documents that are too long for one task each; texts must not be null."""
    def cut_up(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            for key, text in zip(table["row"], table["text"]):
                for i, row in enumerate(cut(text, part)):
                    yield pd.DataFrame([(key, i, *row)], columns=["row", "part", "context", "text", "open_left", "open_right"])

    def transfers(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = loaded(model)
        for table in tables:
            rows = []
            for r in table.itertuples():
                stretch, starts, ends = _edges(pieces, r.context, r.text, r.open_left, r.open_right)
                matrix = pieces.transfer(r.context, stretch, starts, ends)
                rows.append((r.row, r.part, r.open_left, len(starts), np.isfinite(matrix).tobytes()))
            yield pd.DataFrame(rows, columns=["row", "part", "open_left", "n_starts", "matrix"])

    def scan(table: pd.DataFrame) -> pd.DataFrame:
        """States at all boundaries of a document: the products up to each, then back from the end."""
        rows, reached = [], []
        for r in table.sort_values("part").itertuples():
            matrix = np.where(np.frombuffer(r.matrix, bool).reshape(r.n_starts, -1), 0.0, -np.inf)
            before = reached[-1][2] if r.open_left else np.zeros((1, 1))
            reached.append((r, matrix, compose(before, matrix)))
        leave = None
        for r, matrix, after in reversed(reached):
            leave = int(after[0].argmax()) if leave is None else leave
            before = reached[len(reached) - len(rows) - 2][2][0] if r.open_left else np.zeros(1)
            enter = int((before + matrix[:, leave]).argmax())
            rows.append((r.row, r.part, enter, leave))
            leave = enter if r.open_left else None
        return pd.DataFrame(rows, columns=["row", "part", "enter", "leave"])

    def trace(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = loaded(model)
        for table in tables:
            rows = []
            for r in table.itertuples():
                if pd.isna(r.enter):  # closed on both sides
                    ids = pieces.inner.encode(r.text)
                else:
                    stretch, starts, ends = _edges(pieces, r.context, r.text, r.open_left, r.open_right)
                    ids = pieces.trace(r.context, stretch, starts[int(r.enter)], ends[int(r.leave)])
                    ids += pieces.inner.encode(r.text[len(stretch):])
                rows.append((r.row, r.part, ids))
            yield pd.DataFrame(rows, columns=["row", "part", "ids"])

    # Stored before they are cut up, so that a repeated task finds every row under the same number.
    giants = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))
    parts = stored(giants.select("row", "text").mapInPandas(
        cut_up, "row long, part int, context string, text string, open_left boolean, open_right boolean").repartition("row", "part"))
    matrices = parts.filter("open_left or open_right").mapInPandas(
        transfers, "row long, part int, open_left boolean, n_starts int, matrix binary")
    states = matrices.groupBy("row").applyInPandas(scan, "row long, part int, enter int, leave int")
    traced = parts.join(states, ["row", "part"], "left").mapInPandas(trace, "row long, part int, ids array<int>")
    whole = traced.groupBy("row").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("part", "ids"))), lambda p: p["ids"])).alias("ids"))
    return giants.select("row", "doc_id").join(whole, "row").select("doc_id", "ids")


@lru_cache(1)
def loaded(path: str) -> Pieces:
    """The model of a file, kept by each worker from batch to batch."""
    return Pieces(path)


def encode(text: Column, model: str) -> Column:
    """Piece ids of each text; none for a null or empty one."""
    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        pieces = loaded(model)
        # As arrays: a list takes eight times the memory.
        return pd.Series([np.array(pieces.encode(t) if t else [], np.int32) for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, model: str) -> Column:
    """The text that piece ids stand for, exactly as it was encoded."""
    @F.pandas_udf("string")
    def text(lists: pd.Series) -> pd.Series:
        pieces = loaded(model)
        return pd.Series([None if x is None else pieces.decode(x) for x in lists], dtype=object)

    return text(ids)


def describe(ids: Column, model: str) -> Column:
    """``(n_pieces, ids_crc32, decoded_sha256)`` of piece ids; the last one is that of their text.

    Applied straight to encoded text, it runs in the same Python worker, and
    the ids never leave it.
    """
    @F.pandas_udf("n_pieces long, ids_crc32 long, decoded_sha256 string")
    def digests(lists: pd.Series) -> pd.DataFrame:
        pieces = loaded(model)
        return pd.DataFrame([(len(x), zlib.crc32(np.asarray(x, "<u4").tobytes()), hashlib.sha256(pieces.decode(x).encode()).hexdigest())
                             for x in lists], columns=["n_pieces", "ids_crc32", "decoded_sha256"])

    return digests(ids)


def encode_documents(docs: DataFrame, model: str, part: int = PART) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``; documents longer than ``part`` characters are encoded in parts."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    giant = F.char_length("text") > part
    return (rows.filter(~giant).select("doc_id", encode(F.col("text"), model).alias("ids"))
            .unionByName(encode_giants(rows.filter(giant), model, part)))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, n_pieces, ids_crc32, decoded_sha256)`` for every document of a corpus folder.

    The last column is that of the text decoded again, and so equals that of the document's text.
    """
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_documents(read(spark, folder, "documents"), model)
    return encoded.select("doc_id", describe(F.col("ids"), model).alias("d")).select("doc_id", "d.*")
