"""Token ids of whole texts for word-level BPE tokenizers, each distinct word encoded once.

Some tokenizers (lower case, white space dropped, every word closed by an
end-of-word mark) encode each word on its own, so a text's ids are its words'
ids in a row.  A batch of texts repeats most of its words: the distinct ones
are encoded together and their ids copied to every place.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from marquee.llm.hashing import Words, split_words, text_parts

_END = "\0"  # stands for the end-of-word mark; texts that hold it take the tokenizer itself
_CLOSERS = frozenset(".,;:!?")
_MEMORY = 1 << 19  # words whose ids are remembered from one batch to the next


def _byte_of_symbol() -> dict[str, int]:
    """The byte each symbol of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the code points from 256 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTokenizer:
    """Encodes batches of texts to the ids that the tokenizer of a JSON file gives."""

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix")
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if model["type"] != "BPE" or not suffix or len(splits) != 1:
            raise ValueError(f"{path}: not a BPE tokenizer that closes every word with a mark")
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.split = regex.compile(splits[0])
        symbol = _byte_of_symbol()
        ranks, closing = {}, []
        for token, rank in model["vocab"].items():
            if token in self.special:
                continue
            ends = token.endswith(suffix)
            body = token[: -len(suffix)] if ends else token
            ranks[bytes(symbol[c] for c in body) + _END.encode() * ends] = rank
            if ends:
                closing.append(rank)
        self.closes = np.zeros(max(ranks.values()) + 1, bool)
        self.closes[closing] = True
        self.bpe = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _pieces(self, chunk: str) -> list[str]:
        if chunk.isalpha():
            return [chunk]
        if chunk[-1:] in _CLOSERS and chunk[:-1].isalpha():
            return [chunk[:-1], chunk[-1]]
        return self.split.findall(chunk)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        if not len(words.hashes):
            return np.empty(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > _MEMORY:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, 0)[at] != distinct
        new |= at == len(self.known)
        if new.any():
            self._learn(words, distinct[new], first[new], at[new])
            at = np.searchsorted(self.known, distinct)
        begin, size = self.begin[at][which], self.size[at][which]
        placed = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(begin - placed[:-1], size) + np.arange(placed[-1])
        return self.ids[source].astype("<u4"), placed[words.offsets]

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # hashes of the words encoded so far, sorted
        self.begin = self.size = np.empty(0, np.int64)  # where their ids lie in self.ids
        self.ids = np.empty(0, np.uint32)

    def _learn(self, words: Words, hashes: np.ndarray, first: np.ndarray, at: np.ndarray) -> None:
        """Encode words not seen before; ``at`` is where their hashes belong among the known ones."""
        raw = words.data.tobytes()
        joined = b"\n".join([raw[a:b] for a, b in zip(words.starts[first].tolist(), words.stops[first].tolist())])
        # Lower case is taken character by character: a closing sigma is no special case.
        chunks = unicodedata.normalize("NFC", joined.decode()).replace("Σ", "σ").lower().split("\n")
        pieces = [self._pieces(c) for c in chunks]
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = [p for found in pieces for p in found]
        ids = self.bpe.encode_to_numpy(_END.join(flat) + _END) if flat else np.empty(0, np.uint32)
        piece_ends = np.concatenate([[0], np.flatnonzero(self.closes[ids]) + 1])
        chunk_ends = piece_ends[np.concatenate([[0], np.cumsum(counts)])]
        self.known = np.insert(self.known, at, hashes)
        self.begin = np.insert(self.begin, at, chunk_ends[:-1] + len(self.ids))
        self.size = np.insert(self.size, at, np.diff(chunk_ends))
        self.ids = np.concatenate([self.ids, ids])

    def encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: text ``i`` has the ids ``ids[offsets[i]:offsets[i + 1]]``; null texts have none."""
        if len(texts) == 1 and texts[0].is_valid and len(parts := text_parts(texts[0].as_py())) > 1:
            ids = np.concatenate([self.encode_batch(pa.array([part]))[0] for part in parts])
            return ids, np.array([0, len(ids)])
        odd = np.zeros(len(texts), bool)
        for mark in (_END, *self.special):
            odd |= np.asarray(pc.fill_null(pc.match_substring(texts, mark), False))
        if not odd.any():
            return self._encode_words(texts)
        parts = [np.asarray(self.exact.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4")
                 if odd[i] else self._encode_words(texts.slice(i, 1))[0] for i in range(len(texts))]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
