"""Hashes of all words of a batch of texts, computed on whole byte buffers with numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SLICE = 1 << 18  # bytes hashed at a time, which bounds the scratch arrays
_BATCH = 1 << 20  # bytes of text handled at a time; scratch arrays take some forty times as much
_GAP = re.compile(r"[ \t-\r]")

_SPACE, _WORD, _MARK = 0, 1, 2


def _byte_classes(split_marks: bool) -> np.ndarray:
    """Class of every byte: white space, word, or (if they are split off) punctuation."""
    classes = np.full(256, _WORD, np.uint8)
    if split_marks:
        for b in range(33, 127):
            if not chr(b).isalnum():
                classes[b] = _MARK
    classes[[32, *range(9, 14)]] = _SPACE
    return classes


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CLASSES = {flag: _byte_classes(flag) for flag in (False, True)}


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, _SLICE), _powers(_INVERSE, _SLICE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of a batch: those of text ``i`` are number ``offsets[i]`` up to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray  # first byte of each word in data
    stops: np.ndarray  # byte after its last
    data: np.ndarray  # the texts' UTF-8 bytes
    prefixes: list[np.ndarray]  # hashes of each word's first bytes, one array for each length asked for


def batches(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """The texts in order, in parts of a few MB (a longer text is a part of its own)."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        ends = np.cumsum(np.asarray(pa.compute.fill_null(pa.compute.binary_length(chunk), 0), np.int64))
        first = 0
        while first < len(chunk):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + _BATCH, side="right")))
            yield chunk.slice(first, last - first)
            first = last


def text_parts(text: str) -> list[str]:
    """A very long text in parts of about a million characters, cut in front of white space; others whole."""
    cuts = [0]
    while len(text) - cuts[-1] > _BATCH and (gap := _GAP.search(text, cuts[-1] + _BATCH)):
        cuts.append(gap.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def split_words(texts: pa.Array, lower: bool = True, split_marks: bool = False,
                prefixes: tuple[int, ...] = ()) -> Words:
    """Split the texts at ASCII white space and hash every word.

    With ``lower`` the letters A-Z hash as a-z; with ``split_marks`` runs of
    ASCII punctuation are words of their own.  Null and empty texts have no
    words.
    """
    texts = texts.cast(pa.large_string())
    texts = pa.compute.fill_null(texts, "") if texts.null_count else texts
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[ends[0]: ends[-1]] if raw is not None else np.empty(0, np.uint8)
    ends = ends - ends[0]
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none, data,
                     [none.astype(np.uint64) for _ in prefixes])
    kinds = _CLASSES[split_marks][data]
    opens = np.empty(len(data), bool)
    opens[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=opens[1:])
    opens[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(opens)
    stops = np.append(starts[1:], len(data))
    words = kinds[starts] != _SPACE
    starts, stops = starts[words], stops[words]
    text = _LOWER[data] if lower else data
    hashes = np.zeros(len(starts), np.uint64)
    heads = [np.zeros(len(starts), np.uint64) for _ in prefixes]
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(stops, at + _SLICE, side="right")))
        end = min(stops[last - 1], at + _SLICE)
        sums = np.zeros(end - at + 1, np.uint64)
        np.cumsum((text[at:end].astype(np.uint64) + np.uint64(1)) * _UP[: end - at], out=sums[1:])
        a, b = starts[first:last] - at, np.minimum(stops[first:last] - at, end - at)
        hashes[first:last] = (sums[b] - sums[a]) * _DOWN[a]
        for head, length in zip(heads, prefixes, strict=True):
            head[first:last] = (sums[np.minimum(b, a + length)] - sums[a]) * _DOWN[a]
        if stops[last - 1] > end:  # one word longer than a slice: fold in its other slices
            h = hashes[first: first + 1]
            for k in range(end, stops[first], _SLICE):
                part = text[k: min(stops[first], k + _SLICE)].astype(np.uint64) + np.uint64(1)
                h[:] = mix(h) + (part * _UP[: len(part)]).sum(dtype=np.uint64, keepdims=True)
        first = last
    return Words(mix(hashes), np.searchsorted(starts, ends).astype(np.int64), starts, stops, data,
                 [mix(h + np.uint64(n)) for h, n in zip(heads, prefixes, strict=True)])
