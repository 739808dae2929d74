"""Edit-aware token counts: a segment tree of token counts per document, updated where the text changes.

A text is cut into leaves where a run of white space starts.  The tokenizer
splits a text into pre-tokens first, and a pre-token never goes on past such a
place, so the tokens of the leaves add up to those of the text.  An edit
re-encodes the leaves it touches, and the ones beside it that its new ends may
join, and then updates the sums above them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAF = 1024  # characters in a leaf, at least
_CUT = re.compile(r"(?<=\S)(?=\s)")
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level tokenizer from a file of ``base64 rank`` lines."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _leaves(text: str) -> list[str]:
    """The text in parts of at least ``LEAF`` characters that can be encoded on their own."""
    found, start = [], 0
    while start < len(text):
        cut = _CUT.search(text, start + LEAF) if start + LEAF < len(text) else None
        end = cut.start() if cut else len(text)
        found.append(text[start:end])
        start = end
    return found


class TokenTree:
    """Characters and tokens of a text by segment: node ``i`` sums nodes ``2i`` and ``2i + 1``, and 1 is the whole."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.width = len(sums) // 2

    @classmethod
    def build(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        """A tree over ``(characters, tokens)`` of each leaf."""
        width = 1 << max(0, len(leaves) - 1).bit_length()
        sums = np.zeros((2 * width, 2), np.int64)
        if leaves:
            sums[width: width + len(leaves)] = leaves
        for i in range(width - 1, 0, -1):
            sums[i] = sums[2 * i] + sums[2 * i + 1]
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that has character ``place`` (the last one beyond the end), and the characters before it."""
        place, node, before = min(place, max(0, int(self.sums[1, 0]) - 1)), 1, 0
        while node < self.width:
            node *= 2
            if before + self.sums[node, 0] <= place:
                before += int(self.sums[node, 0])
                node += 1
        return node - self.width, before

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> TokenTree:
        """Put new leaves in place of leaves ``first`` to ``last``.

        If they fit the same places only the sums above are updated; otherwise
        the tree is laid out anew from the counts it has.
        """
        places = last - first + 1
        if len(leaves) > places:
            kept = self.sums[self.width:]
            rows = [*kept[:first].tolist(), *leaves, *kept[last + 1:].tolist()]
            return TokenTree.build([tuple(r) for r in rows if r[0]])
        self.sums[self.width + first: self.width + last + 1] = leaves + [(0, 0)] * (places - len(leaves))
        changed = {(self.width + i) // 2 for i in range(first, last + 1)} - {0}
        while changed:
            for node in changed:
                self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
            changed = {node // 2 for node in changed} - {0}
        return self


def count_text(text: str, encoding: tiktoken.Encoding) -> TokenTree:
    return TokenTree.build([(len(leaf), len(encoding.encode_ordinary(leaf))) for leaf in _leaves(text)])


def edit_text(text: str, tree: TokenTree, start: int, length: int, new: str,
              encoding: tiktoken.Encoding) -> tuple[str, TokenTree, int]:
    """Replace ``length`` characters from ``start``; returns the text, its tree and how many characters were encoded."""
    start = min(max(start, 0), len(text))
    end = min(start + max(length, 0), len(text))
    changed = text[:start] + new + text[end:]
    # One character more on each side: a leaf that ends where the edit starts may now go on.
    first, before = tree.find(max(0, start - 1))
    last, ahead = tree.find(end)
    after = ahead + int(tree.sums[tree.width + last, 0])
    part = changed[before: len(changed) - (len(text) - after)]
    leaves = [(len(leaf), len(encoding.encode_ordinary(leaf))) for leaf in _leaves(part)]
    return changed, tree.replace(first, last, leaves), len(part)


TREE = "array<struct<chars: long, tokens: long>>"


def _stored_tree(tree: TokenTree) -> list[dict]:
    return [{"chars": int(c), "tokens": int(t)} for c, t in tree.sums]


def token_trees(text: Column, ranks: str) -> Column:
    """The tree of each text as an array of sums; its second entry is the whole text.  A null text counts as empty."""
    @F.pandas_udf(TREE)
    def build(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks)
        for texts in parts:
            yield pd.Series([_stored_tree(count_text(t or "", encoding)) for t in texts], dtype=object)

    return build(text)


def token_count(tree: Column) -> Column:
    """Tokens of the whole text that a tree stands for."""
    return tree[1]["tokens"]


EDITED = f"text string, tree {TREE}, encoded_chars long"


def apply_edits(docs: DataFrame, ranks: str) -> DataFrame:
    """Apply the edits of each document in order and update its tree.

    ``docs`` has ``text``, ``tree`` and ``edits``, an array of (start, length,
    replacement).  Places beyond a text's end mean its end; null edits and
    replacements change and add nothing.  The result has the new ``text`` and
    ``tree``, and ``encoded_chars``, the characters that had to be encoded.
    """
    @F.pandas_udf(EDITED)
    def edit(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks)
        for texts, trees, edits in parts:
            rows = []
            for text, stored, changes in zip(texts, trees, edits):
                text, encoded = text or "", 0
                tree = TokenTree(np.array([(n["chars"], n["tokens"]) for n in stored], np.int64))
                for change in changes if changes is not None else ():
                    text, tree, n = edit_text(text, tree, change["start"], change["length"], change["replacement"], encoding)
                    encoded += n
                rows.append((text, _stored_tree(tree), encoded))
            yield pd.DataFrame(rows, columns=["text", "tree", "encoded_chars"])

    kept = [c for c in docs.columns if c not in ("text", "tree", "edits")]
    edits = F.transform(F.array_compact("edits"), lambda e: F.struct(*(
        F.coalesce(e[name], F.lit(nothing)).alias(name) for name, nothing in (("start", 0), ("length", 0), ("replacement", "")))))
    return docs.withColumn("_edited", edit("text", "tree", edits)).select(*kept, "_edited.*")
