"""Token counts that follow edits without encoding a text anew.

A text is cut into segments where white space follows another character. The tokenizer's split pattern always starts
a new piece there, so segments can be encoded apart and their token counts add up. Each document keeps a binary tree
of its segments' characters and tokens. An edit descends by character sums to the segments that it touches, adds a
neighbour where the edit reaches a border, encodes only that stretch and updates the sums above it.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.text import map_texts

SEGMENT_CHARS = 1000
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BORDER = re.compile(r"(?<=[^\s\x1c-\x1f])(?=[ \t\n\r])")
_TREES = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()), ("chars", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))])
_COUNTS = pa.schema([
    ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_edits", pa.int64()), ("n_tokens_edited", pa.int64()), ("n_chars_edited", pa.int64()), ("n_chars_encoded", pa.int64()),
])


@cache
def tokenizer(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def segments(text: str) -> list[str]:
    """The text in pieces of at least ``SEGMENT_CHARS`` characters, each cut at the next safe border."""
    out, start = [], 0
    while start < len(text):
        border = _BORDER.search(text, start + SEGMENT_CHARS)
        end = border.start() if border else len(text)
        out.append(text[start:end])
        start = end
    return out


class SegmentTree:
    """Sums of characters and tokens over a text's segments; leaf ``k`` is node ``width + k``, the root node 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.width = len(chars) // 2

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> "SegmentTree":
        width = 1 << max(0, len(leaves) - 1).bit_length()
        leaves = leaves + [(0, 0)] * (width - len(leaves))
        tree = cls([0] * width + [c for c, _ in leaves], [0] * width + [t for _, t in leaves])
        for k in range(width - 1, 0, -1):
            tree.add_up(k)
        return tree

    def add_up(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place`` and where it starts; the last one for the text's end."""
        k, start = 1, 0
        place = min(place, max(0, self.chars[1] - 1))
        while k < self.width:
            k *= 2
            if place >= start + self.chars[k]:
                start, k = start + self.chars[k], k + 1
        return k, start

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> "SegmentTree":
        """Put new leaves in place of ``first..last``; sums change only above them unless there are too many."""
        if len(leaves) > last - first + 1:
            old = list(zip(self.chars[self.width :], self.tokens[self.width :]))
            before, after = old[: first - self.width], old[last - self.width + 1 :]
            return SegmentTree.over([leaf for leaf in before + leaves + after if leaf[0]])
        for k, (c, t) in zip(range(first, last + 1), leaves + [(0, 0)] * (last - first + 1)):
            self.chars[k], self.tokens[k] = c, t
        while first > 1:
            first, last = first // 2, last // 2
            for k in range(first, last + 1):
                self.add_up(k)
        return self


def count(encoding: tiktoken.Encoding, pieces: list[str]) -> list[tuple[int, int]]:
    return [(len(p), len(encoding.encode_ordinary(p))) for p in pieces]


def apply_edit(tree: SegmentTree, text: str, start: int, end: int, new: str, encoding: tiktoken.Encoding) -> tuple[SegmentTree, str, int]:
    """Replace ``text[start:end]`` by ``new``; returns the tree, the text and how many characters were encoded."""
    start = max(0, min(start, len(text)))
    end = max(start, min(end, len(text)))
    edited = text[:start] + new + text[end:]
    # A border holds while the characters on both its sides do, so both neighbours of the edit are looked up.
    first, stretch_start = tree.leaf_at(max(0, start - 1))
    last, last_start = tree.leaf_at(end)
    stretch_end = last_start + tree.chars[last] + len(edited) - len(text)
    pieces = segments(edited[stretch_start:stretch_end])
    return tree.replace(first, last, count(encoding, pieces)), edited, stretch_end - stretch_start


def build_trees(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``(doc_id, text, n_tokens, chars, tokens)``: every document with its token count and tree.

    Missing and empty texts have no tokens and a tree of one empty segment. Every row is counted by itself.
    """

    def make():
        encoding = tokenizer(tokenizer_dir)

        def one(doc_id, text):
            tree = SegmentTree.over(count(encoding, segments(text or "")))
            yield doc_id, text, tree.tokens[1], tree.chars, tree.tokens

        return one

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), make, _TREES)


def recount(trees: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Apply each row's ``edits`` and return the token counts before and after.

    ``trees`` has the columns of ``build_trees`` and ``edits``, an array of ``(start, end, new)`` in code points.
    Edits apply one after another, each to the text that the last one left; places beyond the text mean its end, and
    missing edits or replacements are empty. ``n_chars_encoded`` tells how much text was encoded again.
    """

    def make():
        encoding = tokenizer(tokenizer_dir)

        def one(doc_id, text, n_tokens, chars, tokens, edits):
            tree, text, encoded = SegmentTree(chars, tokens), text or "", 0
            for edit in edits or []:
                tree, text, chars_encoded = apply_edit(tree, text, edit["start"] or 0, edit["end"] or 0, edit["new"] or "", encoding)
                encoded += chars_encoded
            yield doc_id, n_tokens, len(edits or []), tree.tokens[1], len(text), encoded

        return one

    return map_texts(trees.select("doc_id", "text", "n_tokens", "chars", "tokens", "edits"), make, _COUNTS)
