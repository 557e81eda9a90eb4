"""Incrementally update token counts after edits without re-encoding entire documents.

Each text is split into leaves at pre-token boundaries, and two segment trees sum the character and token counts. An
edit locates the affected leaves in the character tree, re-encodes only those, and propagates the changes to the root.
The trees are ordinary array columns, so they can be persisted with the texts and reused for later edits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.sql import quote
from tabprep.llm.columns import Columns, append_arrow_columns, sanitize_utf8
from tabprep.llm.tokens import COUNT_SLICE_BYTES, SAFE_SPLIT_REGEX, count_batch_tokens

LEAF_CHARS = 128
TREE_SCHEMA = "char_tree array<int>, token_tree array<int>, n_tokens long"


class SegmentTree:
    """A list-backed segment tree of sums. Node 1 is the root, and node i has children 2i and 2i + 1."""

    def __init__(self, nodes: list[int]):
        self.nodes = nodes
        self.capacity = len(nodes) // 2

    @classmethod
    def over(cls, leaves: Sequence[int]) -> SegmentTree:
        """Build a tree from leaf values, zero-padding the number of leaves to a power of two."""
        level = [
            *leaves,
            *[0] * ((1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)),
        ]
        nodes = level
        while len(level) > 1:
            level = [left + right for left, right in zip(level[::2], level[1::2])]
            nodes = level + nodes
        return cls([0, *nodes])

    def total(self) -> int:
        """Return the sum of all leaves."""
        return self.nodes[1]

    def leaves(self) -> list[int]:
        """Return the leaf values from left to right."""
        return self.nodes[self.capacity :]

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end offset of the leaf containing ``position``, which must be below the total."""
        node, prefix_sum = 1, 0
        while node < self.capacity:
            node *= 2
            if position >= prefix_sum + self.nodes[node]:
                prefix_sum += self.nodes[node]
                node += 1
        return node - self.capacity, prefix_sum, prefix_sum + self.nodes[node]

    def assign(self, leaf: int, value: int) -> None:
        """Set a leaf's value and update its ancestors."""
        node = self.capacity + leaf
        delta = value - self.nodes[node]
        while node:
            self.nodes[node] += delta
            node //= 2


class TokenCountedText:
    """A text and its segment trees. Boundaries between leaves match :data:`~tabprep.llm.tokens.SAFE_SPLIT_REGEX`."""

    def __init__(self, text: str, chars: SegmentTree, tokens: SegmentTree):
        self.text = text
        self.chars = chars
        self.tokens = tokens
        self.encoded_chars = 0

    def replace(
        self,
        start: int,
        length: int,
        replacement: str,
        count_fn: Callable[[str], int],
        leaf_chars: int,
    ) -> None:
        """Apply one edit.

        A safe split point depends on the character on each side of it. The leaves containing the characters just
        before and after the edit are therefore re-encoded too, so the surrounding split points remain valid.
        """
        text_length = len(self.text)
        start, end = (
            min(max(position, 0), text_length)
            for position in (start, start + max(length, 0))
        )
        first_leaf, region_start, _ = self.chars.locate(max(start - 1, 0))
        last_leaf, _, region_end = self.chars.locate(max(min(end, text_length - 1), 0))
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.encoded_chars += len(region)

        n_slots = last_leaf - first_leaf + 1
        fits_in_place = len(region) <= 2 * leaf_chars * n_slots
        leaves = split_into_leaves(
            region, len(region) // n_slots + 1 if fits_in_place else leaf_chars
        )
        sizes = [(len(leaf), count_fn(leaf)) for leaf in leaves]
        if fits_in_place:
            for slot, (n_chars, n_tokens) in enumerate(
                sizes + [(0, 0)] * (n_slots - len(sizes)), first_leaf
            ):
                self.chars.assign(slot, n_chars)
                self.tokens.assign(slot, n_tokens)
        else:
            self._make_room(first_leaf, last_leaf, sizes)

    def _make_room(
        self, first_leaf: int, last_leaf: int, new_sizes: list[tuple[int, int]]
    ) -> None:
        """Rebuild both trees from leaf counts when an insertion overflows the affected leaves."""
        old_sizes = list(zip(self.chars.leaves(), self.tokens.leaves()))
        non_empty_sizes = [
            size
            for size in old_sizes[:first_leaf] + new_sizes + old_sizes[last_leaf + 1 :]
            if size[0]
        ]
        self.chars, self.tokens = map(SegmentTree.over, zip(*non_empty_sizes))


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split a text into leaves, ending each at the first safe split point after ``leaf_chars`` characters."""
    leaves, start = [], 0
    while start < len(text):
        split_match = SAFE_SPLIT_REGEX.search(text, start + leaf_chars)
        end = split_match.start() if split_match else len(text)
        leaves.append(text[start:end])
        start = end
    return leaves


def build_trees(
    df: DataFrame,
    encoding: tiktoken.Encoding,
    text: str = "text",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Encode each text once and append ``char_tree``, ``token_tree`` and ``n_tokens``. Nulls are treated as empty."""
    encoding_bc = df.sparkSession.sparkContext.broadcast(encoding)

    def build_slice(texts: pa.Array) -> Columns:
        leaves = [
            split_into_leaves(text or "", leaf_chars) for text in texts.to_pylist()
        ]
        counts = iter(
            count_batch_tokens(
                encoding_bc.value, pa.array(leaves, pa.list_(pa.large_string())).values
            ).tolist()
        )
        token_trees = [
            SegmentTree.over([next(counts) for _ in row_leaves])
            for row_leaves in leaves
        ]
        return {
            "char_tree": [
                SegmentTree.over([len(leaf) for leaf in row_leaves]).nodes
                for row_leaves in leaves
            ],
            "token_tree": [tree.nodes for tree in token_trees],
            "n_tokens": [tree.total() for tree in token_trees],
        }

    return append_arrow_columns(
        df, [sanitize_utf8(text)], build_slice, TREE_SCHEMA, COUNT_SLICE_BYTES // 2
    )


def apply_edits(
    df: DataFrame,
    encoding: tiktoken.Encoding,
    edits: str = "edits",
    text: str = "text",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Edit the output of :func:`build_trees`: update the text, trees and ``n_tokens``, and append ``encoded_chars``.

    ``edits`` names an array of structs with ``start``, ``length`` and ``replacement``. Positions are zero-based code
    point offsets into the text after all preceding edits, and ranges are clamped to the text. Null edits and edits
    with a null start are skipped; a null length or replacement is treated as empty. A null text is treated as empty,
    and stays null if the result is empty. Rows whose trees are missing or do not match the text length are fully
    re-encoded.
    """
    encoding_bc = df.sparkSession.sparkContext.broadcast(encoding)

    def count_fn(leaf: str) -> int:
        return len(encoding_bc.value.encode_ordinary(leaf))

    def edit_row(
        old_text: str | None,
        char_tree: list | None,
        token_tree: list | None,
        row_edits: list | None,
    ) -> TokenCountedText:
        if char_tree and token_tree and char_tree[1] == len(old_text or ""):
            doc = TokenCountedText(
                old_text or "", SegmentTree(char_tree), SegmentTree(token_tree)
            )
        else:
            doc = TokenCountedText("", SegmentTree.over([]), SegmentTree.over([]))
            doc.replace(0, 0, old_text or "", count_fn, leaf_chars)
        for edit in row_edits or ():
            if edit and edit["start"] is not None:
                doc.replace(
                    edit["start"],
                    edit["length"] or 0,
                    edit["replacement"] or "",
                    count_fn,
                    leaf_chars,
                )
        return doc

    def edit_slice(texts: pa.Array, *columns: pa.Array) -> Columns:
        old_texts = texts.to_pylist()
        docs = list(
            map(edit_row, old_texts, *(column.to_pylist() for column in columns))
        )
        return {
            text: [
                None if old_text is None and not doc.text else doc.text
                for old_text, doc in zip(old_texts, docs)
            ],
            "char_tree": [doc.chars.nodes for doc in docs],
            "token_tree": [doc.tokens.nodes for doc in docs],
            "n_tokens": [doc.tokens.total() for doc in docs],
            "encoded_chars": [doc.encoded_chars for doc in docs],
        }

    inputs = [
        sanitize_utf8(text),
        F.col("char_tree"),
        F.col("token_tree"),
        F.col(quote(edits)),
    ]
    return append_arrow_columns(
        df,
        inputs,
        edit_slice,
        f"{quote(text)} string, {TREE_SCHEMA}, encoded_chars long",
    )
