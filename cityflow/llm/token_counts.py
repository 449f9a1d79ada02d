"""Incremental token counting: update counts after edits without re-encoding the whole text."""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.documents import make_row_udf, text_or_empty
from cityflow.llm.tokenizer import Encoder, broadcast_encoder

# Target leaf size. A leaf ends at the first safe pre-token boundary once it has this many characters.
LEAF_CHARS = 96

EDITS_SCHEMA = "array<struct<start: long, end: long, replacement: string>>"

_RESULT_SCHEMA = "struct<n_tokens_before: long, n_tokens: long, n_edits: int, chars_reencoded: long, text: string, tree: binary>"

# Byte-level pre-token boundaries that depend only on the two adjacent characters: whitespace after
# non-whitespace, and punctuation after a letter or digit.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[0-9A-Za-zぁ-ゖ一-龥])[,.;:/、。，]")

_CHARS, _TOKENS = 0, 1


def _build_leaves(
    text: str, encoder: Encoder, leaf_chars: int
) -> list[tuple[int, int]]:
    """Return (characters, tokens) per leaf, splitting at pre-token boundaries so that leaves encode independently."""
    offsets = [0]
    while offsets[-1] < len(text):
        boundary = _SAFE_BOUNDARY.search(text, offsets[-1] + leaf_chars)
        offsets.append(boundary.start() if boundary else len(text))
    return [
        (end - start, encoder.count(text[start:end]))
        for start, end in pairwise(offsets)
    ]


class SegmentTree:
    """Segment tree of a text's character and token counts. Node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums, self.width = sums, len(sums) // 2

    @classmethod
    def over(cls, leaves: Sequence) -> "SegmentTree":
        """Build a tree from leaves given as (characters, tokens)."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), "<i4")
        sums[width : width + len(leaves)] = np.reshape(leaves, (-1, 2))
        while width > 1:
            sums[width // 2 : width] = (
                sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(sums)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        """Deserialize a tree from the bytes of its `sums` array."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def total(self, metric: int) -> int:
        """Return the character or token count of the whole text."""
        return int(self.sums[1, metric])

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing character `offset`, clamped to the text bounds."""
        offset = min(max(offset, 0), self.total(_CHARS) - 1)
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if offset >= start + self.sums[node, _CHARS]:
                start += int(self.sums[node, _CHARS])
                node += 1
        return node - self.width, start, start + int(self.sums[node, _CHARS])

    def replaced(
        self, first_leaf: int, last_leaf: int, leaves: list[tuple[int, int]]
    ) -> "SegmentTree":
        """Replace an inclusive range of leaves and return the tree: updated in place if they fit, otherwise rebuilt."""
        slots = range(self.width + first_leaf, self.width + last_leaf + 1)
        if len(leaves) > len(slots):
            spliced = np.concatenate(
                [self.sums[self.width : slots.start], leaves, self.sums[slots.stop :]]
            )
            return SegmentTree.over(spliced[spliced[:, _CHARS] > 0])
        for node, leaf in zip(slots, leaves + [(0, 0)] * len(slots)):
            self.sums[node >> np.arange(node.bit_length())] += leaf - self.sums[node]
        return self


def apply_edit(
    text: str, tree: SegmentTree, edit: dict, encoder: Encoder
) -> tuple[str, SegmentTree, int]:
    """Apply one edit and return the updated text, the updated tree and the number of characters re-encoded.

    Only leaves that overlap the edit, extended by one character on each side, are re-encoded. The two characters
    at each boundary of that region are therefore unchanged, so both remain pre-token boundaries.
    """
    start = min(max(edit["start"], 0), len(text))
    end = min(max(start if edit["end"] is None else edit["end"], start), len(text))
    (first_leaf, region_start, _), (last_leaf, _, region_end) = tree.locate(
        start - 1
    ), tree.locate(end)
    region = (
        text[region_start:start] + (edit["replacement"] or "") + text[end:region_end]
    )
    # Leaves may grow to twice the target size in their existing slots before the tree is rebuilt.
    leaf_chars = min(
        max(len(region) // (last_leaf - first_leaf + 1) + 1, LEAF_CHARS), 2 * LEAF_CHARS
    )
    tree = tree.replaced(
        first_leaf, last_leaf, _build_leaves(region, encoder, leaf_chars)
    )
    return text[:region_start] + region + text[region_end:], tree, len(region)


def count_tokens(
    docs_df: DataFrame,
    edits: Column | str | None = None,
    trees: Column | str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_tokens_before`, `n_tokens`, `n_edits`, `chars_reencoded`, `text` and `tree` per document.

    `edits` is an array of (start, end, replacement), with zero-based character offsets and an exclusive end. Edits
    apply in order, each to the result of the previous one. `text` and `tree` hold the final state: store both, and
    pass the `tree` column as `trees` with the next edits to re-encode only the affected regions. If there is no
    stored tree, one is built. Counts always match a full encoding of the text. No shuffle is needed.

    Null and empty texts have no tokens. Out-of-range offsets are clamped, an `end` that is null or before `start`
    inserts, a null replacement deletes, and an edit with a null `start` is skipped. Duplicate rows are counted
    independently. The tokenizer must be byte-level, because others may merge tokens across leaf boundaries.
    """
    encoder_broadcast = broadcast_encoder(docs_df.sparkSession, tokenizer_path)
    if not encoder_broadcast.value.is_byte_level or any(
        map(_SAFE_BOUNDARY.search, encoder_broadcast.value.added_tokens)
    ):
        raise ValueError(
            "edit-aware counts need a byte-level tokenizer whose added tokens are single words"
        )

    def apply_edits_and_count(
        text: str, doc_edits: list | None, tree_bytes: bytes | None
    ) -> tuple:
        encoder = encoder_broadcast.value
        tree = (
            SegmentTree.from_bytes(tree_bytes)
            if tree_bytes
            else SegmentTree.over(_build_leaves(text, encoder, LEAF_CHARS))
        )
        if tree.total(_CHARS) != len(text):
            raise ValueError("a stored tree belongs to another text")
        n_tokens_before = tree.total(_TOKENS)
        reencoded_lengths = []
        for edit in doc_edits or ():
            if edit and edit["start"] is not None:
                text, tree, n_chars = apply_edit(text, tree, edit, encoder)
                reencoded_lengths.append(n_chars)
        return (
            n_tokens_before,
            tree.total(_TOKENS),
            len(reencoded_lengths),
            sum(reencoded_lengths),
            text,
            tree.sums.tobytes(),
        )

    optional_columns = (
        F.lit(None) if column is None else F.coalesce(column)
        for column in (edits, trees)
    )
    typed_columns = (
        column.cast(data_type)
        for column, data_type in zip(optional_columns, (EDITS_SCHEMA, "binary"))
    )
    result = make_row_udf(docs_df.sparkSession, apply_edits_and_count, _RESULT_SCHEMA)(
        text_or_empty(), *typed_columns
    )
    return docs_df.select(F.col("doc_id").cast("long"), result.alias("result")).select(
        "doc_id", "result.*"
    )
