"""Pack tokenised documents into as few training sequences as possible, without splitting documents that fit."""

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm.documents import select_keyed_text, make_row_udf
from cityflow.llm.packing_plan import GROUPS, Pattern, plan_sequences
from cityflow.llm.ranks import hash_fraction, rank_by_fraction
from cityflow.llm.tokenizer import broadcast_encoder
from cityflow.operators.frames import create_literal_df
from cityflow.storage.folders import checkpointed

CAPACITY = 2048
END_ID = 0

_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids_crc32: long, ids: array<int>>>"
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, repeats long, first_sequence long, first_offset long"


def _split_into_pieces(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None,
    with_ids: bool,
) -> DataFrame:
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_and_split(text: str) -> list[tuple]:
        ids = np.append(encoder.value.encode(text), end_id).astype("<i4")
        pieces = []
        for end in range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity):
            chunk = ids[max(end - capacity, 0) : end]
            pieces.append(
                (
                    len(pieces),
                    end - len(chunk),
                    len(chunk),
                    zlib.crc32(chunk),
                    chunk if with_ids else None,
                )
            )
        return pieces

    pieces_df = select_keyed_text(docs).select(
        "doc_key",
        make_row_udf(docs.sparkSession, encode_and_split, _PIECES_SCHEMA)("text").alias(
            "pieces"
        ),
    )
    return pieces_df.select("doc_key", F.inline("pieces"))


def _iter_slots(patterns: list[Pattern]) -> Iterator[tuple]:
    """Yield one row per pattern run, mapping a rank range of equal-length pieces to sequences and offsets."""
    next_rank_by_length: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank_by_length.get(length, 0)
            next_rank_by_length[length] = first_rank + repeats * pattern.count
            yield length, first_rank, next_rank_by_length[
                length
            ], repeats, first_sequence, offset
            offset += length * repeats
        first_sequence += pattern.count


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    groups: int = GROUPS,
    tokenizer_path: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Pack documents into training sequences and return one row per piece.

    The columns are `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`, `offset` and, if `with_ids` is
    set, `ids`.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than `capacity` are split,
    into full-length pieces except possibly the first. Large lengths are rounded up within `groups` groups of equal
    cardinality, and the few resulting sizes are packed by a linear program. Actual pieces then fill those slots,
    and small pieces are added by best fit. Only the length histogram is collected to the driver. The plan, whose
    size is bounded by the capacity, is joined back on each piece's length and its rank within that length. Pieces
    are contiguous from offset 0.

    Null or empty text produces a one-token piece. Duplicate rows are all packed. Pieces of equal length are assigned
    to slots in document hash order, so the result is independent of partitioning.
    """
    if capacity < 1 or groups < 1:
        raise ValueError("capacity and groups must be at least 1")
    pieces_df = checkpointed(
        _split_into_pieces(docs, capacity, end_id, tokenizer_path, with_ids)
    )
    histogram = dict(pieces_df.groupBy("length").count().collect())
    slots_df = create_literal_df(
        docs.sparkSession,
        _SLOTS_SCHEMA,
        _iter_slots(plan_sequences(histogram, capacity, groups)),
    )
    ranked_df = rank_by_fraction(
        pieces_df,
        F.col("length"),
        hash_fraction("doc_key", "piece"),
        ["doc_key", "piece"],
    )
    assigned_df = ranked_df.join(F.broadcast(slots_df), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned_df.select(
        "doc_key.doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.expr("first_sequence + (rank - first_rank) div repeats").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % repeats * length").alias("offset"),
        *(["ids"] if with_ids else []),
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Assemble `pack_documents` output into `sequence_id`, concatenated token `ids` and piece start `offsets`."""
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    return grouped_df.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )
