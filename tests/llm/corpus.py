"""Small synthetic corpora, with the edge-case rows and columns that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "té",
    "vo",
    "zu",
    "ba",
    "ñi",
    "do",
    "fe",
    "gü",
    "pa",
    "wy",
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc_key",
    "document",
    "score",
    "kept",
    "rank",
    "length",
    "fingerprint",
    "data",
    "line",
    "label",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_every_nth_word(text: str, n: int, start: int = 0) -> str:
    """Replace every nth word of the text, beginning at index `start`."""
    words = text.split(" ")
    return " ".join(
        f"other{i}" if i % n == start else word for i, word in enumerate(words)
    )


# Null, empty, blank and very long texts, null ids, a duplicate row, and one id with two texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (903, generate_text(903, 30_000)),
    (None, generate_text(904, 50)),
    (None, None),
    (905, generate_text(905, 60)),
    (905, generate_text(905, 60)),
    (906, generate_text(906, 40)),
    (906, generate_text(907, 40)),
    (-908, "\N{GRINNING FACE} 漢字 <|endoftext|> x"),
]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) tuples, adding `CONFLICTING_COLUMNS`."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def brute_force_components(nodes: list, has_edge) -> list[list]:
    """Find connected components by testing every pair of nodes."""
    components: list[list] = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component
            for component in components
            if not any(component is other for other in adjacent)
        ]
        components.append(
            [node, *(other for component in adjacent for other in component)]
        )
    return components
