import re
from contextlib import nullcontext

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityflow.llm import line_dedup, line_shingles
from cityflow.llm.line_similarity import LineSimilarity
from tests.llm.corpus import documents, generate_text, replace_every_nth_word
from tests.llm.test_line_dedup import alike


def make_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def test_line_dedup_uses_no_python_udfs(spark, stage, monkeypatch, capsys):
    def explain_and_stage(df):
        df.explain()
        return stage(df)

    monkeypatch.setattr(
        line_dedup, "scratch_tables", lambda _: nullcontext(explain_and_stage)
    )
    docs = documents(
        spark,
        [
            (1, generate_text(1, 60)),
            (2, generate_text(1, 60) + "!"),
            (3, generate_text(2, 60)),
        ],
    )
    assert dict(
        explain_and_stage(line_dedup.dedup_lines(docs))
        .select("doc_id", "n_removed")
        .collect()
    ) == {1: 0, 2: 1, 3: 0}
    plans = capsys.readouterr().out
    assert "array_intersect" in plans
    assert not re.findall("EvalPython|InArrow|InPandas", plans)


@pytest.mark.parametrize(
    ("shingles", "found"), [(5, 0.99), (20, 0.99), (50, 0.995), (200, 0.995)]
)
def test_lsh_recall_at_threshold_is_high_despite_empty_bins(spark, shingles, found):
    # Synthetic lines of random characters. The shorter line of each pair has 80% of the longer line's shingles.
    code_points = np.random.default_rng(0).integers(
        0x4E00, 0x9000, (4000, shingles + 11)
    )
    lines = ["".join(map(chr, row)) for row in code_points.tolist()]
    lines_df = make_lines_df(spark, lines + [line[: -shingles // 5] for line in lines])
    bucket_rows = sorted(
        line_shingles.band_buckets(
            lines_df, LineSimilarity(short_line_chars=0)
        ).collect()
    )
    band_matches = np.equal(
        *np.split(np.array([row.buckets for row in bucket_rows]), 2)
    )
    assert band_matches.mean() == pytest.approx(0.8**4, abs=0.02)
    assert band_matches.any(axis=1).mean() > found


@pytest.mark.parametrize("words", [32, 1])
def test_similarity_check_is_exact_with_sparse_and_saturated_sketches(
    spark, stage, monkeypatch, words
):
    monkeypatch.setattr(line_shingles, "_SKETCH_WORDS", words)
    lines = [
        generate_text(1, 400)[:length]
        for length in (5, 6, 11, 12, 84, 83, 104, 256, 257, 410, 411, 511)
    ]
    lines += [
        "ab" * 10,
        "ab" * 200,
        "ba" * 3000,
        generate_text(2, 3000),
        replace_every_nth_word(generate_text(2, 3000), 40),
    ]
    lines_df = make_lines_df(spark, lines)
    with_sketches = lines_df.join(
        line_shingles.sketches(lines_df, LineSimilarity()), "line_id"
    )
    staged = stage(
        with_sketches.select("line_id", F.struct("line", "sketches").alias("text"))
    )
    pairs = staged.toDF("a", "first").crossJoin(staged.toDF("b", "second"))
    actual = pairs.select(
        "a", "b", line_shingles.alike(F.col("first"), F.col("second"), LineSimilarity())
    ).collect()
    assert [row[2] for row in sorted(actual)] == [
        alike(first, second) for first in lines for second in lines
    ]
