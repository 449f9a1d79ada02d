"""Tests for how random forest cross-validation distributes work across the cluster."""

import time

import pytest
from pyspark.sql import functions as F
from cityflow.learning.evaluation import measure
from cityflow.schema import TARGET


def test_fold_model_predicts_only_its_validation_rows(spark):
    class StubFoldModel(str):
        def transform(self, dataset):
            return dataset.withColumn(
                "prediction",
                F.expr(f"IF({self}, 1D, raise_error('a row of another fold'))"),
            )

    df = spark.range(10).selectExpr("id", f"3D AS {TARGET}")
    fold_metrics = measure(
        df, [StubFoldModel("id <= 3"), StubFoldModel("id > 3")], ["id < 4", "id >= 4"]
    )
    assert [(metrics.n_rows, metrics.mae) for metrics in fold_metrics] == [
        (4, 2),
        (6, 2),
    ]
