"""Window operations on time series.

A window over a whole series would run in a single task. Each operator here partitions a series into time
buckets that are processed in parallel, and propagates only a fixed-size summary of each bucket across the series.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityflow.functions import named_exprs
from cityflow.functions.calendar import DAY_SECONDS, period_number


def rolling_mean(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    time_col: str,
    window_size: int,
    output_col: str,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add a rolling mean over each row and the preceding `window_size` - 1 rows of its series, ignoring nulls.

    Most window frames fit within one time bucket. The first rows of each bucket are recomputed in a second
    window over only the bucket boundary rows. Timestamps must be unique within a series.
    """
    bucket_window = Window.partitionBy(
        *by, period_number(time_col, bucket_seconds)
    ).orderBy(time_col)
    flagged_df = df.withColumns(
        {
            output_col: F.avg(value_col).over(
                bucket_window.rowsBetween(1 - window_size, 0)
            ),
            "_opens": F.lag(time_col, window_size - 1).over(bucket_window).isNull(),
            "_closes": F.lead(time_col, window_size - 1).over(bucket_window).isNull(),
        }
    )
    series_window = (
        Window.partitionBy(*by).orderBy(time_col).rowsBetween(1 - window_size, 0)
    )
    boundary_df = flagged_df.filter("_opens OR _closes").withColumn(
        output_col, F.avg(value_col).over(series_window)
    )
    return (
        flagged_df.filter("NOT _opens")
        .unionByName(boundary_df.filter("_opens"))
        .drop("_opens", "_closes")
    )


def running_total(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add the cumulative sum of `value_col`, including the current row. `order_by` must start with the timestamp.

    The input is scanned twice, so checkpoint it if it is expensive to compute.
    """
    bucketed_df = df.withColumn("_period", period_number(order_by[0], bucket_seconds))
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_sums_df = bucketed_df.groupBy(*by, "_period").agg(
        *named_exprs(_sum=f"sum({value_col})")
    )
    offsets_df = bucket_sums_df.select(
        *by, "_period", F.sum("_sum").over(preceding_window).alias("_carried")
    )
    bucket_window = (
        Window.partitionBy(*by, "_period")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.zeroifnull("_carried") + F.sum(value_col).over(bucket_window)
    return bucketed_df.join(offsets_df, [*by, "_period"], "left").select(
        *df.columns, total.alias(output_col)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Join each left row to the latest right row of its series at or before its timestamp, with no lookback limit.

    Each time bucket is seeded with the last right row from the preceding buckets. Right timestamps must be
    unique within a series, and the two sides may share only the join keys in `by`.
    """
    right_cols = [
        right_time_col,
        *(name for name in right.columns if name not in (*by, right_time_col)),
    ]
    bucketed_left_df = left.withColumns(
        {
            "_period": period_number(left_time_col, bucket_seconds),
            "_time": F.col(left_time_col),
        }
    )
    bucketed_right_df = right.filter(f"{right_time_col} IS NOT NULL").select(
        *by,
        period_number(right_time_col, bucket_seconds).alias("_period"),
        F.struct(*right_cols).alias("_match"),
    )

    latest_per_bucket_df = (
        bucketed_right_df.unionByName(
            bucketed_left_df.select(*by, "_period").distinct(), allowMissingColumns=True
        )
        .groupBy(*by, "_period")
        .agg(*named_exprs(_match=f"max_by(_match, _match.{right_time_col})"))
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = latest_per_bucket_df.withColumn(
        "_match", F.last("_match", ignorenulls=True).over(preceding_window)
    )
    candidates_df = bucketed_right_df.unionByName(seeds_df).selectExpr(
        "*", f"_match.{right_time_col} AS _time", "false AS _asks"
    )

    combined_df = bucketed_left_df.withColumn("_asks", F.lit(True)).unionByName(
        candidates_df, allowMissingColumns=True
    )
    bucket_window = (
        Window.partitionBy(*by, "_period")
        .orderBy("_time", "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched_df = combined_df.withColumn(
        "_match", F.last("_match", ignorenulls=True).over(bucket_window)
    )
    return matched_df.filter("_asks").select(*left.columns, "_match.*")


def _merge_spans(
    spans_df: DataFrame, by: Sequence[str], gap_seconds: int, max_cols: Sequence[str]
) -> DataFrame:
    series_window = Window.partitionBy(*by).orderBy("start_ts")
    idle_micros = F.unix_micros("start_ts") - F.unix_micros(
        F.lag("end_ts").over(series_window)
    )
    sessionized_df = spans_df.withColumn(
        "_breaks", idle_micros > gap_seconds * 1_000_000
    ).withColumn("_stretch", F.count_if("_breaks").over(series_window))
    return sessionized_df.groupBy(*by, "_stretch").agg(
        *named_exprs(
            start_ts="min(start_ts)", end_ts="max(end_ts)", n_rows="sum(n_rows)"
        ),
        *named_exprs(**{name: f"max({name})" for name in max_cols}),
    )


def sessionize(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    gap_seconds: int,
    max_cols: Mapping[str, str],
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Group consecutive rows at most `gap_seconds` apart into sessions with `start_ts`, `end_ts` and `n_rows`.

    `max_cols` maps each additional output column to the input column whose per-session maximum it holds.
    """
    events_df = df.select(
        *by,
        period_number(time_col, bucket_seconds).alias("_period"),
        *named_exprs(start_ts=time_col, end_ts=time_col, n_rows="1L", **max_cols),
    )
    partial_sessions_df = _merge_spans(
        events_df, [*by, "_period"], gap_seconds, list(max_cols)
    )
    return _merge_spans(partial_sessions_df, by, gap_seconds, list(max_cols)).drop(
        "_stretch"
    )
