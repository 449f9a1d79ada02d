"""Summary metrics and rankings for clean readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityflow.functions import named_exprs
from cityflow.functions.calendar import is_rush_hour, utc_date
from cityflow.functions.labels import GREY, STATUS_COLOURS, lookup
from cityflow.operators.ranking import top_per_group

# A reading is slow if its speed is below this fraction of the speed limit.
SLOW_SPEED_RATIO = 0.45

LISTED_COLUMNS = ("obs_ts", "route", "avg_speed", "max_speed", "travel_time", "status")


def site_kpis(clean_df: DataFrame) -> DataFrame:
    """Compute each site's reading and route counts, mean speed, slow and congested counts, and time range."""
    return clean_df.groupBy("site_id").agg(
        *named_exprs(
            readings="count(*)",
            routes_observed="count(DISTINCT route)",
            mean_speed="avg(avg_speed)",
            slow_readings=f"count_if(avg_speed < {SLOW_SPEED_RATIO}D * max_speed)",
            congested_readings="count_if(status = 'congested')",
            first_ts="min(obs_ts)",
            last_ts="max(obs_ts)",
        )
    )


def slowest_routes(clean_df: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the `top_n` routes with the lowest mean speed for each site.

    Speeds are compared at nine decimal places so that floating-point summation order cannot break ties.
    """
    route_stats = (
        clean_df.filter("route IS NOT NULL")
        .groupBy("site_id", "route")
        .agg(
            *named_exprs(
                mean_speed="avg(avg_speed)",
                mean_limit="avg(max_speed)",
                readings="count(*)",
            )
        )
    )
    ranked = top_per_group(
        route_stats,
        ["site_id"],
        [F.round("mean_speed", 9), F.col("route")],
        top_n,
        "route_rank",
    )
    return ranked.select(
        "site_id", "route", "route_rank", "mean_speed", "mean_limit", "readings"
    )


def status_counts(clean_df: DataFrame) -> DataFrame:
    """Count readings per site and status, with each status's share, frequency rank and display colour."""
    counts = clean_df.groupBy("site_id", "status").agg(
        *named_exprs(readings="count(*)")
    )
    # Each window partition has one row per status, regardless of how many readings the site has.
    site_window = Window.partitionBy("site_id")
    return counts.withColumns(
        {
            "share": F.col("readings") / F.sum("readings").over(site_window),
            "status_rank": F.row_number().over(
                site_window.orderBy(F.desc("readings"), F.asc_nulls_last("status"))
            ),
            "colour": lookup("status", STATUS_COLOURS, GREY),
        }
    )


def latest_readings(clean_df: DataFrame, top_n: int = 30) -> DataFrame:
    """Return each site's `top_n` latest readings by observation time, ranked in `recency`."""
    latest = top_per_group(
        clean_df,
        ["site_id"],
        [F.desc("obs_ts"), F.desc("reading_id")],
        top_n,
        "recency",
    )
    return latest.select("reading_id", "site_id", "recency", *LISTED_COLUMNS)


def rush_hour_slowdown(clean_df: DataFrame) -> DataFrame:
    """Compare each route's mean rush-hour speed with its mean off-peak speed."""
    flagged = clean_df.filter("route IS NOT NULL").withColumn(
        "rush", is_rush_hour("obs_ts")
    )
    speeds = flagged.groupBy("site_id", "route").agg(
        *named_exprs(
            rush_readings="count_if(rush)",
            other_readings="count_if(NOT rush)",
            rush_speed="avg(avg_speed) FILTER (WHERE rush)",
            other_speed="avg(avg_speed) FILTER (WHERE NOT rush)",
        )
    )
    return speeds.selectExpr(
        "*", "IF(other_speed > 0, rush_speed / other_speed, NULL) AS speed_ratio"
    )


def approx_distinct_routes(clean_df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the network's distinct route count per date, plus a grand total row with a null date.

    Theta sketches are exact up to 2 ** `precision` routes; above that, the standard error is 0.8% by default.
    They are unaffected by row order and duplicates, and the daily sketches are merged to get the total.
    """
    daily = (
        clean_df.filter("route IS NOT NULL")
        .groupBy(utc_date("obs_ts").alias("obs_date"))
        .agg(
            *named_exprs(
                readings="count(*)",
                sketch=f"theta_sketch_agg(xxhash64(site_id, route), {precision})",
            )
        )
    )
    estimate = f"theta_sketch_estimate(theta_union_agg(sketch, {precision}))"
    agg_exprs = named_exprs(
        readings="coalesce(sum(readings), 0)",
        routes_estimate=f"coalesce({estimate}, 0)",
    )
    # Unlike a rollup, a global aggregate returns a row even for empty input.
    return (
        daily.groupBy("obs_date")
        .agg(*agg_exprs)
        .unionByName(daily.agg(*agg_exprs), allowMissingColumns=True)
    )


def approx_medians(clean_df: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate the median travel time and speed per site, plus network-wide rows with a null site.

    The relative rank error of each estimate is at most 1 / `accuracy`.
    """
    measures = ("travel_time", "avg_speed")
    medians = clean_df.rollup("site_id").agg(
        *named_exprs(
            n_values="count(*)",
            **{
                name: f"percentile_approx({name}, 0.5, {accuracy})" for name in measures
            },
        )
    )
    unpivoted = medians.unpivot(
        ["site_id", "n_values"], list(measures), "measure", "median_estimate"
    )
    return unpivoted.select("site_id", "measure", "n_values", "median_estimate")
