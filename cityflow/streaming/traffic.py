"""Streams of traffic readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions import named_exprs
from cityflow.functions.numbers import finite_or_null_columns
from cityflow.operators.joins import salted_join
from cityflow.operators.ranking import first_per_group, last_per_group
from cityflow.operators.scaling import compute_bounds
from cityflow.schema import READING_KEY, READING_NUMBERS
from cityflow.storage.folders import staged
from cityflow.storage.tables import Table
from cityflow.storage.warehouse import Warehouse
from cityflow.streaming.sinks import (
    LiveTable,
    append_changes,
    apply_batches,
    compact_changes,
)
from cityflow.traffic.cleaning import clean_readings, filter_usable_readings
from cityflow.traffic.quality import add_arrival_counts, arrival_counts
from cityflow.traffic.scores import SCORE_COLUMNS, hour_score, hourly_means

_SITE_HOUR_KEY = ["site_id", "hour_ts"]
_ARRIVAL_ORDER = ["ingested_at", "reading_id"]


def _get_earliest_readings(readings: DataFrame) -> DataFrame:
    return first_per_group(readings, READING_KEY, _ARRIVAL_ORDER)


def _replace_superseded_readings(table: Table, incoming_df: DataFrame) -> None:
    """Rewrite partitions where an incoming reading precedes the stored reading for the same key."""
    join_key = F.struct(*READING_KEY).alias("key")
    arrival_order = F.struct(*_ARRIVAL_ORDER)
    stored_df = table.read(table.partitions_of(incoming_df)).select(
        join_key, "obs_ts", arrival_order.alias("stored")
    )
    superseded_df = stored_df.join(
        incoming_df.select(join_key, arrival_order.alias("rival")), "key"
    ).filter("rival < stored")
    if affected_partitions := table.partitions_of(superseded_df):
        candidates_df = incoming_df.filter(table.partition().isin(affected_partitions))
        table.replace(
            _get_earliest_readings(
                table.read(affected_partitions).unionByName(candidates_df)
            ),
            affected_partitions,
        )


def store_first_readings(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> LiveTable:
    """Store the earliest reading per site, time and route by `ingested_at` and id, regardless of file order."""
    table = warehouse.table("live_traffic_store")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(
            _get_earliest_readings(batch_df).withColumns(
                finite_or_null_columns(READING_NUMBERS)
            ),
            warehouse.spark,
        ) as incoming_df:
            if table.exists():
                _replace_superseded_readings(table, incoming_df)
            table.insert_new(incoming_df, READING_KEY)

    return apply_batches(readings, table, process_batch, interval)


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    agg_exprs = named_exprs(
        travel_time_min="min(travel_time_min)", travel_time_max="max(travel_time_max)"
    )
    return ranges.groupBy("site_id").agg(*agg_exprs)


def _get_latest_revisions(hours: DataFrame) -> DataFrame:
    return last_per_group(hours, _SITE_HOUR_KEY, ["revision"])


def _refresh_hourly_scores(
    seen_table: Table, hourly_table: Table, ranges_table: Table
) -> None:
    """Reaggregate hours with new readings, and rescore the other hours of sites whose travel time range changed.

    The ranges are committed last, along with the progress marker. After an earlier failure, the same hours are redone.
    """
    version = seen_table.version()
    new_df = seen_table.read(since=ranges_table.notes().get("seen_version"))

    def write_revision(
        means_df: DataFrame, ranges: DataFrame, changed_ranges: DataFrame
    ) -> None:
        scored_df = salted_join(means_df, ranges, ["site_id"], ["hour_ts"]).withColumn(
            "traffic_real_score", hour_score()
        )
        hourly_table.append(
            scored_df.drop("travel_time_min", "travel_time_max").withColumn(
                "revision", F.lit(version)
            )
        )
        ranges_table.append(changed_ranges, seen_version=version)

    ranges = compute_bounds(new_df, ["travel_time"], ["site_id"])
    if not ranges_table.exists():
        write_revision(hourly_means(new_df), ranges, ranges)
        return
    affected_df = seen_table.read(seen_table.partitions_of(new_df)).join(
        new_df.select(_SITE_HOUR_KEY).distinct(), _SITE_HOUR_KEY, "left_semi"
    )
    stored_ranges = _merge_ranges(
        ranges_table.read().join(ranges, "site_id", "left_semi")
    )
    with staged(hourly_means(affected_df)) as means_df, staged(
        _merge_ranges(ranges.unionByName(stored_ranges))
    ) as current_ranges:
        stale_sites_df = stored_ranges.subtract(current_ranges).select("site_id")
        if not stale_sites_df.isEmpty():
            stale_hours_df = _get_latest_revisions(
                salted_join(
                    hourly_table.read(),
                    stale_sites_df,
                    ["site_id"],
                    ["hour_ts"],
                    "left_semi",
                )
            )
            means_df = means_df.unionByName(
                stale_hours_df.join(means_df, _SITE_HOUR_KEY, "left_anti").select(
                    means_df.columns
                )
            )
        write_revision(means_df, current_ranges, current_ranges.subtract(stored_ranges))
    compact_changes(ranges_table, _merge_ranges)


def maintain_hourly_scores(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> LiveTable:
    """Incrementally update each site's hourly scores to match a full recomputation, with exact route counts."""
    seen_table = warehouse.table("live_traffic_seen", "hour_ts")
    hourly_table = warehouse.table("live_traffic_hourly", "hour_ts")
    ranges_table = Table(warehouse.root / "live_traffic_ranges")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        seen_table.insert_new(clean_readings(batch_df, SCORE_COLUMNS), ["reading_id"])
        _refresh_hourly_scores(seen_table, hourly_table, ranges_table)

    return apply_batches(
        readings, hourly_table, process_batch, interval, _get_latest_revisions
    )


def monitor_quality(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> LiveTable:
    """Maintain fault counts, late row counts and a quality verdict per site and arrival hour."""
    report_table = warehouse.table("live_traffic_quality", "arrival_hour")
    return append_changes(
        readings, report_table, arrival_counts, add_arrival_counts, interval
    )


def maintain_route_status(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> LiveTable:
    """Maintain the latest clean reading for each route, by observation time."""
    route_key = ["site_id", "route"]
    value_columns = (
        "reading_id",
        "obs_ts",
        "avg_speed",
        "max_speed",
        "status",
        "latitude",
        "longitude",
    )

    def get_latest_readings(df: DataFrame) -> DataFrame:
        return last_per_group(df, route_key, ["obs_ts", "reading_id"])

    route_readings = (
        filter_usable_readings(readings)
        .filter("route IS NOT NULL")
        .select(*route_key, *value_columns)
    )
    return append_changes(
        route_readings,
        Table(warehouse.root / "live_route_status"),
        get_latest_readings,
        get_latest_readings,
        interval,
    )
