"""Dashboard page jobs. All panels of a page share one filter and are replaced atomically."""

import logging
from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.environment import patterns
from cityflow.environment.features import filter_usable_hours
from cityflow.functions import named_exprs
from cityflow.functions.calendar import within_dates
from cityflow.risk import maps
from cityflow.risk.pressure import current_situation
from cityflow.session import run_in_parallel
from cityflow.storage.folders import Folder, staged
from cityflow.storage.outputs import VersionedOutput
from cityflow.storage.warehouse import Warehouse
from cityflow.traffic import scores, summaries
from cityflow.traffic.cleaning import clean_readings, filter_by_status

log = logging.getLogger(__name__)

TRAFFIC_PAGE = "traffic_page"
ENVIRONMENT_PAGE = "env_page"

Panels = Mapping[str, DataFrame]


def _publish(page: VersionedOutput, panels: Panels) -> Panels:
    """Write each panel to its own subfolder of the page's next version, then read the panels back."""

    def write_panels(target: Folder) -> None:
        run_in_parallel(
            page.spark,
            lambda name: panels[name].write.parquet(f"{target.path}/{name}"),
            list(panels),
        )

    page.publish(write_panels)
    page_path = page.path()
    return {
        name: page.spark.read.schema(df.schema).parquet(f"{page_path}/{name}")
        for name, df in panels.items()
    }


def publish_traffic_page(
    warehouse: Warehouse,
    readings: DataFrame,
    zones: DataFrame,
    hours: DataFrame,
    statuses: Collection[str] = (),
) -> Panels:
    """Overwrite the traffic page, filtered by `statuses`. An empty collection disables the filter.

    The filtered readings are cleaned once and shared across panels. Only the map also uses the unfiltered readings.
    """
    points = clean_readings(readings, maps.POINT_COLUMNS)
    filtered_df = clean_readings(
        filter_by_status(readings, statuses), (*summaries.LISTED_COLUMNS, "hour_ts")
    )
    with staged(filtered_df) as staged_df:
        panels = {
            "figures": summaries.site_kpis(staged_df),
            "score": scores.current_scores(staged_df),
            "status_counts": summaries.status_counts(staged_df),
            "slowest_routes": summaries.slowest_routes(staged_df),
            "latest_readings": summaries.latest_readings(staged_df),
            "map": maps.build_map_points(
                points, zones, current_situation(hours, readings), statuses
            ),
        }
        return _publish(warehouse.output(TRAFFIC_PAGE), panels)


def build_traffic_overview(panels: Panels) -> DataFrame:
    """Summarize the traffic page as one row per site with matching readings. Ranked panels become arrays."""

    def collect_ranked(panel: str, rank_col: str, **columns: str) -> DataFrame:
        exprs = {
            name: f"sort_array(collect_list(struct({rank_col}, {col}))).{col}"
            for name, col in columns.items()
        }
        return panels[panel].groupBy("site_id").agg(*named_exprs(**exprs))

    layer_counts = {
        "traffic_points": "count_if(layer = 'traffic')",
        "zone_points": "count_if(layer = 'zone')",
    }
    panel_dfs = (
        panels["figures"].drop("first_ts"),
        panels["score"].selectExpr("site_id", "traffic_real_score AS current_score"),
        collect_ranked(
            "status_counts",
            "status_rank",
            statuses="status",
            status_readings="readings",
        ),
        collect_ranked("slowest_routes", "route_rank", slow_routes="route"),
        collect_ranked("latest_readings", "recency", latest_ids="reading_id"),
        panels["map"].groupBy("site_id").agg(*named_exprs(**layer_counts)),
    )
    overview = reduce(
        lambda left, right: left.join(right, "site_id", "left"), panel_dfs
    )
    return overview.withColumn(
        "slow_routes", F.coalesce("slow_routes", F.array())
    ).fillna(0, list(layer_counts))


def publish_environment_page(
    warehouse: Warehouse,
    hours: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> Panels:
    """Overwrite the environment page using the usable hours from `start_date` to `end_date`. None means unbounded.

    Hours are filtered first, so smoothing ignores data outside the range. An empty range logs a warning and
    produces empty panels.
    """
    usable_df = filter_usable_hours(
        hours.filter(within_dates("obs_ts", start_date, end_date))
    )
    panels = {
        "trend": patterns.no2_trend(usable_df),
        "pollutants": patterns.unpivot_pollutants(usable_df),
        "correlation": patterns.compute_correlations(usable_df),
        "extent": usable_df.groupBy("site_id").agg(
            *named_exprs(
                first_ts="min(obs_ts)", last_ts="max(obs_ts)", hours="count(*)"
            )
        ),
    }
    published = _publish(warehouse.output(ENVIRONMENT_PAGE), panels)
    if published["extent"].isEmpty():
        log.warning(
            "there is no usable hour from %s to %s",
            start_date or "the start",
            end_date or "the end",
        )
    return published


def build_environment_overview(panels: Panels) -> DataFrame:
    """Union the environment panels into one long-format table, with nulls in columns that do not apply."""
    null_other_item = "string(NULL) AS other_item"
    null_obs_ts = "CAST(NULL AS timestamp_ltz) AS obs_ts"
    bounds_expr = "stack(2, 'first', first_ts, 'last', last_ts) AS (item, obs_ts)"
    projections = {
        "trend": (
            "'nitrogen_dioxide' AS item",
            null_other_item,
            "obs_ts",
            "no2_smoothed AS value",
        ),
        "pollutants": (
            "pollutant AS item",
            null_other_item,
            "obs_ts",
            "concentration AS value",
        ),
        "correlation": (
            "variable_x AS item",
            "variable_y AS other_item",
            null_obs_ts,
            "correlation AS value",
        ),
        "extent": (bounds_expr, null_other_item, "double(hours) AS value"),
    }
    panel_dfs = (
        panels[name].selectExpr("site_id", f"'{name}' AS panel", *exprs)
        for name, exprs in projections.items()
    )
    return reduce(DataFrame.unionByName, panel_dfs)
