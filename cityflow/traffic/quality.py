"""Quality figures, the publication gate and the column rules of traffic readings."""

from pyspark.sql import Column, DataFrame

from cityflow.functions import literal, named_exprs
from cityflow.functions.calendar import floor_hour
from cityflow.functions.labels import first_matching_label
from cityflow.functions.numbers import finite_or_null
from cityflow.functions.parsing import category, is_blank
from cityflow.operators.checks import check_rules
from cityflow.traffic.cleaning import MAX_VALID_SPEED

# The statuses and road classes that the feed documents.
STATUSES = ("freeflow", "heavy", "congested", "unknown")
ROAD_CLASSES = (
    "Réseau de distribution principale",
    "Réseau d'appui",
    "Réseau d'armature",
    "Réseau national",
)

LATENESS_THRESHOLD = "INTERVAL 2 HOURS"

_VALID_STATUSES = ", ".join(map(literal, STATUSES))
_VALID_CLASSES = ", ".join(map(literal, ROAD_CLASSES))

_FAULT_CONDITIONS = {
    "null_route": "route IS NULL",
    "null_speed": "avg_speed IS NULL",
    "null_time": "obs_ts IS NULL",
    "speed_out_of_range": f"avg_speed NOT BETWEEN 0 AND {MAX_VALID_SPEED}",
}
QUALITY_CHECK_COLUMNS = ("obs_ts", "route", "avg_speed", "status")
ARRIVAL_COUNTS = ("total_rows", *_FAULT_CONDITIONS, "invalid_status", "late_rows")

# Validation rules for clean readings. A rule that evaluates to null is not a violation.
_RULES = {
    "route_present": "route IS NOT NULL",
    "route_not_blank": "NOT blank_route",
    "speed_range": f"avg_speed BETWEEN 0 AND {MAX_VALID_SPEED}",
    "limit_positive": "max_speed > 0",
    "travel_time_range": "travel_time >= 0",
    "reliability_range": "reliability BETWEEN 0 AND 100",
    "status_valid": f"status IN ({_VALID_STATUSES})",
    "road_class_valid": f"road_class IN ({_VALID_CLASSES})",
}
RULE_COLUMNS = (
    "route",
    "avg_speed",
    "max_speed",
    "travel_time",
    "reliability",
    "status",
    "road_class",
)


def _normalise_for_checks(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {"avg_speed": finite_or_null("avg_speed"), "status": category("status")}
    )


def _quality_gate_verdict(invalid_count_expr: str) -> Column:
    """Return the first failed check, or "pass". Null routes, null timestamps and duplicates do not fail the gate."""
    return first_matching_label(
        {
            "no_rows": "total_rows = 0",
            "null_speed": "null_speed > 0",
            "speed_out_of_range": "speed_out_of_range > 0",
            "invalid_status": f"{invalid_count_expr} > 0",
        },
        otherwise="pass",
    )


def count_duplicates(readings: DataFrame) -> DataFrame:
    """Return one row per raw reading, with the columns `site_quality` checks and its row count in `copies`."""
    return readings.groupBy("reading_id", "site_id", *QUALITY_CHECK_COLUMNS).agg(
        *named_exprs(copies="count(*)")
    )


def site_quality(
    readings: DataFrame, sites: DataFrame, unlisted: bool = False, itemised: bool = True
) -> DataFrame:
    """Return each site's fault counts and quality gate `verdict`.

    `readings` must be deduplicated, as clean readings are, or come from `count_duplicates`. Set `unlisted` to
    include sites that have readings but no row in `sites`. If `itemised` is false, `invalid_statuses` holds the
    number of distinct invalid statuses instead of a list, which keeps rows small at any cardinality.
    """
    weighted = _normalise_for_checks(readings).select(
        "site_id",
        *named_exprs(
            **_FAULT_CONDITIONS,
            invalid=f"IF(status IN ({_VALID_STATUSES}), NULL, status)",
            copies="copies" if "copies" in readings.columns else "1L",
        ),
    )
    counts = {"total_rows": "sum(copies)"} | {
        name: f"sum(copies) FILTER (WHERE {name})" for name in _FAULT_CONDITIONS
    }
    # Group by invalid status first so that the pass over all rows stays a plain hash aggregate.
    by_status = weighted.groupBy("site_id", "invalid").agg(
        *named_exprs(**counts, duplicates="sum(copies - 1)")
    )
    invalid_expr, default_expr = (
        ("sort_array(collect_list(invalid))", "array()")
        if itemised
        else ("count(invalid)", "0")
    )
    metrics = by_status.groupBy("site_id").agg(
        *named_exprs(**{name: f"sum({name})" for name in (*counts, "duplicates")}),
        *named_exprs(invalid_statuses=invalid_expr),
    )
    report = sites.select("site_id").join(
        metrics, "site_id", "full" if unlisted else "left"
    )
    return report.selectExpr(
        "site_id",
        *(f"coalesce({name}, 0) AS {name}" for name in counts),
        f"coalesce(invalid_statuses, {default_expr}) AS invalid_statuses",
        "coalesce(duplicates, 0) AS duplicates",
    ).withColumn(
        "verdict",
        _quality_gate_verdict(
            "size(invalid_statuses)" if itemised else "invalid_statuses"
        ),
    )


def arrival_counts(readings: DataFrame) -> DataFrame:
    """Count faulty and late-arriving raw rows per site and `arrival_hour`. Counts are additive across batches."""
    conditions = _FAULT_CONDITIONS | {
        "invalid_status": f"status NOT IN ({_VALID_STATUSES})",
        "late_rows": f"obs_ts < ingested_at - {LATENESS_THRESHOLD}",
    }
    return (
        _normalise_for_checks(readings)
        .groupBy("site_id", floor_hour("ingested_at").alias("arrival_hour"))
        .agg(
            *named_exprs(
                total_rows="count(*)",
                **{name: f"count_if({expr})" for name, expr in conditions.items()},
            )
        )
        .withColumn("verdict", _quality_gate_verdict("invalid_status"))
    )


def add_arrival_counts(counts: DataFrame) -> DataFrame:
    """Sum `arrival_counts` rows per site and arrival hour, and recompute the verdict."""
    totals = counts.groupBy("site_id", "arrival_hour").agg(
        *named_exprs(**{name: f"sum({name})" for name in ARRIVAL_COUNTS})
    )
    return totals.withColumn("verdict", _quality_gate_verdict("invalid_status"))


def count_rule_violations(clean_df: DataFrame) -> DataFrame:
    """Count the clean readings that violate each validation rule, per site."""
    rules = {
        name: named_exprs(checked_rows="count(*)", violations=f"count_if(NOT ({rule}))")
        for name, rule in _RULES.items()
    }
    return check_rules(
        clean_df.withColumn("blank_route", is_blank("route")), ["site_id"], rules
    )


def profile_categories(clean_df: DataFrame) -> DataFrame:
    """Count readings and sites for each observed status and road class, and flag whether the value is documented."""
    counts = clean_df.groupBy("site_id", "status", "road_class").count()
    unpivoted = counts.unpivot(
        ["site_id", "count"], ["status", "road_class"], "field", "value"
    ).filter("value IS NOT NULL")
    return unpivoted.groupBy("field", "value").agg(
        *named_exprs(
            readings="sum(count)",
            n_sites="count(DISTINCT site_id)",
            is_valid=f"IF(field = 'status', value IN ({_VALID_STATUSES}), value IN ({_VALID_CLASSES}))",
        )
    )
