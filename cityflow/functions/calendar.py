"""Date and time parts of a timestamp, always in UTC.

They are computed from epoch seconds, so results do not depend on the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Morning and evening rush hours.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)


def _period_number_sql(instant: str, period_seconds: int) -> str:
    return f"floor(unix_seconds({instant}) / {period_seconds})"


def _hour_sql(instant: str) -> str:
    return f"int(pmod({_period_number_sql(instant, HOUR_SECONDS)}, 24))"


def _date_sql(instant: str) -> str:
    return f"date_from_unix_date(int({_period_number_sql(instant, DAY_SECONDS)}))"


def floor_hour(instant: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.expr(
        f"timestamp_seconds({_period_number_sql(instant, HOUR_SECONDS)} * {HOUR_SECONDS})"
    )


def period_number(instant: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length time bucket containing the timestamp, counted from the epoch."""
    return F.expr(_period_number_sql(instant, period_seconds))


def utc_date(instant: str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.expr(_date_sql(instant))


def hour_of_day(instant: str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.expr(_hour_sql(instant))


def day_of_week(instant: str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.expr(f"weekday({_date_sql(instant)})")


def day_name(instant: str) -> Column:
    """Return the English name of the weekday."""
    names = (
        "'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'"
    )
    return F.expr(f"elt(weekday({_date_sql(instant)}) + 1, {names})")


def month_of_year(instant: str) -> Column:
    """Return the month, from 1 to 12."""
    return F.expr(f"month({_date_sql(instant)})")


def is_weekend(instant: str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return F.expr(f"weekday({_date_sql(instant)}) >= 5")


def is_rush_hour(instant: str) -> Column:
    """Return whether the timestamp falls in a rush hour, regardless of the day of the week."""
    return F.expr(f"{_hour_sql(instant)} IN {RUSH_HOURS}")


def before_date(instant: str, cutoff_date: date) -> Column:
    """Return whether the timestamp is before the start of `cutoff_date`."""
    return F.expr(f"{instant} < timestamp_ltz'{cutoff_date.isoformat()} 00:00:00Z'")


def within_dates(
    instant: str, start_date: date | None, end_date: date | None
) -> Column:
    """Return whether the timestamp is in the inclusive date range; None leaves that end unbounded.

    Comparing the column directly allows predicate pushdown to the Parquet scan.
    """
    condition = F.lit(True)
    if start_date is not None:
        condition &= ~before_date(instant, start_date)
    if end_date is not None:
        condition &= before_date(instant, end_date + timedelta(days=1))
    return condition
