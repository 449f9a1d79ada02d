"""Permissive string parsing: malformed input becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityflow.functions import literal
from cityflow.functions.numbers import finite_or_null

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spark's casts alone would also accept "1.0d", "NaN", a bare year or a time zone name.
_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def parse_number(text: str) -> Column:
    """Parse a decimal string as a finite double, allowing surrounding whitespace and an exponent."""
    # Failed casts throw internally, which is expensive, so validate the format before casting.
    return finite_or_null(
        f"double(IF({text} RLIKE r'{_DECIMAL_PATTERN}', {text}, NULL))"
    )


def _parse_timestamp_sql(text: str) -> str:
    after_minutes = f"substr({text}, 17)"
    seconds_padding = f"IF(startswith({after_minutes}, ':'), '', ':00')"
    has_offset = " OR ".join(
        f"contains({after_minutes}, '{marker}')" for marker in "Z+-"
    )
    normalized = f"concat(substr({text}, 1, 16), {seconds_padding}, {after_minutes}, IF({has_offset}, '', 'Z'))"
    return f"CASE WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN try_cast({normalized} AS timestamp_ltz) END"


def parse_timestamp(text: str) -> Column:
    """Parse an ISO 8601 timestamp. A missing offset means UTC, regardless of the session time zone."""
    return F.expr(_parse_timestamp_sql(text))


def parse_timestamps(array_col: str) -> Column:
    """Apply `parse_timestamp` to each element of an array."""
    return F.expr(f"transform({array_col}, entry -> {_parse_timestamp_sql('entry')})")


def category(text: str) -> Column:
    """Normalize a categorical value by trimming whitespace and lowercasing."""
    # Trimming by character set is slow, so skip it for strings that start and end with visible ASCII characters.
    is_trimmed = (
        f"{text} BETWEEN '!' AND '~' AND substr({text}, -1) BETWEEN '!' AND '~'"
    )
    return F.expr(
        f"lower(IF({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)})))"
    )


def is_blank(text: str) -> Column:
    """Return whether the string is empty or contains only whitespace."""
    return F.expr(f"btrim({text}, {literal(WHITE_SPACE)}) = ''")
