"""Column expressions. Each takes column names (or SQL expressions) and uses built-in functions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Build one column per SQL expression, aliased to its keyword."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: str | float) -> str:
    """Format a string or number as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)
