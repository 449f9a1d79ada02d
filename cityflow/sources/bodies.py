"""Parse JSON bodies against an explicit schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_json_body(df: DataFrame, schema: str) -> DataFrame:
    """Parse the JSON string in `body` into a `document` column with the given schema.

    `document` is null for malformed JSON, such as a truncated body. A missing field or type mismatch nulls
    only the affected field. Field names are case-sensitive.

    `from_json` is fast, but cannot distinguish a type mismatch from malformed JSON, so bodies that it marks
    as corrupt are reparsed as variants.
    """
    # Both parsers stop after the first value, so wrap the body to detect trailing content: it either adds an array
    # element or prevents `end` from being read. The body cannot spoof this sentinel, which is its own hash.
    sentinel = "xxhash64(body)"
    wrapped_json = f"""concat('{{"bodies":[', body, '],"end":', {sentinel}, '}}')"""
    wrapper_fields = f"bodies: array<{schema}>, `end`: bigint, misfit: string"
    parsed = F.from_json(
        F.expr(wrapped_json), f"struct<{wrapper_fields}>", _STRICT_JSON_OPTIONS
    )
    variant_fallback = f"try_variant_get(try_parse_json({wrapped_json}), '$', 'struct<{wrapper_fields}>')"
    # Spark inlines a projected expression into every filter on it. Using a generator evaluates it only once.
    wrapper = F.expr(
        f"explode(array(IF(_parsed.misfit IS NULL, _parsed, {variant_fallback})))"
    )
    # The nested-array check catches the remaining case: a body that closes the array and opens one under a new key.
    is_valid = f"_wrapper.end = {sentinel} AND size(_wrapper.bodies) = 1 AND json_array_length(concat('[[', body, ']]')) = 1"
    return (
        df.withColumn("_parsed", parsed)
        .withColumn("_wrapper", wrapper)
        .withColumn(
            "document",
            F.expr(f"explode(array(IF({is_valid}, get(_wrapper.bodies, 0), NULL)))"),
        )
        .drop("_parsed", "_wrapper")
    )
