"""Column expressions over landed JSON response bodies.

Bodies are parsed once into Spark's VARIANT type.  Every other expression
here navigates that value by path, so the checks below stay inside the JVM
and whole-stage code generation, with no Python per row.

Absent and null are different things for the gate and shape rules: a path
that is missing yields SQL NULL from ``node``, while an explicit JSON null
yields a variant holding null (``is_variant_null``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Repeated keys in a JSON object are accepted, the last value counting.  The
# setting is read while a parsing plan is analysed, so it is kept on for the
# session rather than toggled around one call.
JSON_PARSE_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# A string that holds a decimal number, optionally signed, with an optional
# fraction and exponent ("281.5", "-7", "1e3").
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A valid body is a JSON object when its first non-blank character opens one.
OBJECT_START = r"^[ \t\n\r]*\{"

INT_MIN = -2147483648
INT_MAX = 2147483647

NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def enable_json_parsing(spark: SparkSession) -> None:
    """Turn on the parser options the payload rules rely on."""
    for key, value in JSON_PARSE_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


# Bodies are parsed as the first element of a JSON array.  Paths are read under ``$[0]``.
ROOT = "$[0]"


def with_payload(df: DataFrame, body: str = "body", name: str = "payload") -> DataFrame:
    """Add the body parsed as VARIANT (wrapped in an array); NULL unless the whole body is one JSON value.

    The parser stops after the first complete value and ignores what follows.
    The array therefore ends with a digest of the body: only if that is found
    right after the body's value was the body nothing but that value.
    """
    enable_json_parsing(df.sparkSession)
    digest = F.xxhash64(body).cast("string")
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(',"'), digest, F.lit('"]')))
    whole = F.try_variant_get(F.col(name), "$[1]", "string") == digest
    return df.withColumn(name, parsed).withColumn(name, F.when(whole, F.col(name)))


def is_object(payload: Column, body: Column) -> Column:
    """The body is a JSON object rather than an array, a scalar or no JSON."""
    return payload.isNotNull() & body.rlike(OBJECT_START)


def node(payload: Column, path: str) -> Column:
    """The value at ``path`` ("$.main.temp") as VARIANT; SQL NULL when absent."""
    return F.try_variant_get(payload, ROOT + path[1:], "variant")


def kind(value: Column) -> Column:
    """The JSON kind of a variant value: STRING, BIGINT, DECIMAL(p,s), VOID, OBJECT<...>..."""
    return F.schema_of_variant(value)


def as_double(value: Column) -> Column:
    """Numeric value of a number-like variant; NULL for JSON null."""
    return F.try_variant_get(value, "$", "double")


def fits_int(rounded_value: Column) -> Column:
    """A rounded value that fits a 32-bit integer column (NULL counts as fitting)."""
    return rounded_value.isNull() | rounded_value.between(INT_MIN, INT_MAX)


def as_text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def message_text(payload: Column, path: str = "$.message") -> Column:
    """The message at ``path`` as text, JSON text for non-strings, else 'Unknown error'."""
    msg = node(payload, path)
    return (F.when(msg.isNull(), F.lit("Unknown error"))
            .when(kind(msg) == "STRING", as_text(msg))
            .otherwise(F.to_json(msg)))


def archive_name(feed: Column, city: Column) -> Column:
    """Name of a latest-payload archive entry: ``<feed>_data_<city>``."""
    return F.concat(feed, F.lit("_data_"), city)
