"""Validation and flattening of landed responses.

Every landed response ends in exactly one of two places: a typed
observation row (``weather_data`` or ``air_quality_data``) or a quarantined
reject that names the stage where it failed:

``transport``
    the request got no response (status or body missing);
``decode``
    the body is not valid JSON or not a JSON object;
``gate``
    the provider refused the request: status other than 200, or the feed's
    top-level key (``main`` for weather, ``data`` for air quality) is absent.
    The reason is the top-level ``message``;
``shape``
    a field the observation needs is absent or of the wrong kind;
``type``
    a field cannot be stored in its column: text where a number belongs, a
    number beyond 32 bits, or a string longer than the column allows.

Design for scale: the body is parsed and classified in the map stage, before
any shuffle.  Copies of a response (the same ``request_id`` landed twice)
are removed afterwards, on the narrow typed rows, so the large bodies never
cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from atmoslake.functions import payload as pl
from atmoslake.schemas import CITY_MAX_CHARS, DESCRIPTION_MAX_CHARS, POLLUTANT_MAX_CHARS

# JSON paths each feed's observation is built from.
WEATHER_GATE_KEY = "$.main"
AIR_QUALITY_GATE_KEY = "$.data"
WEATHER_PATHS = {
    "temperature": "$.main.temp",
    "humidity": "$.main.humidity",
    "pressure": "$.main.pressure",
    "label": "$.weather[0].description",
}
AIR_QUALITY_PATHS = {
    "aqi": "$.data.current.pollution.aqius",
    "label": "$.data.current.pollution.mainus",
}

RESPONSE_KEYS = ["request_id", "feed", "location_id", "city", "state", "country",
                 "run_id", "fetched_at", "landed_at", "status"]


def classify(responses: DataFrame, partitions: int | None = None, numbers: dict[str, str] | None = None) -> DataFrame:
    """Parse and check every landed row; one output row per input row.

    ``partitions`` deals the rows out anew before they are parsed.  That moves
    every body, so it is only for a table stored as a few unsplittable files.
    ``numbers`` names further columns to fill from JSON paths, for responses
    of either feed that hold a number there.

    Adds ``stage`` and ``reason`` (both NULL for a usable response) and the
    typed observation fields, which are filled only for usable responses.

    The work is split into projections (the JSON nodes, their kinds, the
    rules), so that each path is looked up once per row and not once per rule.
    A feed's observation has a first number, and in weather two more, and a
    label: each row looks up only the paths of its own feed.
    """
    numbers = numbers or {}
    parsed = pl.with_payload(responses.repartition(partitions) if partitions else responses)
    p = F.col("payload")
    is_weather, is_air = F.col("feed") == "weather", F.col("feed") == "air_quality"
    keys = [F.col(c) for c in RESPONSE_KEYS]

    def of_feed(weather_path: str, air_path: str) -> Column:
        return F.when(is_weather, pl.node(p, weather_path)).when(is_air, pl.node(p, air_path))

    nodes = parsed.select(
        *keys, "body", p,
        of_feed(WEATHER_GATE_KEY, AIR_QUALITY_GATE_KEY).isNull().alias("_no_gate_key"),
        of_feed(WEATHER_PATHS["temperature"], AIR_QUALITY_PATHS["aqi"]).alias("_first"),
        F.when(is_weather, pl.node(p, WEATHER_PATHS["humidity"])).alias("_humidity"),
        F.when(is_weather, pl.node(p, WEATHER_PATHS["pressure"])).alias("_pressure"),
        of_feed(WEATHER_PATHS["label"], AIR_QUALITY_PATHS["label"]).alias("_label"),
        *[pl.node(p, path).alias(f"_more_{name}") for name, path in numbers.items()])

    slots = ("_first", "_humidity", "_pressure", *[f"_more_{name}" for name in numbers])
    refused = (F.col("status") != 200) | F.col("_no_gate_key")
    kinds = nodes.select(
        *keys, F.col("body").isNull().alias("_no_body"), F.xxhash64("body").alias("body_digest"),
        pl.is_object(p, F.col("body")).alias("_decoded"), refused.alias("_refused"),
        F.when(refused, pl.message_text(p)).alias("_message"),
        *slots, *[pl.kind(F.col(slot)).alias(f"{slot}_kind") for slot in slots],
        pl.kind(F.col("_label")).alias("_label_kind"), pl.as_text(F.col("_label")).alias("_label"))

    def number_ok(slot: str) -> Column:
        """JSON null counts as a number; SQL NULL, an absent node, gives NULL."""
        k = F.col(f"{slot}_kind")
        return (k.isin(*pl.NUMERIC_KINDS) | k.startswith("DECIMAL") | (k == "VOID")
                | ((k == "STRING") & pl.as_text(F.col(slot)).rlike(pl.NUMBER_TEXT)))

    values = kinds.select(
        *keys, "_no_body", "body_digest", "_decoded", "_refused", "_message", "_label", "_label_kind",
        *[number_ok(slot).alias(f"{slot}_ok") for slot in slots],
        *[F.when(number_ok(slot), pl.as_double(F.col(slot))).alias(slot) for slot in slots])

    first, humidity, pressure, label = (F.col(c) for c in ("_first", "_humidity", "_pressure", "_label"))
    whole = {"humidity": F.round(humidity, 0), "pressure": F.round(pressure, 0), "aqi": F.round(first, 0)}
    absent = (F.col("_first_ok").isNull() | F.col("_label_kind").isNull()
              | (is_weather & (F.col("_humidity_ok").isNull() | F.col("_pressure_ok").isNull())))
    label_ok = F.col("_label_kind").isin("STRING", "VOID") & F.coalesce(
        F.length(label) <= F.when(is_weather, DESCRIPTION_MAX_CHARS).otherwise(POLLUTANT_MAX_CHARS), F.lit(True))
    numbers_ok = F.col("_first_ok") & F.when(
        is_weather, F.col("_humidity_ok") & F.col("_pressure_ok") & pl.fits_int(whole["humidity"]) & pl.fits_int(whole["pressure"])
    ).otherwise(pl.fits_int(whole["aqi"]))
    rules = [  # the first that holds says where the response failed
        ("transport", F.col("status").isNull() | F.col("_no_body"), F.lit("no response")),
        ("decode", ~F.col("_decoded"), F.lit("not a JSON object")),
        ("gate", F.col("_refused"), F.col("_message")),
        ("shape", absent, F.lit("missing field")),
        ("type", (F.length("city") > CITY_MAX_CHARS) | ~label_ok | ~numbers_ok, F.lit("bad value")),
    ]
    failed = F.coalesce(*[F.when(holds, F.struct(F.lit(stage).alias("stage"), reason.alias("reason")))
                          for stage, holds, reason in rules])

    checked = values.withColumn("_failed", failed)
    weather = F.col("_failed").isNull() & is_weather
    air = F.col("_failed").isNull() & is_air
    return checked.select(
        *keys, "body_digest", "_failed.stage", "_failed.reason",
        F.when(weather, first).alias("temperature"),
        F.when(weather, whole["humidity"].cast("int")).alias("humidity"),
        F.when(weather, whole["pressure"].cast("int")).alias("pressure"),
        F.when(weather, label).alias("weather_description"),
        F.when(air, whole["aqi"].cast("int")).alias("aqi"),
        F.when(air, label).alias("main_pollutant"),
        F.when(air, first).alias("concentration"),
        *[F.when(weather | air, F.col(f"_more_{name}")).alias(name) for name in numbers])


def _missing_body(df: DataFrame) -> Column:
    if "body" in df.columns:
        return F.col("body").isNull()
    if "body_missing" in df.columns:
        return F.col("body_missing")
    if "stage" in df.columns:
        return F.coalesce(F.col("stage") == "transport", F.lit(False))
    return F.lit(False)


def first_landed(df: DataFrame) -> DataFrame:
    """Keep one row per ``request_id``: the copy that landed first.

    Copies of a response normally agree on everything but ``landed_at``.
    When two land at the same moment, a copy with a status and a body is
    preferred; the remaining columns only make the choice deterministic.
    Spark inserts a partial per-group limit before the shuffle, so repeated
    copies are dropped map-side where possible.
    """
    leading = ["request_id", "landed_at", "status", "body", "body_missing"]
    rest = [F.col(c) for c in df.columns
            if c not in leading and not isinstance(df.schema[c].dataType, VariantType)]
    # One 64-bit hash of the remaining columns settles any remaining tie
    # deterministically without comparing every column.
    order = [F.col("landed_at").asc_nulls_last(), F.col("status").asc_nulls_last(),
             _missing_body(df).asc(), F.xxhash64(*rest).asc()]
    window = Window.partitionBy("request_id").orderBy(*order)
    return (df.withColumn("_copy", F.row_number().over(window))
            .filter(F.col("_copy") == 1)
            .drop("_copy"))


def outcomes(responses: DataFrame) -> DataFrame:
    """One classified row per distinct ``request_id`` (earliest landed copy)."""
    return first_landed(classify(responses))


def fetch_errors(classified: DataFrame) -> DataFrame:
    """Quarantine rows: every response that yields no observation."""
    return (classified.filter(F.col("stage").isNotNull())
            .select("request_id", "feed", "city", "run_id", "stage", "reason"))


def ingest_outcomes(classified: DataFrame, *more: str) -> DataFrame:
    """Per response: stored or rejected, with the reject's stage and reason, and more of its columns if named."""
    return classified.select(
        "request_id", "feed", "city", *more,
        F.when(F.col("stage").isNull(), "stored").otherwise("rejected").alias("outcome"),
        "stage", "reason")


def weather_rows(classified: DataFrame) -> DataFrame:
    """Typed weather observations keyed by ``request_id``."""
    return (classified.filter((F.col("feed") == "weather") & F.col("stage").isNull())
            .select("request_id", "city", F.col("fetched_at").alias("timestamp"),
                    "temperature", "humidity", "pressure", "weather_description"))


def air_quality_rows(classified: DataFrame) -> DataFrame:
    """Typed air-quality observations keyed by ``request_id``.

    ``concentration`` repeats the AQI as a double, as the stored table does.
    """
    return (classified.filter((F.col("feed") == "air_quality") & F.col("stage").isNull())
            .select("request_id", "city", F.col("fetched_at").alias("timestamp"),
                    "aqi", "main_pollutant", "concentration"))


def past_gate(classified: DataFrame) -> DataFrame:
    """Responses the provider accepted: stored, or rejected only at shape or type."""
    return classified.filter(F.col("stage").isNull() | F.col("stage").isin("shape", "type"))


def weather_observations(responses: DataFrame) -> DataFrame:
    return weather_rows(outcomes(responses))


def air_quality_observations(responses: DataFrame) -> DataFrame:
    return air_quality_rows(outcomes(responses))
