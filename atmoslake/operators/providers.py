"""Comparison of what the two providers report about the same place and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoslake.operators.reports import KELVIN_OFFSET
from atmoslake.operators.responses import classify, first_landed

#: Where an air-quality body holds the temperature, in degrees Celsius.
AIR_QUALITY_TEMPERATURE = "$.data.current.weather.tp"


def provider_agreement(responses: DataFrame) -> DataFrame:
    """Per location, how far the weather provider's temperature lies above the air-quality provider's.

    Both are averaged per run first, so that every run with both weighs the
    same.  A large mean difference points to a location for which one provider
    describes another place.
    """
    stored = first_landed(classify(responses, numbers={"celsius": AIR_QUALITY_TEMPERATURE})).filter(F.col("stage").isNull())
    runs = (stored.withColumn("celsius", F.when(F.col("feed") == "air_quality", F.col("celsius")))
            .groupBy("run_id", "location_id")
            .agg((F.avg("temperature") - KELVIN_OFFSET - F.avg("celsius")).alias("difference")))
    return (runs.filter(F.col("difference").isNotNull()).groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("difference").alias("mean_difference"),
                 F.avg(F.abs("difference")).alias("mean_abs_difference")))
