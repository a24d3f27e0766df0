"""Keep the per-city mean tables current from the observation tables read as streams.

The state is one sum and one count per result table and city, kept by
Structured Streaming's state store and checkpointed with the query, so a
restart resumes with it.  No watermark is set: rows that arrive late or out
of timestamp order still count.  After every trigger both result tables are
replaced from the complete state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmoslake.operators.means import result_rows
from atmoslake.schemas import AIR_QUALITY_DATA, WEATHER_DATA
from atmoslake.sinks.warehouse import Warehouse
from atmoslake.streaming.landing import run_to_completion, table_stream


def _means(state: DataFrame, result_table: str, column: str) -> DataFrame:
    value = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    return (state.filter(F.col("result_table") == result_table)
            .select("city", value.alias(column)))


def publish_micro_batch(state: DataFrame, warehouse: Warehouse) -> None:
    state = state.persist()
    try:
        warehouse.replace_all({
            "avg_temperature": _means(state, "avg_temperature", "avg_temperature"),
            "avg_aqi": _means(state, "avg_aqi", "avg_aqi"),
        })
    finally:
        state.unpersist()


def run_average_stream(spark: SparkSession, weather_path: str, air_quality_path: str,
                       warehouse: Warehouse, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Fold newly added observation files into the means, publish, then stop."""
    weather = table_stream(spark, weather_path, WEATHER_DATA, max_files_per_trigger).select(
        F.lit("avg_temperature").alias("result_table"), "city", F.col("temperature").alias("v"))
    air = table_stream(spark, air_quality_path, AIR_QUALITY_DATA, max_files_per_trigger).select(
        F.lit("avg_aqi").alias("result_table"), "city", F.col("aqi").cast("double").alias("v"))
    state = (weather.unionByName(air).groupBy("result_table", "city")
             .agg(F.sum("v").alias("total"), F.count("v").alias("n")))
    writer = (state.writeStream.outputMode("complete")
              .foreachBatch(lambda batch, batch_id: publish_micro_batch(batch, warehouse)))
    run_to_completion(writer, checkpoint)


def published_means(warehouse: Warehouse) -> DataFrame:
    return result_rows(warehouse.read("avg_temperature"), warehouse.read("avg_aqi"))
