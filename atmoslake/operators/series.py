"""Readings over time: past means, sums for dashboards, and series without gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _values(rows: DataFrame, result_table: str, column: str, day: Column) -> DataFrame:
    return (rows.groupBy(day.alias("day"), "city").agg(F.sum(column).cast("double").alias("total"), F.count(column).alias("n"))
            .select("day", F.lit(result_table).alias("result_table"), "city", "total", "n"))


def mean_history(weather_data: DataFrame, air_quality_data: DataFrame, classified: DataFrame) -> DataFrame:
    """Both per-city means as a refresh at the end of each day would have found them.

    A day sees the stored histories and all responses that first landed by its
    end.  Readings are reduced to one sum per day and city; running totals over
    these give every day's means, also where a city had nothing new.
    """
    landed = classified.withColumn("day", F.to_date("landed_at"))
    usable, day = landed.where("stage is null"), F.col("day")
    before = F.lit(None).cast("date")  # the stored histories come before all days
    sums = (_values(weather_data, "avg_temperature", "temperature", before)
            .unionByName(_values(air_quality_data, "avg_aqi", "aqi", before))
            .unionByName(_values(usable.where("feed = 'weather'"), "avg_temperature", "temperature", day))
            .unionByName(_values(usable.where("feed = 'air_quality'"), "avg_aqi", "aqi", day)))
    city = ["result_table", "city"]
    days = landed.agg(F.sort_array(F.collect_set("day"))).scalar()
    # Each sum holds from its day to the next one of its city, or to the last refresh.
    order = Window.partitionBy(*city).orderBy(F.col("day").asc_nulls_first())
    running = sums.select(*city, "day", F.sum("total").over(order).alias("total"), F.sum("n").over(order).alias("n"),
                          F.lead("day").over(order).alias("until"))
    within = F.filter("days", lambda d: (F.col("day").isNull() | (d >= F.col("day"))) & (F.col("until").isNull() | (d < F.col("until"))))
    return (running.withColumn("days", days).withColumn("day", F.explode(within))
            .select("day", *city, F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("value")))


def analytics_rollup(classified: DataFrame, locations: DataFrame) -> DataFrame:
    """Readings of both feeds by day, month and all time, for each location, country and the world.

    Readings are summed up per location and day once; every coarser row is
    built from those sums.
    """
    sums = {"weather_readings": F.sum, "air_quality_readings": F.sum, "t_total": F.sum, "t_n": F.sum, "a_total": F.sum, "a_n": F.sum, "max_aqi": F.max}
    merged = [merge(name).alias(name) for name, merge in sums.items()]
    daily = (classified.where("stage is null").groupBy("location_id", F.to_date("fetched_at").alias("day"))
             .agg(F.count_if(F.col("feed") == "weather").alias("weather_readings"), F.count_if(F.col("feed") == "air_quality").alias("air_quality_readings"),
                  F.sum("temperature").alias("t_total"), F.count("temperature").alias("t_n"),
                  F.sum("aqi").alias("a_total"), F.count("aqi").alias("a_n"), F.max("aqi").alias("max_aqi"))
             .join(locations.select("location_id", "country"), "location_id"))
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in
                        (("day", F.col("day")), ("month", F.trunc("day", "month")), ("all", F.lit(None).cast("date")))])
    per_location = (daily.withColumn("p", F.explode(periods)).groupBy("p.period", "p.period_start", "location_id", "country").agg(*merged))
    places = F.array(*[F.struct(F.lit(name).alias("place"), location.alias("location_id"), country.alias("country")) for name, location, country in
                       (("location", F.col("location_id"), F.col("country")), ("country", F.lit(None).cast("long"), F.col("country")),
                        ("world", F.lit(None).cast("long"), F.lit(None).cast("string")))])
    rolled = (per_location.withColumn("at", F.explode(places)).groupBy("period", "period_start", "at.place", "at.location_id", "at.country")
              .agg(F.count(F.lit(1)).alias("reporting_locations"), *merged))
    return rolled.select(
        "period", "period_start", "place", "location_id", "country", "reporting_locations", "weather_readings", "air_quality_readings",
        F.when(F.col("t_n") > 0, F.col("t_total") / F.col("t_n")).alias("avg_temperature"),
        F.when(F.col("a_n") > 0, F.col("a_total") / F.col("a_n")).alias("avg_aqi"), "max_aqi")


def _filled(name: str) -> list[Column]:
    """A measure with its gaps on the straight line between its neighbours in time, and where that is so."""
    known = F.last(F.when(F.col(name).isNotNull(), F.struct("logical_hour", name)), ignorenulls=True)
    place = Window.partitionBy("location_id")
    before = known.over(place.orderBy("logical_hour").rowsBetween(Window.unboundedPreceding, 0))
    # Looking back in reverse order takes one pass, looking ahead one for each row.
    after = known.over(place.orderBy(F.desc("logical_hour")).rowsBetween(Window.unboundedPreceding, 0))

    def seconds(start: Column, end: Column) -> Column:
        return F.timestamp_diff("SECOND", start, end)

    share = F.try_divide(seconds(before["logical_hour"], F.col("logical_hour")), seconds(before["logical_hour"], after["logical_hour"]))
    line = F.when(F.col(name).isNull(), before[name] + share * (after[name] - before[name]))
    return [F.coalesce(name, line).alias(name), line.isNotNull().alias(f"{name}_filled")]


def gap_filled_series(classified: DataFrame, runs: DataFrame) -> DataFrame:
    """Temperature and AQI of every location for every scheduled hour, gaps interpolated."""
    scheduled = runs.where("run_type = 'scheduled'").select("run_id", "logical_hour").distinct()
    readings = (classified.where("stage is null").join(scheduled, "run_id").groupBy("location_id", "logical_hour")
                .agg(F.avg("temperature").alias("temperature"), F.avg("aqi").alias("aqi")))
    present = readings.where("temperature is not null or aqi is not null").select("location_id").distinct()
    grid = present.crossJoin(scheduled.select("logical_hour").distinct())
    return (grid.join(readings, ["location_id", "logical_hour"], "left")
            .select("location_id", "logical_hour", *_filled("temperature"), *_filled("aqi"))
            .select("location_id", "logical_hour", "temperature", "temperature_filled", "aqi", "aqi_filled"))
