"""Forecasts of daily mean temperatures from the stored history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days before the first forecast day that tell how warm it is now for the time of year.
RECENT_DAYS = 7


def temperature_forecast(weather_data: DataFrame, first_day: dt.date) -> DataFrame:
    """Per city and day from ``first_day`` on: the measured mean temperature and its forecast.

    A day's shift is how much warmer than usual all cities were on it.  A city's
    forecast is its mean temperature without the shifts of the days it was read
    on, plus the shift of the last week before ``first_day``.  Only earlier
    readings are learned from.  Readings are first reduced to one row per city
    and day, so the rest works on a small table however long the history is.
    """
    usable = F.col("city").isNotNull() & F.col("timestamp").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature")
    days = (weather_data.filter(usable).groupBy("city", F.to_date("timestamp").alias("day"))
            .agg(F.sum("temperature").alias("total"), F.count(F.lit(1)).alias("n")))
    past = days.filter(F.col("day") < F.lit(first_day))
    usual = past.groupBy("city").agg((F.sum("total") / F.sum("n")).alias("usual"))
    warmer = past.join(usual, "city").select("city", "day", "n", (F.col("total") - F.col("n") * F.col("usual")).alias("warmer"))
    shift = F.sum("warmer") / F.sum("n")
    shifts = warmer.groupBy("day").agg(shift.alias("shift"))
    newest = past.agg(F.max("day")).scalar()
    now = warmer.filter(F.col("day") > F.date_sub(newest, RECENT_DAYS)).agg(shift).scalar()
    level = (past.join(shifts, "day").groupBy("city")
             .agg((F.sum(F.col("total") - F.col("n") * F.col("shift")) / F.sum("n")).alias("level")))
    return (days.filter(F.col("day") >= F.lit(first_day)).join(level, "city")
            .select("city", "day", (F.col("total") / F.col("n")).alias("actual"), (F.col("level") + now).alias("forecast")))
