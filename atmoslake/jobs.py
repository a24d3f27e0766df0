"""Runnable jobs: each takes a session and the folder of stored Parquet tables
and returns its result as a DataFrame.

Read-only reports just build a plan over the stored tables.  Jobs that write
(appends, refreshes, the ingest, the analysis write-back) use a new warehouse
under the session's shared checkpoint folder.  It holds the given tables where
they lie and keeps only what the job adds or replaces; the given files are
never modified.  Pass ``warehouse=`` to run them against one of your own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmoslake.operators import archive, catalog, collection, forecast, history, means, providers, reports, series
from atmoslake.operators import responses as rs
from atmoslake.plans import analysis as analysis_plan
from atmoslake.plans import collection as collection_plan
from atmoslake.plans import ingest as ingest_plan
from atmoslake.plans import refresh as refresh_plan
from atmoslake.plans import tables as tables_plan
from atmoslake.session import stored, work_dir
from atmoslake.sinks.warehouse import Warehouse
from atmoslake.sources.recorded import recorded_provider
from atmoslake.sources.tables import TableSet


def _warehouse(spark: SparkSession, data_dir: str, purpose: str, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse(spark, work_dir(spark, purpose), base=data_dir)


# Responses: validation and flattening.

def fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows: every landed response that yields no observation, with stage and reason."""
    return rs.fetch_errors(rs.outcomes(TableSet(spark, data_dir).responses))


def weather_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weather observations from the accepted weather responses."""
    return rs.weather_observations(TableSet(spark, data_dir).responses)


def air_quality_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed air-quality observations (AQI, main pollutant, AQI again as concentration)."""
    return rs.air_quality_observations(TableSet(spark, data_dir).responses)


def city_means_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, mean temperature and mean AQI straight from the landed responses."""
    return means.city_means_from_outcomes(rs.outcomes(TableSet(spark, data_dir).responses))


def country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature, mean AQI and reporting locations per country of the catalog."""
    t = TableSet(spark, data_dir)
    return means.country_means(rs.outcomes(t.responses), t.locations)


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected responses per feed, stage and reason, with the cities affected."""
    return collection.rejects_by_reason(fetch_errors(spark, data_dir))


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys of landed JSON bodies per feed, and how often each is null."""
    return collection.payload_schema_profile(TableSet(spark, data_dir).responses)


def provider_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and fetch day, the share of responses rejected at transport or gate."""
    return collection.provider_error_rates(rs.outcomes(TableSet(spark, data_dir).responses))


def approx_daily_active_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct locations with a stored observation per feed and day."""
    return collection.approx_daily_active_locations(rs.outcomes(TableSet(spark, data_dir).responses))


# Landing and runs.

def status_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses per feed and HTTP status, transport failures included."""
    return collection.status_code_counts(TableSet(spark, data_dir).responses)


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that reached the landing table more than an hour after the fetch."""
    return collection.late_landings(TableSet(spark, data_dir).responses)


def replayed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests landed more than once, and whether their copies disagree."""
    return collection.replayed_responses(TableSet(spark, data_dir).responses)


def run_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start delay and duration of collection runs per run type and state."""
    return collection.run_lateness(TableSet(spark, data_dir).runs)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and feed: responses landed, stored and rejected."""
    t = TableSet(spark, data_dir)
    return collection.run_summary(rs.outcomes(t.responses), t.runs)


def catchup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings made by backfill or manual runs, with their lag behind the run's hour."""
    t = TableSet(spark, data_dir)
    return collection.catchup_readings(rs.outcomes(t.responses), t.runs)


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, feed and location: inserted, fetched, failed or missing."""
    t = TableSet(spark, data_dir)
    return (collection.ingest_status(rs.outcomes(t.responses), t.runs, t.locations)
            .drop("catalog_city"))


def missing_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and feed, catalog locations with no response past the gate."""
    t = TableSet(spark, data_dir)
    return collection.missing_cities(rs.outcomes(t.responses), t.runs, t.locations)


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and location, the share of scheduled runs that stored an observation."""
    t = TableSet(spark, data_dir)
    return collection.city_coverage(rs.outcomes(t.responses), t.runs, t.locations)


def outage_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and location, the longest stretch of scheduled runs without an observation."""
    t = TableSet(spark, data_dir)
    return collection.outage_streaks(rs.outcomes(t.responses), t.runs, t.locations)


# Archive.

def latest_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and city, the newest response past the gate, body byte for byte."""
    return archive.latest_payload(TableSet(spark, data_dir).responses)


def raw_archive(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the newest accepted payloads into the latest-payload archive and store it."""
    t = TableSet(spark, data_dir)
    wh = _warehouse(spark, data_dir, "archive", warehouse)
    return wh.replace("payload_snapshots", archive.raw_archive(t.payload_snapshots, t.responses))


def stale_archive_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive entries more than a day older than the newest collection run."""
    t = TableSet(spark, data_dir)
    return archive.stale_archive_entries(archive.raw_archive(t.payload_snapshots, t.responses), t.runs)


def payload_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, feed and catalog location, the accepted responses of that run."""
    t = TableSet(spark, data_dir)
    return archive.payload_lookup(t.responses, t.locations)


# Catalog.

def plan_requests(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store one HTTP request per feed and usable catalog location, and the refused catalog rows."""
    locations = TableSet(spark, data_dir).locations
    wh = _warehouse(spark, data_dir, "requests", warehouse)
    return wh.replace_all({"requests": catalog.plan_requests(locations),
                           "catalog_rejects": catalog.catalog_rejects(locations)})["requests"]


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows refused by request planning, with the reason (null, blank, too long, repeated)."""
    return catalog.catalog_rejects(TableSet(spark, data_dir).locations)


def city_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised city names shared by more than one catalog location."""
    return catalog.city_name_conflicts(TableSet(spark, data_dir).locations)


def city_spelling_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """History city strings that match no catalog city exactly, and whether they match normalised."""
    t = TableSet(spark, data_dir)
    return catalog.city_spelling_drift(t.weather_data, t.air_quality_data, t.locations)


# Stored histories and result tables.

def refresh_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both per-city mean tables as result rows, computed without writing."""
    t = TableSet(spark, data_dir)
    return means.refresh_rows(t.weather_data, t.air_quality_data)


def temperature_vs_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored mean tables joined on city (NULL matches NULL)."""
    t = TableSet(spark, data_dir)
    return means.temperature_vs_aqi(t.avg_temperature, t.avg_aqi)


def temperature_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table behind the temperature bar chart, unit named."""
    return reports.temperature_bars(TableSet(spark, data_dir).avg_temperature)


def temperature_bars_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperature bar chart's table converted from kelvin to degrees Celsius."""
    return reports.temperature_bars(TableSet(spark, data_dir).avg_temperature, celsius=True)


def aqi_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table behind the AQI bar chart, repeated cities averaged."""
    return reports.aqi_bars(TableSet(spark, data_dir).avg_aqi)


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table behind the temperature-against-AQI scatter plot."""
    return reports.scatter_points(temperature_vs_aqi(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of each stored table, in a fixed order."""
    t = TableSet(spark, data_dir)
    return reports.table_preview({name: getattr(t, name) for name in analysis_plan.PREVIEWED})


def sql_over_views(spark: SparkSession, data_dir: str, query: str = means.MEANS_SIDE_BY_SIDE_SQL) -> DataFrame:
    """The answer to any SQL query over the histories, named weather and air_quality; by default both means per city."""
    t = TableSet(spark, data_dir)
    return means.answer_sql(t.weather_data, t.air_quality_data, query)


def result_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows of both per-city means, computed afresh, for a look before they are published."""
    t = TableSet(spark, data_dir)
    return reports.result_preview(means.avg_temperature(t.weather_data), means.avg_aqi(t.air_quality_data))


def most_polluted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cities with the highest all-time mean AQI."""
    return history.most_polluted_cities(TableSet(spark, data_dir).air_quality_data)


def city_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, lowest and highest temperature and when each was first seen."""
    return history.city_temperature_extremes(TableSet(spark, data_dir).weather_data)


def daily_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day, mean temperature and mean AQI side by side."""
    t = TableSet(spark, data_dir)
    return means.daily_city_means(t.weather_data, t.air_quality_data)


def hourly_paired_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and hour present in both feeds, the two feeds side by side."""
    t = TableSet(spark, data_dir)
    return means.hourly_paired_readings(t.weather_data, t.air_quality_data)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the longest silence between consecutive weather readings."""
    return history.history_gaps(TableSet(spark, data_dir).weather_data)


def stale_means_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored mean tables compared with a fresh refresh, city by city."""
    t = TableSet(spark, data_dir)
    return means.stale_means_check(t.avg_temperature, t.avg_aqi, t.weather_data, t.air_quality_data)


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows stored more than once."""
    t = TableSet(spark, data_dir)
    return history.duplicate_observations(t.weather_data, t.air_quality_data)


def latest_observation_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent stored weather reading of each city."""
    return history.latest_observation_per_city(TableSet(spark, data_dir).weather_data)


def pollutant_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, how often each main pollutant is reported (codes compared case-insensitively)."""
    return history.pollutant_mix(TableSet(spark, data_dir).air_quality_data)


def weather_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, how often each weather condition was recorded, spelling variants merged."""
    return history.weather_condition_counts(TableSet(spark, data_dir).weather_data)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile temperature per city."""
    return history.approx_temperature_quantiles(TableSet(spark, data_dir).weather_data)


def temperature_aqi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of city mean temperature against city mean AQI."""
    t = TableSet(spark, data_dir)
    return means.temperature_aqi_correlation(t.weather_data, t.air_quality_data)


def temperature_aqi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of city mean AQI on city mean temperature."""
    t = TableSet(spark, data_dir)
    return means.temperature_aqi_trend(t.weather_data, t.air_quality_data)


def provider_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, how far the temperatures of the two providers lie apart."""
    return providers.provider_agreement(TableSet(spark, data_dir).responses)


def temperature_forecast(spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2026, 2, 15)) -> DataFrame:
    """Each city's daily mean temperature from first_day on, beside its forecast from earlier readings."""
    return forecast.temperature_forecast(TableSet(spark, data_dir).weather_data, first_day)


def suspect_readings(spark: SparkSession, data_dir: str, factor: float = 10.0) -> DataFrame:
    """Stored readings far outside what is usual for their city and month."""
    t = TableSet(spark, data_dir)
    return history.suspect_readings(t.weather_data, t.air_quality_data, factor)


def mean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both per-city means as the refresh of each past day would have found them."""
    t = TableSet(spark, data_dir)
    return series.mean_history(t.weather_data, t.air_quality_data, stored(rs.outcomes(t.responses), "classified"))


def analytics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings summed up by day, month and all time, for locations, countries and the world."""
    t = TableSet(spark, data_dir)
    return series.analytics_rollup(rs.outcomes(t.responses), t.locations)


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperature and AQI of every location, outages interpolated."""
    t = TableSet(spark, data_dir)
    return series.gap_filled_series(stored(rs.outcomes(t.responses), "classified"), t.runs)


# Jobs that write.

def create_tables(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Create both observation tables if absent; existing tables keep their rows."""
    wh = _warehouse(spark, data_dir, "create-tables", warehouse)
    return tables_plan.create_tables(wh)


def weather_append(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the weather observations of the landed responses to weather_data."""
    wh = _warehouse(spark, data_dir, "weather-append", warehouse)
    return ingest_plan.append_weather(TableSet(spark, data_dir).responses, wh)


def air_quality_append(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the air-quality observations of the landed responses to air_quality_data."""
    wh = _warehouse(spark, data_dir, "air-quality-append", warehouse)
    return ingest_plan.append_air_quality(TableSet(spark, data_dir).responses, wh)


def refresh_averages(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Daily refresh: recompute both per-city means and replace both result tables."""
    wh = _warehouse(spark, data_dir, "refresh-averages", warehouse)
    return refresh_plan.refresh_averages(wh)


def combined_city_means(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Hourly ingest followed by the daily refresh over old and new rows."""
    wh = _warehouse(spark, data_dir, "combined-means", warehouse)
    responses = TableSet(spark, data_dir).responses
    classified = stored(rs.outcomes(responses), "classified")
    wh.commit(appended={"weather_data": rs.weather_rows(classified), "air_quality_data": rs.air_quality_rows(classified)})
    return refresh_plan.refresh_averages(wh)


def hourly_collection(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Land an answer to every planned request of every logged run, answered from the recorded responses."""
    t = TableSet(spark, data_dir)
    requests = (collection_plan.plan_runs(t.runs, t.locations).withColumn("attempt", F.lit(1))
                .withColumn("request_id", F.xxhash64("run_id", "attempt", "feed", "location_id")))
    return collection_plan.land_answers(stored(requests, "requests"), recorded_provider(t.responses),
                                        _warehouse(spark, data_dir, "collection", warehouse))


def hourly_cycle(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The whole hourly job for every logged run, with one retry, answered from the recorded responses."""
    t = TableSet(spark, data_dir)
    return collection_plan.collect_runs(t.runs, t.locations, recorded_provider(t.responses),
                                        _warehouse(spark, data_dir, "hourly-cycle", warehouse))


def ingest_responses(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store every new landed response once, as an observation or a reject, and update the archive."""
    wh = _warehouse(spark, data_dir, "ingest", warehouse)
    return ingest_plan.ingest_responses(TableSet(spark, data_dir).responses, wh)


def store_rebuild(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build a whole store from the landed responses alone, and take its inventory."""
    wh = warehouse or Warehouse(spark, work_dir(spark, "rebuilt-store"))
    ingest_plan.ingest_responses(TableSet(spark, data_dir).responses, wh)
    refresh_plan.refresh_averages(wh)
    return tables_plan.inventory(wh, ["weather_data", "air_quality_data", "avg_temperature", "avg_aqi"])


def analysis_report(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The analysis as a job: previews, joined means, chart tables and an unchanged write-back."""
    wh = _warehouse(spark, data_dir, "analysis", warehouse)
    report = analysis_plan.analysis_report(wh)
    wh.replace_all({name: getattr(report, name) for name in ("temperature_bars", "aqi_bars", "scatter_points")})
    return report.joined


def daily_report(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The daily refresh, and the three chart tables built from the new means."""
    return refresh_plan.daily_report(_warehouse(spark, data_dir, "daily-report", warehouse))


def clean_history(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Restore drifted city names and remove repeated rows in both observation histories."""
    wh = _warehouse(spark, data_dir, "clean-history", warehouse)
    return refresh_plan.clean_history(wh, TableSet(spark, data_dir).locations)


def ingest_rejects_table(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The stored quarantine table after an ingest into an empty store and a rerun that must add nothing."""
    wh = warehouse or Warehouse(spark, work_dir(spark, "ingest-rejects"))
    for _ in range(2):
        ingest_plan.ingest_responses(TableSet(spark, data_dir).responses, wh)
    return wh.read(ingest_plan.REJECTS_TABLE)
