"""Reports on collection runs and landed responses: outcomes per run, feed
and location, coverage, outages, lateness and provider errors.

Outcome-based reports start from ``responses.outcomes`` (one classified row
per distinct request).  The runs table has one row per scheduler run and does
not grow with the collected data; the catalog grows with the number of
locations, not with the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmoslake.functions import time as tm
from atmoslake.functions.payload import ROOT, is_object, with_payload
from atmoslake.operators.responses import first_landed
from atmoslake.schemas import FEEDS
from atmoslake.session import checkpoint_root

RUN_LATENESS_SQL = """
WITH r AS (SELECT DISTINCT * FROM runs)
SELECT run_type, state, COUNT(*) AS runs,
       AVG(epoch_us(started_at) - epoch_us(logical_hour)) / 1e6 AS avg_start_delay_s,
       CAST(MAX(floor((epoch_us(started_at) - epoch_us(logical_hour)) / 1e6)) AS BIGINT) AS max_start_delay_s,
       AVG(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS avg_duration_s
FROM r GROUP BY run_type, state
"""

LATE_LANDINGS_SQL = """
WITH f AS (
  SELECT * FROM responses
  QUALIFY ROW_NUMBER() OVER (PARTITION BY request_id
    ORDER BY landed_at, status NULLS LAST, fetched_at, run_id) = 1)
SELECT request_id, feed, city, fetched_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6) AS BIGINT) AS delay_seconds
FROM f WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000
"""

STATUS_CODE_COUNTS_SQL = """
WITH f AS (
  SELECT * FROM responses
  QUALIFY ROW_NUMBER() OVER (PARTITION BY request_id
    ORDER BY landed_at, status NULLS LAST, fetched_at, run_id) = 1)
SELECT feed, status, COUNT(*) AS responses, COUNT(DISTINCT city) AS cities,
       MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
FROM f GROUP BY feed, status
"""

REPLAYED_RESPONSES_SQL = """
SELECT request_id, COUNT(*) AS copies, MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at,
       COUNT(DISTINCT (feed, location_id, city, state, country, run_id, fetched_at, status, body)) > 1 AS differ
FROM responses GROUP BY request_id HAVING COUNT(*) > 1
"""


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per ``run_id``.

    A run logged twice is logged identically, so whole-row ``distinct``
    gives one row per run; it plans as a hash aggregate on all columns,
    where keeping the first of each column would need a sort.
    """
    return runs.distinct()


def run_feeds(runs: DataFrame) -> DataFrame:
    """Every distinct run paired with both feeds."""
    feeds = F.array(*[F.lit(f) for f in FEEDS])
    return distinct_runs(runs).withColumn("feed", F.explode(feeds))


def location_feeds(locations: DataFrame) -> DataFrame:
    """Every catalog location with a city, paired with both feeds."""
    feeds = F.array(*[F.lit(f) for f in FEEDS])
    return (locations.filter(F.col("city").isNotNull())
            .select("location_id", F.col("city").alias("catalog_city"))
            .withColumn("feed", F.explode(feeds)))


def request_summary(classified: DataFrame) -> DataFrame:
    """Per run, feed and location: distinct requests and what became of them."""
    stage = F.col("stage")
    return (classified.groupBy("run_id", "feed", "location_id")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(stage.isNull()).alias("stored"),
                 F.count_if(stage.isin("shape", "type")).alias("unusable"),
                 F.count_if(stage.isNull() | stage.isin("shape", "type")).alias("past_gate")))


def _status() -> F.Column:
    return (F.when(F.col("stored") > 0, "inserted")
            .when(F.col("unusable") > 0, "fetched")
            .when(F.coalesce(F.col("responses"), F.lit(0)) > 0, "failed")
            .otherwise("missing"))


def ingest_status(classified: DataFrame, runs: DataFrame, locations: DataFrame) -> DataFrame:
    """Per run, feed and catalog location: inserted, fetched, failed or missing.

    The answer has one row for every run x feed x location, so it is built
    from the product of the distinct runs (a scheduler-sized table) with the
    catalog.  Spark broadcasts the smaller side if it is under the session's
    own limit; observed outcomes are aggregated first and joined on the full key.
    """
    run_ids = distinct_runs(runs).select("run_id")
    grid = location_feeds(locations).crossJoin(run_ids)
    summary = request_summary(classified)
    joined = grid.join(summary, ["run_id", "feed", "location_id"], "left")
    return joined.select("run_id", "feed", "location_id", _status().alias("status"),
                         F.coalesce(F.col("responses"), F.lit(0)).cast("bigint").alias("responses"),
                         "catalog_city")


def missing_cities(classified: DataFrame, runs: DataFrame, locations: DataFrame) -> DataFrame:
    """Per run and feed, catalog locations with no response past the gate."""
    status = ingest_status(classified, runs, locations)
    return (status.filter(F.col("status").isin("missing", "failed"))
            .select("run_id", "feed", "location_id", F.col("catalog_city").alias("city")))


def scheduled_runs(runs: DataFrame) -> DataFrame:
    return distinct_runs(runs).filter(F.col("run_type") == "scheduled")


def city_coverage(classified: DataFrame, runs: DataFrame, locations: DataFrame) -> DataFrame:
    """Per feed and location: share of scheduled runs that stored an observation."""
    scheduled = scheduled_runs(runs).select("run_id")
    covered = (classified.filter(F.col("stage").isNull())
               .select("run_id", "feed", "location_id").distinct()
               .join(scheduled, "run_id", "left_semi")
               .groupBy("feed", "location_id").agg(F.count(F.lit(1)).alias("covered_runs")))
    total = scheduled.agg(F.count(F.lit(1))).scalar()
    out = (location_feeds(locations).join(covered, ["feed", "location_id"], "left")
           .withColumn("scheduled_runs", total))
    covered_runs = F.coalesce(F.col("covered_runs"), F.lit(0)).cast("bigint")
    return out.select("feed", "location_id", covered_runs.alias("covered_runs"),
                      F.col("scheduled_runs").cast("bigint").alias("scheduled_runs"),
                      F.when(F.col("scheduled_runs") > 0, covered_runs / F.col("scheduled_runs"))
                      .alias("coverage"))


def number_in_order(sched: DataFrame) -> DataFrame:
    """Number runs 1..N by (logical_hour, run_id) without a single-task window.

    Runs are numbered within each day, and each day's offset is a running
    sum over the per-day counts (one row per day), so no task ever holds
    more than one day of runs plus the small table of days.
    """
    day = F.to_date("logical_hour")
    within = Window.partitionBy("_day").orderBy("logical_hour", "run_id")
    local = sched.withColumn("_day", day).withColumn("_k", F.row_number().over(within))
    per_day = local.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_day.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)))
    return (local.join(offsets.select("_day", "_offset"), "_day")
            .withColumn("k", F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_k"))
            .drop("_day", "_k", "_offset"))


def outage_streaks(classified: DataFrame, runs: DataFrame, locations: DataFrame) -> DataFrame:
    """Per feed and location, the longest stretch of scheduled runs with nothing stored.

    Scheduled runs are numbered 1..N in hour order.  For each location only
    the covered run numbers are materialised; the outage stretches are the
    gaps between consecutive covered numbers plus the stretch after the last
    one, all emitted from a single window pass, so no run x location grid is
    built and the classified responses are read once.
    """
    # The numbered runs (one row per scheduled run) feed three branches of
    # the plan; they are checkpointed once instead of recomputed in each.
    checkpoint_root(classified.sparkSession)
    numbered = number_in_order(scheduled_runs(runs).select("run_id", "logical_hour")).checkpoint(eager=True)
    n_runs = numbered.agg(F.count(F.lit(1))).scalar()

    covered = (classified.filter(F.col("stage").isNull())
               .select("run_id", "feed", "location_id").distinct()
               .join(numbered.select("run_id", "k"), "run_id", "inner")
               .select("feed", "location_id", "k"))
    ordered = Window.partitionBy("feed", "location_id").orderBy("k")
    whole = Window.partitionBy("feed", "location_id")
    prev_k = F.coalesce(F.lag("k").over(ordered), F.lit(0))
    is_last = F.col("k") == F.max("k").over(whole)

    def stretch(start, length):
        return F.struct(start.alias("start_k"), length.alias("length"))

    stretches = covered.select(
        "feed", "location_id",
        F.count(F.lit(1)).over(whole).alias("covered"),
        F.when(is_last, F.array(stretch(prev_k + 1, F.col("k") - prev_k - 1),
                                stretch(F.col("k") + 1, n_runs - F.col("k"))))
        .otherwise(F.array(stretch(prev_k + 1, F.col("k") - prev_k - 1))).alias("s"))
    per_location = (stretches.select("feed", "location_id", "covered", F.explode("s").alias("s"))
                    .groupBy("feed", "location_id")
                    .agg(F.max("covered").alias("covered"),
                         F.max(F.col("s.length")).alias("longest_outage"),
                         F.min_by(F.col("s.start_k"), F.struct(-F.col("s.length"), F.col("s.start_k")))
                         .alias("start_k")))
    hours = numbered.select(F.col("k").alias("start_k"), F.col("logical_hour").alias("outage_start"))
    base = location_feeds(locations).select("feed", "location_id")
    joined = base.join(per_location, ["feed", "location_id"], "left")
    never_covered = F.col("covered").isNull()
    longest = F.when(never_covered, n_runs).otherwise(F.col("longest_outage"))
    start_k = F.when(never_covered & (n_runs > 0), F.lit(1)).when(F.col("longest_outage") > 0, F.col("start_k"))
    result = (joined.select("feed", "location_id", longest.alias("longest_outage"), start_k.alias("start_k"),
                            (n_runs - F.coalesce(F.col("covered"), F.lit(0))).alias("outage_hours"))
              .join(hours, "start_k", "left"))
    return result.select("feed", "location_id", F.col("longest_outage").cast("int").alias("longest_outage"),
                         "outage_start", F.col("outage_hours").cast("bigint").alias("outage_hours"))


def run_summary(classified: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and feed: responses landed, stored and rejected."""
    per_run = (classified.groupBy("run_id", "feed")
               .agg(F.count(F.lit(1)).alias("responses"),
                    F.count_if(F.col("stage").isNull()).alias("stored")))
    out = run_feeds(runs).join(per_run, ["run_id", "feed"], "left")
    responses = F.coalesce(F.col("responses"), F.lit(0))
    stored = F.coalesce(F.col("stored"), F.lit(0))
    return out.select("run_id", "feed", "run_type", "logical_hour",
                      responses.cast("bigint").alias("responses"),
                      stored.cast("bigint").alias("stored"),
                      (responses - stored).cast("bigint").alias("rejected"))


def run_lateness(runs: DataFrame) -> DataFrame:
    """Start delay after the logical hour, and duration, per run type and state."""
    delay = tm.micros_between(F.col("logical_hour"), F.col("started_at"))
    duration = tm.seconds_between(F.col("started_at"), F.col("ended_at"))
    return (distinct_runs(runs).groupBy("run_type", "state")
            .agg(F.count(F.lit(1)).alias("runs"),
                 (F.avg(delay) / F.lit(1_000_000.0)).alias("avg_start_delay_s"),
                 F.max(F.floor(delay / F.lit(1_000_000))).cast("bigint").alias("max_start_delay_s"),
                 F.avg(duration).alias("avg_duration_s")))


def catchup_readings(classified: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored readings made by backfill or manual runs, with how far they lag their hour."""
    catchup = (distinct_runs(runs).filter(F.col("run_type").isin("backfill", "manual"))
               .select("run_id", "logical_hour"))
    stored = classified.filter(F.col("stage").isNull()).select("request_id", "feed", "run_id", "fetched_at")
    lag = F.floor(tm.micros_between(F.col("logical_hour"), F.col("fetched_at")) / F.lit(3_600_000_000))
    return (stored.join(catchup, "run_id", "inner")
            .select("request_id", "feed", "run_id", "logical_hour", "fetched_at",
                    lag.cast("bigint").alias("lag_hours")))


# Columns of a landing that the landing reports need.  The body is left out
# on purpose: these reports never read the (large) payloads.
LANDING_COLUMNS = ["request_id", "feed", "city", "run_id", "status", "fetched_at", "landed_at"]


def late_landings(responses: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Responses whose first landing came more than ``threshold_seconds`` after the fetch."""
    first = first_landed(responses.select(*LANDING_COLUMNS))
    delay = tm.micros_between(F.col("fetched_at"), F.col("landed_at"))
    return (first.filter(delay > F.lit(threshold_seconds * 1_000_000))
            .select("request_id", "feed", "city", "fetched_at", "landed_at",
                    F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


def status_code_counts(responses: DataFrame) -> DataFrame:
    """Responses per feed and HTTP status (NULL: transport failure)."""
    first = first_landed(responses.select(*LANDING_COLUMNS))
    return (first.groupBy("feed", "status")
            .agg(F.count(F.lit(1)).alias("responses"), F.countDistinct("city").alias("cities"),
                 F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at")))


def replayed_responses(responses: DataFrame) -> DataFrame:
    """Requests landed more than once, and whether their copies disagree.

    Each copy is reduced map-side to its key columns plus a SHA-256 digest of
    the body, so bodies never cross the shuffle.  Two copies differ when any
    column other than ``landed_at`` differs, NULL equal to NULL.
    """
    compared = [c for c in responses.columns if c not in ("request_id", "landed_at", "body")]
    digest = F.sha2(F.col("body"), 256)
    copy_key = F.struct(*[F.col(c) for c in compared], digest.alias("body_sha256"),
                        F.col("body").isNull().alias("body_null"))
    slim = responses.select("request_id", "landed_at", copy_key.alias("copy"))
    return (slim.groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"),
                 (F.min("copy") != F.max("copy")).alias("differ"))
            .filter(F.col("copies") > 1))


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """Rejected responses per feed, stage and reason, with the cities affected."""
    return (rejects.groupBy("feed", "stage", "reason")
            .agg(F.count(F.lit(1)).alias("rejects"), F.countDistinct("city").alias("cities")))


def payload_schema_profile(responses: DataFrame) -> DataFrame:
    """Top-level keys of landed JSON objects per feed, and how often each is null.

    Keys are listed map-side from the parsed body; only (request, key) pairs
    are shuffled, never the bodies.
    """
    parsed = with_payload(responses.select("request_id", "feed", "landed_at", "fetched_at", "run_id",
                                           "status", "body"))
    fields = F.try_variant_get(F.col("payload"), ROOT, "map<string,variant>")
    key_list = F.transform(F.map_entries(fields),
                           lambda e: F.struct(e["key"].alias("json_key"),
                                              F.is_variant_null(e["value"]).alias("is_null")))
    keyed = parsed.select("request_id", "feed", "landed_at", "fetched_at", "run_id", "status",
                          F.col("body").isNull().alias("body_missing"),
                          F.when(is_object(F.col("payload"), F.col("body")), key_list).alias("keys"))
    first = first_landed(keyed)
    exploded = first.select("request_id", "feed", F.explode("keys").alias("k"))
    return (exploded.groupBy("feed", F.col("k.json_key").alias("json_key"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(F.col("k.is_null")).alias("null_values")))


def provider_error_rates(classified: DataFrame) -> DataFrame:
    """Per feed and fetch day, the share of responses the provider never answered
    usefully (rejected at transport or gate), to spot outages and quota limits."""
    refused = F.col("stage").isin("transport", "gate")
    counts = (classified.groupBy("feed", F.to_date("fetched_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("responses"), F.count_if(refused).alias("refused")))
    return counts.select("feed", "day", "responses", "refused",
                         (F.col("refused") / F.col("responses")).alias("error_rate"))


def approx_daily_active_locations(classified: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct locations with a stored observation, per feed and fetch day.

    HyperLogLog++ sketches are merged across tasks, so a day's state is a few
    kilobytes however many readings it has.
    """
    stored = classified.filter(F.col("stage").isNull())
    return (stored.groupBy("feed", F.to_date("fetched_at").alias("day"))
            .agg(F.approx_count_distinct("location_id", relative_sd).alias("active_locations")))
