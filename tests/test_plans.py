"""Physical plans: no Python in the hot path, pruned scans, map-side reduction."""

from __future__ import annotations

import pytest

from atmoslake import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fetch_errors", "city_means_from_responses", "latest_payload",
                                  "ingest_status", "refresh_rows", "history_gaps", "daily_city_means",
                                  "status_code_counts", "payload_schema_profile", "country_means"])
def test_no_python_evaluation(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_python_only_sees_distinct_names(spark, small_dir):
    # The Unicode normalisation runs after the per-(city, description) count.
    plan = plan_of(jobs.weather_condition_counts(spark, small_dir))
    python_at = plan.index("ArrowEvalPython")
    assert "HashAggregate" in plan[python_at:]


def test_landing_reports_do_not_read_bodies(spark, small_dir):
    for name in ("status_code_counts", "late_landings"):
        plan = plan_of(getattr(jobs, name)(spark, small_dir))
        schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
        assert schemas and all("body" not in line for line in schemas), name


def test_means_aggregate_before_the_shuffle(spark, small_dir):
    plan = plan_of(jobs.refresh_rows(spark, small_dir))
    assert "partial_avg" in plan


def test_copies_are_limited_before_the_shuffle(spark, small_dir):
    plan = plan_of(jobs.city_means_from_responses(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["city_temperature_extremes", "latest_observation_per_city", "history_gaps"])
def test_history_reports_read_the_history_once(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
