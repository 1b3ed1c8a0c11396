"""Physical-plan checks: no Python in the data path, no cross products, no single-partition windows,
and filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import re

import pytest

from almanac.plans import dashboard, etl, insights, landed, selections

JOBS = {
    **{n: getattr(dashboard, n) for n in (
        "flag_days", "available_cities", "annual_profile", "precipitation_by_year_month",
        "average_monthly_precipitation", "city_comparison", "monthly_summary", "month_snapshot",
        "approx_temperature_quantiles", "best_month", "month_rankings", "most_stable_city")},
    **{n: getattr(landed, n) for n in (
        "duplicate_count", "missing_value_profile", "rule_violation_counts", "rows_per_city", "final_audit",
        "conflicting_duplicates", "late_arrivals", "approx_distinct_city_days", "date_spelling_collisions",
        "coverage_gaps", "quality_by_city")},
    **{n: getattr(selections, n) for n in (
        "selection_modes", "selection_detail_rows", "selection_city_comparison", "selection_monthly_summary",
        "recommend", "unmatched_selection_cities")},
    **{n: getattr(etl, n) for n in (
        "flatten_daily", "payload_shape_errors", "latest_payload_per_location", "fetch_failures",
        "refetch_value_changes", "preview_daily", "valid_search_terms", "geocode_candidates",
        "resolve_locations", "city_name_collisions", "merge_added_cities", "readded_base_cities")},
    **{n: getattr(insights, n) for n in (
        "anomaly_days", "longest_friendly_streak", "friendly_window_search", "temperature_trend",
        "rain_probability_model", "fill_missing_days")},
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_the_jvm_and_never_crosses(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                   "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} uses {banned}"
    for window in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert window.strip(), f"{name} has a window without partitioning"


def test_selective_jobs_push_filters_and_prune_columns(spark, sf001):
    plan = _plan(etl.fetch_failures(spark, sf001))
    assert "ReadSchema: struct<fetch_id:bigint,location_id:bigint,fetched_at:timestamp,http_status:int,payload:string>" in plan
    plan = _plan(etl.latest_payload_per_location(spark, sf001))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200), IsNotNull(payload)" in plan
    plan = _plan(dashboard.annual_profile(spark, sf001))
    assert "temperature_range_c" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_recommend_reads_each_day_table_once(spark, sf001):
    df = selections.recommend(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    for table in ("daily_weather.parquet", "added_daily.parquet"):
        assert len(re.findall(rf"FileScan parquet [^\n]*{re.escape(table)}", final)) == 1, table
