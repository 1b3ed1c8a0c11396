"""Dashboard jobs against their result SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from almanac.plans import dashboard, dashboard_sql
from tests.helpers import assert_same_rows, duck

CASES = [
    ("flag_days", dashboard_sql.FLAG_DAYS_SQL, False),
    ("available_cities", dashboard_sql.AVAILABLE_CITIES_SQL, True),
    ("annual_profile", dashboard_sql.ANNUAL_PROFILE_SQL, False),
    ("monthly_summary", dashboard_sql.MONTHLY_SUMMARY_SQL, False),
    ("monthly_comfort_index", dashboard_sql.MONTHLY_COMFORT_INDEX_SQL, False),
    ("month_snapshot", dashboard_sql.MONTH_SNAPSHOT_SQL, False),
    ("precipitation_by_year_month", dashboard_sql.PRECIPITATION_BY_YEAR_MONTH_SQL, False),
    ("average_monthly_precipitation", dashboard_sql.AVERAGE_MONTHLY_PRECIPITATION_SQL, False),
    ("city_comparison", dashboard_sql.CITY_COMPARISON_SQL, False),
    ("best_month", dashboard_sql.BEST_MONTH_SQL, False),
    ("driest_month", dashboard_sql.DRIEST_MONTH_SQL, False),
    ("warmest_month", dashboard_sql.WARMEST_MONTH_SQL, False),
    ("rainiest_month", dashboard_sql.RAINIEST_MONTH_SQL, False),
    ("month_rankings", dashboard_sql.MONTH_RANKINGS_SQL, False),
    ("most_travel_friendly_city", dashboard_sql.MOST_TRAVEL_FRIENDLY_CITY_SQL, False),
    ("driest_city", dashboard_sql.DRIEST_CITY_SQL, False),
    ("warmest_city", dashboard_sql.WARMEST_CITY_SQL, False),
    ("most_stable_city", dashboard_sql.MOST_STABLE_CITY_SQL, False),
    ("city_month_rollup", dashboard_sql.CITY_MONTH_ROLLUP_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf001, name, sql, ordered):
    actual = getattr(dashboard, name)(spark, sf001).collect()
    assert_same_rows(actual, duck(sf001, sql), ordered=ordered)
