"""Selection jobs against their result SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from almanac.plans import selections, selections_sql
from tests.helpers import assert_same_rows, duck

CASES = [
    ("selection_modes", selections_sql.SELECTION_MODES_SQL),
    ("selection_detail_rows", selections_sql.SELECTION_DETAIL_ROWS_SQL),
    ("selection_city_comparison", selections_sql.SELECTION_CITY_COMPARISON_SQL),
    ("selection_monthly_summary", selections_sql.SELECTION_MONTHLY_SUMMARY_SQL),
    ("recommend", selections_sql.RECOMMEND_SQL),
    ("selection_findings_for_added_places", selections_sql.SELECTION_FINDINGS_FOR_ADDED_PLACES_SQL),
    ("suggest_destinations", selections_sql.SUGGEST_DESTINATIONS_SQL),
    ("unmatched_selection_cities", selections_sql.UNMATCHED_SELECTION_CITIES_SQL),
    ("selection_annual_profile", selections_sql.SELECTION_ANNUAL_PROFILE_SQL),
    ("selection_average_monthly_precipitation", selections_sql.SELECTION_AVERAGE_MONTHLY_PRECIPITATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf001, name, sql):
    actual = getattr(selections, name)(spark, sf001).collect()
    assert_same_rows(actual, duck(sf001, sql))


def test_recommend_display_formats_each_value(spark, sf001):
    rows = selections.recommend_display(spark, sf001).collect()
    assert rows
    for r in rows:
        if r.value is None:
            assert r.display_value is None
        elif r.display_value.endswith("%"):
            assert r.display_value == f"{r.value:.0f}%"
        elif r.display_value.endswith("°C"):
            assert r.display_value == f"{r.value:.1f}°C"
        else:
            assert r.display_value == f"{r.value:.1f} mm"


def test_single_selection_filters(spark, sf001):
    from almanac.operators import selection
    from almanac.plans.days import load_combined_days

    days = load_combined_days(spark, sf001)
    city = days.select("city").orderBy("city").first().city
    picked = selection.filter_selection(days, [city], [1, 7])
    assert {(r.city, r.month) for r in picked.select("city", "month").distinct().collect()} <= {(city, 1), (city, 7)}
    assert selection.filter_selection(days, [], [1]).count() == 0
    assert selection.filter_cities(days, [city]).count() == days.where(f"city = '{city}'").count()
