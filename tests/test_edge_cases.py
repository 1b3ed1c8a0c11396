"""Hand-worked cases on a 16-row landed table: rounding, bounds, keep-first, ties and empty answers."""

from __future__ import annotations

import math

import pytest

from almanac.operators import cleaning, climate, overlay, quality, selection
from almanac.schemas import RAW_DAILY

# Made-up landed rows: (ingest_seq, city, time, max, min, precipitation, wind).
ROWS = [
    (1, "A", "2021-01-01", "20.0", "16.0", "0.0", "10.0"),
    (2, "A", "2021-01-01", "30.0", "20.0", "5.0", "10.0"),
    (3, "A", "2021-01-02", "28.1", "28.0", "0.9", "24.9"),
    (4, "A", "2022-01-01", "22.0", "18.0", "1.0", "10.0"),
    (5, "A", "2021-02-01", "22.0", "18.0", "0.0", "25.0"),
    (6, "A", "2021-02-02", "16.2", "10.1", "4.0", "5.0"),
    (7, "B", "2021-01-01", "20.0", "20.0", "0.0", "0.0"),
    (8, "B", "2021-01-02", "n/a", "10.0", "0.0", "5.0"),
    (9, "B", "2021-01-02", "21.0", "19.0", "0.0", "5.0"),
    (10, "B", "2021-02-30", "21.0", "19.0", "0.0", "5.0"),
    (11, "B", "2021-01-03", "10.0", "12.0", "-1.0", "5.0"),
    (12, "B", "2021-01-04", "21.0", "19.0", "0.0", "-5.0"),
    (13, "B", "2021-01-05", "21.0", "19.0", None, "5.0"),
    (14, "B", "2021-01-06", "21.0", "19.0", "0.0", "NaN"),
    (15, "C", "2021-01-01", "22.0", "18.0", "0.0", "5.0"),
    (16, "C", "2021-02-01", "24.0", "20.0", "0.0", "5.0"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(*r, None) for r in ROWS], RAW_DAILY)


@pytest.fixture(scope="module")
def partials(raw):
    days = overlay.combined_days(cleaning.processed_columns(cleaning.clean_daily(raw)))
    return climate.city_month_partials(days)


def test_stage_counts(raw):
    assert cleaning.first_deliveries(raw).count() == 14
    assert quality.typed_candidates(raw).where(cleaning.is_complete()).count() == 10
    assert cleaning.clean_daily(raw).count() == 8
    missing = {r.column_name: r.missing_rows for r in quality.missing_value_profile(raw).collect()}
    assert missing == {"city": 0, "date": 1, "max_temperature_c": 1, "min_temperature_c": 0,
                       "precipitation_mm": 1, "max_wind_speed_kmh": 1}
    assert tuple(quality.rule_violation_counts(raw).first()) == (1, 1, 1)
    dup = quality.duplicate_count(raw).first()
    assert (dup.raw_rows, dup.duplicate_rows) == (16, 2)


def test_rounding_and_flags(raw):
    days = overlay.flag_days(cleaning.clean_daily(raw)).collect()
    by_seq = {r.ingest_seq: r for r in days}
    assert by_seq[1].average_temperature_c == 18.0 and by_seq[1].is_travel_friendly_day
    assert by_seq[3].average_temperature_c == 28.0 and by_seq[3].is_travel_friendly_day and by_seq[3].is_rainy_day
    assert by_seq[4].is_rainy_day and not by_seq[4].is_travel_friendly_day
    assert not by_seq[5].is_travel_friendly_day
    assert by_seq[6].average_temperature_c == 13.2
    assert by_seq[7].average_temperature_c == 20.0
    assert 9 not in by_seq  # hidden by the unreadable first delivery of its day


def test_city_comparison(partials):
    got = {r.city: r for r in climate.city_comparison(partials).collect()}
    a, b, c = got["A"], got["B"], got["C"]
    assert (a.total_days, a.travel_friendly_percent, a.rainy_day_percent, a.total_precipitation_mm) == (5, 40.0, 60.0, 5.9)
    assert math.isclose(a.average_temperature_c, 19.84) and math.isclose(a.temperature_std_c, 5.341161, abs_tol=1e-6)
    assert (b.total_days, b.travel_friendly_percent, b.rainy_day_percent, b.temperature_std_c) == (1, 100.0, 0.0, None)
    assert b.average_temperature_c == 20.0
    assert (c.total_days, c.average_temperature_c) == (2, 21.0) and math.isclose(c.temperature_std_c, 1.414214, abs_tol=1e-6)


def test_average_monthly_precipitation(partials):
    got = {(r.city, r.month): r.average_monthly_precipitation_mm
           for r in climate.average_monthly_precipitation(partials).collect()}
    assert got[("A", 1)] == 1.0 and got[("A", 2)] == 4.0


CASES = [
    (1, ["A"], [1], {("snapshot", "average_temperature_c"): ("A", 1, 22.0),
                     ("snapshot", "travel_friendly_percent"): ("A", 1, 66.7),
                     ("snapshot", "rainy_day_percent"): ("A", 1, 66.7),
                     ("snapshot", "average_precipitation_mm"): ("A", 1, 0.95)}),
    (2, ["A"], [1, 2], {("compare_months", "best_month"): ("A", 1, 66.7),
                        ("compare_months", "driest_month"): ("A", 2, 50.0),
                        ("compare_months", "warmest_month"): ("A", 1, 22.0),
                        ("compare_months", "rainiest_month"): ("A", 1, 66.7)}),
    (3, ["C"], [1, 2], {("compare_months", "best_month"): ("C", 1, 100.0),
                        ("compare_months", "driest_month"): ("C", 1, 0.0),
                        ("compare_months", "warmest_month"): ("C", 2, 22.0),
                        ("compare_months", "rainiest_month"): ("C", 1, 0.0)}),
    (4, ["A", "B", "C"], list(range(1, 13)), {
        ("compare_cities", "most_travel_friendly_city"): ("B", None, 100.0),
        ("compare_cities", "driest_city"): ("B", None, 0.0),
        ("compare_cities", "most_stable_city"): ("C", None, math.sqrt(2)),
        ("compare_cities", "warmest_city"): ("C", None, 21.0)}),
    (5, ["B", "C"], [1], {
        ("compare_cities", "most_travel_friendly_city"): ("B", None, 100.0),
        ("compare_cities", "driest_city"): ("B", None, 0.0),
        ("compare_cities", "most_stable_city"): (None, None, None),
        ("compare_cities", "warmest_city"): ("B", None, 20.0)}),
    (6, ["A", "B"], [2], {
        ("compare_cities", "most_travel_friendly_city"): ("A", None, 0.0),
        ("compare_cities", "driest_city"): ("A", None, 50.0),
        ("compare_cities", "most_stable_city"): ("A", None, math.sqrt(((20.0 - 16.6) ** 2 + (13.2 - 16.6) ** 2))),
        ("compare_cities", "warmest_city"): ("A", None, 16.6)}),
    (7, ["B"], [2], {}),
    (8, ["A", "A"], [0, 13, 1, 1], None),  # repeats and out-of-range months: same as case 1
    (9, [], [1], {}),
]


def test_recommend(spark, partials):
    selections = spark.createDataFrame(
        [(sid, None, cities, months) for sid, cities, months, _ in CASES],
        "selection_id long, created_at timestamp, cities array<string>, months array<int>")
    chosen = selection.chosen_sets(selections)
    got: dict[int, dict] = {}
    for r in selection.recommend(chosen, selection.month_partials(partials)).collect():
        got.setdefault(r.selection_id, {})[(r.mode, r.finding)] = (r.city, r.month, r.value)
    for sid, _, _, expected in CASES:
        expected = CASES[0][3] if expected is None else expected
        answer = got.get(sid, {})
        assert set(answer) == set(expected), sid
        for key, (city, month, value) in expected.items():
            g_city, g_month, g_value = answer[key]
            assert (g_city, g_month) == (city, month), (sid, key)
            assert (g_value is None and value is None) or math.isclose(g_value, value, abs_tol=1e-9), (sid, key, g_value)
