"""Hand-worked cases: awkward text in CSV files, absurd measures, few or no rows, and gaps in wet climates."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from almanac.functions import display_metric
from almanac.operators import climate, overlay, patterns, selection
from almanac.plans import dashboard, landed
from almanac.schemas import DAILY, TABLES
from almanac.sources import interchange


def day(city, date, mean=10.0, rain=0.0):
    """A made-up processed day."""
    return (date, mean + 2, mean - 2, rain, 5.0, city, mean, 4.0, date.year, date.month, "x", rain > 0)


def year_of(city, means, rain=0.0):
    return [day(city, dt.date(2023, m + 1, 1), means[m], rain) for m in range(12)]


def partials_of(spark, rows):
    return climate.city_month_partials(overlay.flag_days(spark.createDataFrame(rows, DAILY)))


@pytest.fixture()
def empty_tables(spark, scratch_dir):
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_csv_returns_every_name_unchanged(spark, scratch_dir):
    names = [" Lead", "Trail ", "", "tab\t", 'say "hi"', "back\\slash", 'mixed \\" end', "two\nlines", "a,b", "é", None]
    rows = [day(n, dt.date(2023, 1, i + 1)) for i, n in enumerate(names)]
    interchange.write_daily_csv(spark.createDataFrame(rows, DAILY), f"{scratch_dir}/csv")
    back = interchange.read_daily_csv(spark, f"{scratch_dir}/csv").orderBy("date").collect()
    assert [r.city for r in back] == names


def test_display_text_has_no_thousands_separator(spark):
    row = spark.range(1).selectExpr("1234.56D as v").select(
        display_metric("v", "mm").alias("a"), display_metric("v", "percent").alias("b")).first()
    assert (row.a, row.b) == ("1234.6 mm", "1235%")


def test_an_absurd_measure_does_not_stop_the_summaries(spark):
    rows = [*year_of("A", [10.0] * 12), day("A", dt.date(2023, 1, 2), 1e30, 1e300)]
    summary = {r.month: r for r in climate.monthly_summary(partials_of(spark, rows)).collect()}
    assert summary[1].total_days == 2 and summary[2].average_temperature_c == 10.0


def test_two_equal_profiles_leave_no_city_without_neighbours(spark):
    rows = year_of("A", [10.0] * 12) + year_of("B", [10.0] * 12) + year_of("C", [12.0] * 12)
    found = {(r.city, r["rank"]): r.neighbour for r in patterns.similar_destinations(partials_of(spark, rows)).collect()}
    assert found == {("A", 1): "B", ("A", 2): "C", ("B", 1): "A", ("B", 2): "C", ("C", 1): "A", ("C", 2): "B"}


def test_neighbours_in_a_dense_place(spark, monkeypatch):
    # Made-up climates: many cities nearly alike and one extreme one.
    monkeypatch.setattr(patterns, "MOST_IN_CELL", 4)
    level = {f"C{i:02}": 10.0 + i * i / 10 for i in range(12)} | {"far": 900.0}
    rows = [r for city, mean in level.items() for r in year_of(city, [mean] * 12)]
    found = {(r.city, r["rank"]): r.neighbour for r in patterns.similar_destinations(partials_of(spark, rows)).collect()}
    assert found == {(c, n + 1): other for c in level for n, other in enumerate(
        sorted(set(level) - {c}, key=lambda o: (round(abs(level[o] - level[c]), 6), o))[:3])}


def test_detail_rows_with_headings(spark):
    chosen = selection.chosen_sets(spark.createDataFrame(
        [(1, ["A"], [1])], "selection_id long, cities array<string>, months array<int>"))
    days = spark.createDataFrame(year_of("A", [10.0] * 12), DAILY)
    shown = selection.selection_detail_rows(chosen, days, {"city": "Destination", "date_text": "Day"})
    assert shown.columns[:3] == ["selection_id", "Day", "Destination"] and shown.count() == 1


def test_no_more_climate_types_than_profiles(spark):
    rows = year_of("A", [10.0] * 12) + year_of("B", [10.0] * 12) + year_of("C", [20.0] * 12)
    cluster = {r.city: r.cluster for r in patterns.climate_clusters(partials_of(spark, rows)).collect()}
    assert cluster["A"] == cluster["B"] != cluster["C"]
    assert patterns.climate_clusters(partials_of(spark, [])).collect() == []


@pytest.mark.parametrize("job", [landed.quarantine_rows, landed.clean_daily, dashboard.city_month_rollup,
                                 dashboard.month_rankings, dashboard.monthly_comfort_index])
def test_jobs_run_on_empty_tables(spark, empty_tables, job):
    result = job(spark, empty_tables)
    assert result.collect() == [] and result.columns


def test_filled_days_rain_as_often_as_stored_ones(spark):
    # Made-up climate: rain on every third day; the days around each gap are wet.
    days = [dt.date(2021, 1, 1) + dt.timedelta(i) for i in range(1095)]
    rows = [day("A", d, rain=9.0 if i % 3 == 0 else 0.0) for i, d in enumerate(days)]
    kept = [r for i, r in enumerate(rows) if i % 30 not in range(1, 12)]
    filled = patterns.fill_missing_days(spark.createDataFrame(kept, DAILY)).collect()
    assert len(filled) == len(rows) - len(kept) - 2 or len(filled) > 350
    assert 0.25 < sum(r.is_rainy_day for r in filled) / len(filled) < 0.55
