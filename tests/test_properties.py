"""Properties: results do not depend on partitioning, rounding agrees with NumPy, a hot key is
combined map-side, and friendly days never exceed the days counted."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from almanac.functions import percent_of_days, round1
from almanac.operators import climate, overlay, selection
from almanac.plans.days import load_combined_days
from almanac.schemas import DAILY


def test_summaries_are_bit_equal_however_the_days_are_partitioned(spark, sf001):
    days = load_combined_days(spark, sf001)
    one = climate.city_comparison(climate.city_month_partials(days.coalesce(1))).collect()
    many = climate.city_comparison(climate.city_month_partials(days.repartition(37, "date"))).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    one = climate.monthly_summary(climate.city_month_partials(days.coalesce(1))).collect()
    many = climate.monthly_summary(climate.city_month_partials(days.repartition(23))).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_year_month_totals_add_up_to_the_annual_profile(spark, sf001):
    partials = climate.city_month_partials(load_combined_days(spark, sf001))
    by_year = climate.precipitation_by_year_month(partials).groupBy("city", "month").agg(
        F.sum("total_precipitation_mm").alias("t"))
    profile = climate.annual_profile(partials)
    for r in profile.join(by_year, ["city", "month"]).collect():
        assert abs(r.total_precipitation_mm - r.t) < 1e-6
        assert r.travel_friendly_days <= r.total_days


def test_answering_selections_together_equals_answering_each_alone(spark, sf001):
    parts = selection.month_partials(climate.city_month_partials(load_combined_days(spark, sf001)))
    chosen = selection.chosen_sets(spark.read.parquet(f"{sf001}/selections.parquet"))
    together = {(r.selection_id, r.finding): tuple(r) for r in selection.recommend(chosen, parts).collect()}
    ids = [r.selection_id for r in chosen.select("selection_id").orderBy("selection_id").limit(12).collect()]
    for sid in ids:
        alone = selection.recommend(chosen.where(F.col("selection_id") == sid), parts).collect()
        assert {(r.selection_id, r.finding): tuple(r) for r in alone} == {
            k: v for k, v in together.items() if k[0] == sid}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-400, 450), st.integers(-400, 450)), min_size=1, max_size=40))
def test_one_decimal_rounding_matches_numpy(spark, pairs):
    rows = [(a / 10.0, b / 10.0) for a, b in pairs]
    df = spark.createDataFrame(rows, "hi double, lo double")
    got = [r.v for r in df.select(round1((F.col("hi") + F.col("lo")) / 2.0).alias("v")).collect()]
    expected = [float(np.round((hi + lo) / 2, 1)) + 0.0 for hi, lo in rows]
    assert got == expected


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(1, 400)), min_size=1, max_size=40))
def test_percentages_round_after_scaling_like_numpy(spark, pairs):
    rows = [(min(a, b), b) for a, b in pairs]
    df = spark.createDataFrame(rows, "a long, n long")
    got = [r.p for r in df.select(percent_of_days("a", "n").alias("p")).collect()]
    assert got == [float(np.round(a / n * 100, 1)) + 0.0 for a, n in rows]


def test_a_city_with_a_third_of_all_rows_is_combined_map_side(spark):
    # Made-up days: one city holds a third of all rows, repeated many times per date.
    start = dt.date(2021, 1, 1)
    rows = []
    for i in range(3000):
        d = start + dt.timedelta(days=i % 365)
        city = "Hot" if i % 3 == 0 else f"C{i % 50}"
        hi = 10.0 + (i % 17)
        rows.append((d, hi, hi - 6.0, float(i % 4), 10.0 + i % 20, city, hi - 3.0, 6.0, d.year, d.month,
                     d.strftime("%B"), i % 4 > 0))
    days = overlay.combined_days(spark.createDataFrame(rows, DAILY).repartition(16))
    stats = climate.city_comparison(climate.city_month_partials(days))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan
    hot = stats.where(F.col("city") == "Hot").first()
    hot_rows = [r for r in rows if r[5] == "Hot"]
    assert hot.total_days == len(hot_rows) == 1000
    assert abs(hot.average_temperature_c - sum(r[6] for r in hot_rows) / 1000) < 1e-9
    assert abs(hot.temperature_std_c - float(np.std([r[6] for r in hot_rows], ddof=1))) < 1e-9


_PLAIN_NUMBER = __import__("re").compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def _python_measure(text):
    if text is None or not _PLAIN_NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if value == value and abs(value) != float("inf") else None


measure_texts = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10_000, 10_000).map(str),
    st.decimals(-1000, 1000, places=1, allow_nan=False).map(str),
    st.sampled_from(["", "n/a", "NaN", "Infinity", "-Infinity", "1e400", " 12.5 ", "1.5d", "0x1p3", "--1", ".5", "5."]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(measure_texts, min_size=1, max_size=30))
def test_measure_text_reads_like_a_plain_number_reader(spark, texts):
    from almanac.functions import parse_measure

    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = [r.v for r in df.select(parse_measure("m").alias("v")).collect()]
    assert got == [_python_measure(t) for t in texts]


_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace()]
