"""Climate-pattern jobs: result SQL where the result is exact, brute force or properties otherwise."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from almanac.operators import patterns
from almanac.plans import dashboard, insights, insights_sql
from almanac.plans.days import load_combined_days
from tests.helpers import assert_same_rows, duck

CASES = [
    ("anomaly_days", insights_sql.ANOMALY_DAYS_SQL),
    ("longest_friendly_streak", insights_sql.LONGEST_FRIENDLY_STREAK_SQL),
    ("friendly_window_search", insights_sql.FRIENDLY_WINDOW_SEARCH_SQL),
    ("temperature_trend", insights_sql.TEMPERATURE_TREND_SQL),
    ("similar_destinations", insights_sql.SIMILAR_DESTINATIONS_SQL),
    ("recommendation_backtest", insights_sql.RECOMMENDATION_BACKTEST_SQL),
    ("best_month_robustness", insights_sql.BEST_MONTH_ROBUSTNESS_SQL),
    ("nearest_better_destination", insights_sql.NEAREST_BETTER_DESTINATION_SQL),
    ("measure_drift", insights_sql.MEASURE_DRIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf001, name, sql):
    actual = getattr(insights, name)(spark, sf001).collect()
    assert_same_rows(actual, duck(sf001, sql))


def test_similar_destinations_with_many_close_profiles(spark):
    # Made-up profiles: 40 cities on a line of mean temperatures, several exactly equal, so the grid
    # search needs more than one round and must break distance ties by name.
    rows = []
    for i in range(40):
        level = (i // 3) * 0.7
        for month in range(1, 13):
            rows.append((f"c{i:02d}", 2024, month, 1, level + month * 0.1))
    partials = spark.createDataFrame(rows, "city string, year int, month int, days long, t double").select(
        "city", "year", "month", "days", F.lit(0).cast("long").alias("rainy_days"),
        F.lit(0).cast("long").alias("friendly_days"), F.lit(0).cast("decimal(28,6)").alias("precipitation_sum"),
        F.col("t").cast("decimal(28,6)").alias("temperature_sum"), F.lit(0).cast("long").alias("temperature_tenths"),
        F.lit(0).cast("long").alias("temperature_tenths_square"), F.lit(0.0).alias("min_temperature"),
        *[F.lit(0.0).alias(c) for c in ("precipitation_rest", "temperature_rest", "temperature_rest_square")],
        F.lit(0.0).alias("max_temperature"), F.lit(0.0).alias("max_wind"))
    got = {(r.city, r.rank): (r.neighbour, r.distance)
           for r in patterns.similar_destinations(partials, initial_cell=0.05).collect()}
    tenths = {f"c{i:02d}": (i // 3) * 7 for i in range(40)}
    for city, level in tenths.items():
        others = sorted((abs(level - lv), name) for name, lv in tenths.items() if name != city)
        for rank, (gap, name) in enumerate(others[:3], start=1):
            assert got[(city, rank)][0] == name
            assert math.isclose(got[(city, rank)][1], math.sqrt(12) * gap / 10, abs_tol=1e-9)


def test_similar_destinations_with_a_crowd_of_identical_profiles(spark):
    # Made-up profiles: 30 cities share one profile exactly, five others are spread out.
    levels = {f"same{i:02d}": 0 for i in range(30)}
    levels.update({f"other{i}": 5 + 3 * i for i in range(5)})
    rows = [(city, 2024, month, 1, (tenths + month) / 10) for city, tenths in levels.items() for month in range(1, 13)]
    partials = spark.createDataFrame(rows, "city string, year int, month int, days long, t double").select(
        "city", "year", "month", "days", F.lit(0).cast("long").alias("rainy_days"),
        F.lit(0).cast("long").alias("friendly_days"), F.lit(0).cast("decimal(28,6)").alias("precipitation_sum"),
        F.col("t").cast("decimal(28,6)").alias("temperature_sum"), F.lit(0).cast("long").alias("temperature_tenths"),
        F.lit(0).cast("long").alias("temperature_tenths_square"), F.lit(0.0).alias("min_temperature"),
        *[F.lit(0.0).alias(c) for c in ("precipitation_rest", "temperature_rest", "temperature_rest_square")],
        F.lit(0.0).alias("max_temperature"), F.lit(0.0).alias("max_wind"))
    got = {(r.city, r.rank): r.neighbour for r in patterns.similar_destinations(partials).collect()}
    assert len(got) == 3 * len(levels)
    for city, level in levels.items():
        others = sorted((abs(level - lv), name) for name, lv in levels.items() if name != city)
        assert [got[(city, rank)] for rank in (1, 2, 3)] == [name for _, name in others[:3]]


def test_approx_quantiles_are_values_of_the_group_within_rank_bound(spark, sf001):
    days = load_combined_days(spark, sf001).select("city", "month", "average_temperature_c").toPandas()
    got = dashboard.approx_temperature_quantiles(spark, sf001).toPandas()
    for r in got.itertuples():
        values = sorted(days[(days.city == r.city) & (days.month == r.month)].average_temperature_c)
        n = len(values)
        assert r.p10_c <= r.p50_c <= r.p90_c
        for q, v in ((0.1, r.p10_c), (0.5, r.p50_c), (0.9, r.p90_c)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_rain_probability_model_matches_brute_force(spark, sf001):
    days = load_combined_days(spark, sf001).select("city", "date", "is_rainy_day").toPandas()
    days["doy"] = pd.to_datetime(days.date).dt.dayofyear
    model = insights.rain_probability_model(spark, sf001).toPandas().set_index(["city", "day_of_year"])
    for city, group in days.groupby("city"):
        base = group.is_rainy_day.mean()
        for doy in (1, 60, 200, 366):
            near = group[((group.doy - doy) % 366).isin(set(range(0, 8)) | set(range(359, 366)))]
            expected = (near.is_rainy_day.sum() + 10 * base) / (len(near) + 10)
            assert math.isclose(model.loc[(city, doy), "probability"], expected, rel_tol=1e-9)
            assert model.loc[(city, doy), "days"] == len(near)


def test_fill_missing_days_interpolates_every_inner_gap(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/daily_weather.parquet")
    filled = insights.fill_missing_days(spark, sf001)
    gaps = patterns.fill_missing_days(stored).groupBy("city").count()
    expected = {r.city: r.missing for r in
                spark.createDataFrame(duck(sf001, """
                    WITH d AS (SELECT DISTINCT city, date FROM daily_weather)
                    SELECT city, CAST(date_diff('day', min(date), max(date)) + 1 - count(*) AS BIGINT) AS missing
                    FROM d GROUP BY city"""), "city string, missing long").collect() if r.missing > 0}
    assert {r.city: r["count"] for r in gaps.collect()} == expected
    assert filled.join(stored, ["city", "date"], "left_semi").count() == 0
    pdf = stored.groupBy("city", "date").agg(F.avg("max_temperature_c").alias("mx")).toPandas()
    pdf["date"] = pd.to_datetime(pdf.date)
    sample = filled.orderBy("city", "date").limit(50).toPandas()
    for r in sample.itertuples():
        hist = pdf[pdf.city == r.city].sort_values("date")
        before = hist[hist.date < pd.Timestamp(r.date)].iloc[-1]
        after = hist[hist.date > pd.Timestamp(r.date)].iloc[0]
        frac = (pd.Timestamp(r.date) - before.date).days / (after.date - before.date).days
        expected_value = before.mx + (after.mx - before.mx) * frac
        assert abs(r.max_temperature_c - expected_value) <= 0.05 + 1e-9


def test_climate_clusters_assign_every_full_year_city_once(spark, sf001):
    clusters = insights.climate_clusters(spark, sf001).collect()
    full_year = {r[0] for r in duck(sf001, insights_sql.SIMILAR_DESTINATIONS_SQL)} | {
        r.city for r in patterns.monthly_profiles(
            dashboard.load_partials(spark, sf001)).collect()}
    assert sorted(r.city for r in clusters) == sorted(full_year)
    assert all(0 <= r.cluster < 5 for r in clusters)
    again = {r.city: r.cluster for r in insights.climate_clusters(spark, sf001).collect()}
    assert again == {r.city: r.cluster for r in clusters}


def test_rain_model_beats_the_base_rate_on_held_out_years(spark, sf01):
    days = load_combined_days(spark, sf01)
    train, held_out = days.where(F.col("year") <= 2024), days.where(F.col("year") == 2025)
    scored = patterns.score_rain_probability(patterns.rain_probability_model(train),
                                             held_out.select("city", "date", "is_rainy_day"))
    base = train.groupBy("city").agg(F.avg(F.col("is_rainy_day").cast("double")).alias("base"))
    outcome = F.col("is_rainy_day").cast("double")
    brier = scored.join(base, "city").agg(
        F.avg((F.col("probability") - outcome) ** 2).alias("model"),
        F.avg((F.col("base") - outcome) ** 2).alias("base")).first()
    assert brier.model <= brier.base


def test_rain_scores_cover_the_next_year(spark, sf001):
    scores = insights.rain_probability_scores(spark, sf001)
    per_city = {r.city: r["count"] for r in scores.groupBy("city").count().collect()}
    assert per_city and all(n in (365, 366) for n in per_city.values())
    assert scores.where(F.col("probability").isNull()).count() == 0
