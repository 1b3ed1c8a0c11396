"""Jobs over landed rows against their result SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from almanac.plans import landed, landed_sql
from tests.helpers import assert_same_rows, duck

CASES = [
    ("duplicate_count", landed_sql.DUPLICATE_COUNT_SQL),
    ("missing_value_profile", landed_sql.MISSING_VALUE_PROFILE_SQL),
    ("rule_violation_counts", landed_sql.RULE_VIOLATION_COUNTS_SQL),
    ("rows_per_city", landed_sql.ROWS_PER_CITY_SQL),
    ("final_audit", landed_sql.FINAL_AUDIT_SQL),
    ("quarantine_rows", landed_sql.QUARANTINE_ROWS_SQL),
    ("conflicting_duplicates", landed_sql.CONFLICTING_DUPLICATES_SQL),
    ("late_arrivals", landed_sql.LATE_ARRIVALS_SQL),
    ("date_spelling_collisions", landed_sql.DATE_SPELLING_COLLISIONS_SQL),
    ("coverage_gaps", landed_sql.COVERAGE_GAPS_SQL),
    ("daily_value_versions", landed_sql.DAILY_VALUE_VERSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf001, name, sql):
    actual = getattr(landed, name)(spark, sf001).collect()
    assert_same_rows(actual, duck(sf001, sql))


def test_clean_daily_and_report(spark, sf001, scratch_dir):
    kept, report = landed.clean_with_report(spark, spark.read.parquet(f"{sf001}/raw_daily.parquet"), scratch_dir)
    assert_same_rows(kept.collect(), duck(sf001, landed_sql.CLEAN_DAILY_SQL))
    assert_same_rows(report["duplicate_count"].collect(), duck(sf001, landed_sql.DUPLICATE_COUNT_SQL))
    assert_same_rows(report["missing_value_profile"].collect(), duck(sf001, landed_sql.MISSING_VALUE_PROFILE_SQL))
    assert_same_rows(report["rule_violation_counts"].collect(), duck(sf001, landed_sql.RULE_VIOLATION_COUNTS_SQL))
    assert_same_rows(report["rows_per_city"].collect(), duck(sf001, landed_sql.ROWS_PER_CITY_SQL))
    assert_same_rows(report["final_audit"].collect(), duck(sf001, landed_sql.FINAL_AUDIT_SQL))
    stored = spark.read.parquet(f"{scratch_dir}/daily")
    ordered = [(r.city, r.date) for r in stored.select("city", "date").collect()]
    assert ordered == sorted(ordered)


def test_quarantine_and_clean_cover_every_delivery(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_daily.parquet")
    kept = landed.cleaning.clean_daily(raw).select("ingest_seq")
    dropped = landed.cleaning.quarantine_rows(raw).select("ingest_seq")
    both = kept.unionByName(dropped)
    assert both.count() == raw.select("ingest_seq").distinct().count()
    assert both.distinct().count() == both.count()


def test_approx_distinct_city_days_within_bound(spark, sf001):
    approx = landed.approx_distinct_city_days(spark, sf001)
    exact = spark.read.parquet(f"{sf001}/raw_daily.parquet").groupBy("city").agg(
        F.count_distinct("time").alias("exact"), F.count("*").alias("n"))
    for r in approx.join(exact, "city").collect():
        assert abs(r.distinct_days_approx - r.exact) <= max(0.05 * r.exact, 2)
        assert r.rows == r.n


def test_upsert_daily_inserts_only_absent_pairs_and_is_idempotent(spark, sf001, scratch_dir):
    table = f"{scratch_dir}/daily"
    spark.read.parquet(f"{sf001}/daily_weather.parquet").write.parquet(table)
    first = landed.upsert_daily(spark, sf001, table)
    assert_same_rows(first.collect(), duck(sf001, landed_sql.UPSERT_DAILY_SQL))
    again = landed.upsert_daily(spark, sf001, table)
    assert again.count() == first.count()


def test_quality_by_city_adds_up_to_the_stage_counts(spark, sf001):
    by_city = landed.quality_by_city(spark, sf001)
    totals = by_city.agg(*[F.sum(c).alias(c) for c in by_city.columns if c != "city"]).first()
    dup = landed.duplicate_count(spark, sf001).first()
    assert totals.raw_rows == dup.raw_rows and totals.raw_rows - totals.candidates == dup.duplicate_rows
    viol = landed.rule_violation_counts(spark, sf001).first()
    assert (totals.min_above_max, totals.negative_precipitation, totals.negative_wind) == tuple(viol)
    missing = {r.column_name: r.missing_rows for r in landed.missing_value_profile(spark, sf001).collect()}
    assert totals.missing_date == missing["date"] and totals.missing_max_temperature_c == missing["max_temperature_c"]
    assert totals.kept_rows == landed.cleaning.clean_daily(spark.read.parquet(f"{sf001}/raw_daily.parquet")).count()


def test_deliveries_of_one_key_are_spread_and_still_give_the_first(spark):
    from pyspark.sql import functions as F

    from almanac.operators import cleaning

    # Made-up deliveries for the test: one key has nearly all rows.
    raw = spark.range(1, 4001).select(
        F.col("id").alias("ingest_seq"), F.when(F.col("id") % 100 == 0, "Bb").otherwise("Aa").alias("city"),
        F.lit("2021-01-01").alias("time"), *[F.col("id").cast("string").alias(m) for m in cleaning.ARCHIVE_DAILY_MEASURES])
    dealt = cleaning.dealt_by_key(raw, ("city", "time")).where("city = 'Aa'")
    assert dealt.select(F.pmod("ingest_seq", F.lit(cleaning.SHARES_OF_A_KEY))).distinct().count() > 1
    firsts = cleaning.first_deliveries(raw)
    assert "REPARTITION_BY_COL" in firsts._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.city, r.ingest_seq, r.precipitation_sum) for r in firsts.collect()) == [("Aa", 1, "1"), ("Bb", 100, "100")]


def test_days_are_read_from_year_month_day_text_only(spark):
    from almanac.functions import parse_day

    # Made-up day texts for the test.
    texts = ["2021-1-5", "2024-02-29", "2021-02-29", "0000-01-01", "2021-01-01\n", " 2021-01-01", "2021-01-01T00", "2021-13-01", None]
    got = [r.d for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_day("t").alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2021-01-05", "2024-02-29"] + [None] * 7


@pytest.mark.parametrize("name", [
    "rule_violation_counts",
    "quality_by_city",
    "rows_per_city",
])
def test_rows_are_dealt_by_key_before_a_task_sorts_them(spark, sf001, name):
    plan = getattr(landed, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # The plan is printed from the result down to the scan.
    assert "SortAggregate" not in plan[plan.rindex("REPARTITION_BY_COL"):]
