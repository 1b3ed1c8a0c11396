"""Data-quality counts, each taken at its own stage of cleaning, and checks of the stored table.

Stages: duplicates are counted on the raw rows, missing values on the deduplicated candidates after
type coercion, rule violations on the complete candidates. One row can count under several rules,
so the counts need not add up to the rows removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions import beyond_exact, count_true, exact, parse_day, with_computed_once
from almanac.config import ARCHIVE_DAILY_MEASURES
from almanac.operators import cleaning
from almanac.operators.cleaning import MEASURES, coerce_types, first_deliveries, is_complete
from almanac.schemas import DAILY_COLUMNS


def duplicate_count(raw: DataFrame) -> DataFrame:
    """Raw rows, and rows beyond the first of each exact (city, time). Both 0 on an empty table."""
    per_key = raw.groupBy("city", "time").agg(F.count("*").alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("raw_rows"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count("*")).cast("long").alias("duplicate_rows"),
    )


def typed_candidates(raw: DataFrame) -> DataFrame:
    """First delivery of each exact (city, time), coerced to types, before any validity check."""
    return coerce_types(first_deliveries(raw))


def missing_value_profile(raw: DataFrame) -> DataFrame:
    """Missing values per column among the typed candidates: six rows, one per checked column."""
    columns = ("city", "date", *MEASURES)
    counts = typed_candidates(raw).agg(*[count_true(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "missing_rows")


def rule_violation_counts(raw: DataFrame) -> DataFrame:
    """Impossible measurements among complete candidates; a row can break several rules."""
    complete = typed_candidates(raw).where(is_complete())
    return complete.agg(
        count_true(F.col("min_temperature_c") > F.col("max_temperature_c")).alias("min_above_max"),
        count_true(F.col("precipitation_mm") < 0).alias("negative_precipitation"),
        count_true(F.col("max_wind_speed_kmh") < 0).alias("negative_wind"),
    )


def candidates_with_deliveries(raw: DataFrame) -> DataFrame:
    """First delivery of each exact (city, time), typed, with the number of deliveries of the key."""
    first = F.min(F.struct("ingest_seq", *ARCHIVE_DAILY_MEASURES)).alias("_first")
    candidates = cleaning.dealt_by_key(raw, ("city", "time")).groupBy("city", "time").agg(first, F.count("*").alias("deliveries")).select(
        "city", "time", "deliveries", "_first.*")
    return cleaning.coerce_types_keeping(candidates, ("deliveries",))


def stage_counts_by_city(typed: DataFrame) -> DataFrame:
    """Every cleaning stage count per city from typed candidates with their delivery counts: raw
    rows, first deliveries, missing values per column, rule violations among complete candidates,
    and kept rows. One aggregate."""
    complete = cleaning.is_complete()
    return typed.groupBy("city").agg(
        F.sum("deliveries").cast("long").alias("raw_rows"),
        F.count("*").alias("candidates"),
        *[count_true(F.col(c).isNull()).alias(f"missing_{c}") for c in ("city", "date", *MEASURES)],
        count_true(complete & (F.col("min_temperature_c") > F.col("max_temperature_c"))).alias("min_above_max"),
        count_true(complete & (F.col("precipitation_mm") < 0)).alias("negative_precipitation"),
        count_true(complete & (F.col("max_wind_speed_kmh") < 0)).alias("negative_wind"),
        count_true(complete & cleaning.is_plausible()).alias("kept_rows"),
    )


def quality_by_city(raw: DataFrame) -> DataFrame:
    """Every cleaning stage count per city of landed rows."""
    return stage_counts_by_city(candidates_with_deliveries(raw))


def rows_per_city(clean: DataFrame) -> DataFrame:
    """Surviving rows per city plus a total row (city NULL), present with 0 on empty input."""
    per_city = clean.groupBy("city").agg(F.count("*").alias("row_count"))
    total = per_city.agg(F.lit(None).cast("string").alias("city"),
                         F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("row_count"))
    return per_city.unionByName(total)


def final_audit(daily: DataFrame, columns: Sequence[str] = DAILY_COLUMNS, key: Sequence[str] = ("city", "date")) -> DataFrame:
    """Shape, missing cells and duplicate keys of a processed table, as (check, value)."""
    nulls = sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0))
    per_key = daily.groupBy(*key).agg(F.count("*").alias("n"), F.sum(nulls).alias("nulls"))
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.lit(len(columns)).cast("long").alias("columns"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("missing_values"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count("*")).cast("long").alias("duplicate_keys"),
    )
    return totals.unpivot([], ["rows", "columns", "missing_values", "duplicate_keys"], "check", "value")


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Exact (city, time) keys delivered more than once with differing measure texts.

    ``versions`` counts distinct combinations of the four texts, NULL equal to NULL. A key has more
    than one version exactly when its smallest and largest differ, which one aggregate (combined
    map-side) tells; only the rows of such keys are counted further.
    """
    measures = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum", "wind_speed_10m_max"]
    extremes = raw.groupBy("city", "time").agg(
        F.min(F.struct(*measures)).alias("lo"), F.max(F.struct(*measures)).alias("hi")).where("lo != hi")
    conflicting = raw.alias("r").join(
        extremes.alias("x"), F.expr("r.city <=> x.city and r.time <=> x.time"), "left_semi")
    deliveries = conflicting.groupBy("city", "time", "ingest_seq").agg(
        F.min(F.struct(*measures)).alias("m"))
    per_version = deliveries.groupBy("city", "time", "m").agg(
        F.count("*").alias("n"), F.min("ingest_seq").alias("first_seq"))
    return (
        per_version.groupBy("city", "time")
        .agg(F.sum("n").cast("long").alias("deliveries"), F.count("*").cast("long").alias("versions"),
             F.min("first_seq").alias("first_ingest_seq"))
        .where(F.col("versions") >= 2)
    )


def date_spelling_collisions(daily: DataFrame) -> DataFrame:
    """(city, date) pairs stored more than once; ``identical`` when all their rows agree.

    All rows of a pair agree exactly when the smallest and the largest whole-row struct are equal,
    so one aggregate (combined map-side) answers both questions.
    """
    whole = F.struct(*DAILY_COLUMNS)
    per_key = daily.groupBy("city", "date").agg(
        F.count("*").alias("rows"), F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
    return per_key.where(F.col("rows") > 1).select(
        "city", "date", "rows", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def coverage_gaps(daily: DataFrame) -> DataFrame:
    """Maximal runs of missing days strictly inside each city's first and last date.

    Dates are made distinct by an aggregate first, so the per-city window sees at most one row per
    calendar day of the city's span, however many rows a day had.
    """
    dates = daily.select("city", "date").distinct()
    prev = F.lag("date").over(Window.partitionBy("city").orderBy("date"))
    steps = dates.withColumn("prev", prev).where(F.datediff("date", "prev") > 1)
    return steps.select(
        "city",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "prev") - 1).cast("int").alias("missing_days"),
    )


def late_arrivals(raw: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Distinct landed rows that arrived more than ``lateness_days`` after the end of their day.

    The end of a day is the next day at 00:00 UTC. Computed in epoch microseconds, so the session
    time zone cannot move it. ``days_late`` counts whole days after the end of the day. Rows are
    filtered first and only the few late ones are made distinct (repeated deliveries of one
    ``ingest_seq`` are exact copies), so the landed table itself is never shuffled.
    """
    return late_rows(raw, lateness_days).dropDuplicates()


def late_rows(raw: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Every landed row (repeated deliveries included) that arrived more than ``lateness_days``
    after the end of its day; row by row, so it also runs on a stream without state."""
    day_us = 86_400_000_000
    rows = with_computed_once(raw, {"date": parse_day("time")}, ("ingest_seq", "city", "landed_at"))
    end_us = (F.unix_date("date").cast("long") + 1) * day_us
    late_us = F.unix_micros("landed_at") - end_us
    return rows.where(F.col("date").isNotNull() & (late_us > lateness_days * day_us)).select(
        "ingest_seq", "city", "date", "landed_at", F.floor(late_us / day_us).cast("int").alias("days_late"))


def approx_distinct_city_days(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per city: a HyperLogLog++ estimate of its distinct day texts, and its exact row count."""
    return raw.groupBy("city").agg(
        F.approx_count_distinct("time", rsd=relative_error).cast("long").alias("distinct_days_approx"),
        F.count("*").alias("rows"),
    )


def measure_drift(daily: DataFrame) -> DataFrame:
    """How far every measure of a city moved from one year to the next.

    Only calendar days on which the city has rows in both years count, so seasons don't matter. ``drift`` is the largest
    difference between the two years' shares of rows up to any value, from 0 (equal values in equal shares) to 1.
    Rows are counted per value first, so a window holds the distinct values of one city, year and measure.
    """
    day = ("city", "month", "day")
    dated = daily.withColumn("day", F.dayofmonth("date"))
    years = dated.groupBy(*day).agg(F.collect_set("year").alias("years"))
    with_past = F.filter("years", lambda y: F.array_contains("years", y - 1))
    shared = years.select("city", F.explode(with_past).alias("year")).groupBy("city", "year").agg(
        F.count("*").cast("int").alias("shared_days"))

    # A row speaks for its own year and, as the past, for the year after it.
    sides = F.filter(F.array(F.struct("year", F.lit(1).alias("now")), F.struct((F.col("year") + 1).alias("year"), F.lit(0).alias("now"))),
                     lambda s: F.array_contains("years", s["year"]) & F.array_contains("years", s["year"] - 1))
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]))
    counts = dated.join(years, list(day)).select("city", *MEASURES, F.explode(sides).alias("s")).select(
        "city", "s.*", values.alias("v")).groupBy("city", "year", "v.measure", "v.value").agg(
        F.sum("now").alias("now"), F.sum(1 - F.col("now")).alias("before"))
    key = ("city", "year", "measure")
    up_to, whole = Window.partitionBy(*key).orderBy("value"), Window.partitionBy(*key)

    def share(side: str) -> Column:
        return F.sum(side).over(up_to) / F.sum(side).over(whole)

    def mean(side: str) -> Column:
        total = F.sum(exact("value") * F.col(side)).cast("double") + F.sum(beyond_exact("value") * F.col(side))
        return total / F.sum(side)

    drifts = counts.withColumn("gap", F.abs(share("now") - share("before"))).groupBy(*key).agg(
        mean("now").alias("mean_value"), mean("before").alias("previous_mean"), F.max("gap").alias("drift"))
    return drifts.join(shared, ["city", "year"]).select(*key, "shared_days", "mean_value", "previous_mean", "drift")
