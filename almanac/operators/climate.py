"""Climate summaries of the combined days: typical year, monthly figures, city comparison.

Every summary is rebuilt from one additive rollup per (city, year, month): day counts, exact
DECIMAL sums, sums of tenths and of their squares for the deviation, and extremes. The rollup is a
single aggregate that combines map-side, so the shuffle carries one small row per key and map task
whatever the skew; every summary above it is a second aggregate over that small table. Stored, the
rollup answers the dashboard and the saved selections without rescanning the days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.config import HEBREW_MONTH_NAMES
from almanac.functions import (
    beyond_exact,
    count_true,
    exact_mean,
    exact_sum,
    labels_lookup,
    percent_of_days,
    sample_std_from_tenths,
    tenths,
)

SUM_COLUMNS = ("days", "rainy_days", "friendly_days", "precipitation_sum", "temperature_sum",
               "temperature_tenths", "temperature_tenths_square",
               "precipitation_rest", "temperature_rest", "temperature_rest_square")
MIN_COLUMNS = ("min_temperature",)
MAX_COLUMNS = ("max_temperature", "max_wind")


def city_month_partials(days: DataFrame) -> DataFrame:
    """Additive partial aggregates per (city, year, month) of flagged days.

    Sums are exact; values too large for that are summed apart, in the ``rest`` columns.
    """
    t, far = tenths("average_temperature_c"), beyond_exact("average_temperature_c")
    return days.groupBy("city", "year", "month").agg(
        F.count("*").alias("days"),
        count_true("is_rainy_day").alias("rainy_days"),
        count_true("is_travel_friendly_day").alias("friendly_days"),
        exact_sum("precipitation_mm").alias("precipitation_sum"),
        exact_sum("average_temperature_c").alias("temperature_sum"),
        F.sum(t).alias("temperature_tenths"),
        F.sum(t * t).alias("temperature_tenths_square"),
        F.sum(beyond_exact("precipitation_mm")).alias("precipitation_rest"),
        F.sum(far).alias("temperature_rest"),
        F.sum(far * far).alias("temperature_rest_square"),
        F.min("min_temperature_c").alias("min_temperature"),
        F.max("max_temperature_c").alias("max_temperature"),
        F.max("max_wind_speed_kmh").alias("max_wind"),
    )


def city_month_rollup(partials: DataFrame) -> DataFrame:
    """The stored form of the partials: sums as doubles, one row per (city, year, month)."""
    return partials.select(
        "city", "year", "month", "days", "rainy_days", "friendly_days",
        total_precipitation().alias("precipitation_sum"),
        (F.col("temperature_sum").cast("double") + F.col("temperature_rest")).alias("temperature_sum"),
        (F.col("temperature_tenths_square").cast("double") / 100.0
         + F.col("temperature_rest_square")).alias("temperature_square_sum"),
        "min_temperature", "max_temperature", "max_wind",
    )


def total_precipitation() -> Column:
    """Precipitation total of partials."""
    return F.col("precipitation_sum").cast("double") + F.col("precipitation_rest")


def mean_yearly_precipitation() -> Column:
    """Mean of the yearly precipitation totals of partials that count their ``years``."""
    exact = exact_mean(F.col("precipitation_sum").cast("decimal(28,6)"), "years")
    return exact.cast("double") + F.col("precipitation_rest") / F.col("years")


def combine_partials(partials: DataFrame, keys: Sequence[str], count_rows_as: str | None = None) -> DataFrame:
    """Adds partial rows up over ``keys``; optionally counts the partial rows combined."""
    aggs = [F.sum(c).alias(c) for c in SUM_COLUMNS]
    aggs += [F.min(c).alias(c) for c in MIN_COLUMNS] + [F.max(c).alias(c) for c in MAX_COLUMNS]
    if count_rows_as:
        aggs.append(F.count("*").alias(count_rows_as))
    return partials.groupBy(*keys).agg(*aggs)


def with_metrics(combined: DataFrame) -> DataFrame:
    """Final figures of combined partials. ``_mean_exact`` is the exact decimal mean, which ranks means that are
    equal as doubles."""
    mean = exact_mean(F.col("temperature_sum").cast("decimal(28,6)"), "days")
    return combined.withColumns({
        "_mean_exact": mean,
        "average_temperature_c": mean.cast("double") + F.col("temperature_rest") / F.col("days"),
        "total_precipitation_mm": total_precipitation(),
        "travel_friendly_percent": percent_of_days("friendly_days", "days"),
        "rainy_day_percent": percent_of_days("rainy_days", "days"),
        "temperature_std_c": sample_std_from_tenths("days", "temperature_tenths", "temperature_tenths_square",
                                                    "temperature_rest", "temperature_rest_square"),
    })


def month_stats(partials: DataFrame) -> DataFrame:
    """Per (city, month) over all years, with ``years`` = years holding rows and the mean of the
    yearly precipitation totals."""
    combined = combine_partials(partials, ("city", "month"), count_rows_as="years")
    return with_metrics(combined).withColumn("_yearly_precipitation", mean_yearly_precipitation())


def annual_profile(partials: DataFrame) -> DataFrame:
    """The typical year of each city, all years together; no month filter applies."""
    return month_stats(partials).select(
        "city", "month", "average_temperature_c", "total_precipitation_mm",
        F.col("friendly_days").alias("travel_friendly_days"), F.col("days").alias("total_days"),
        "travel_friendly_percent",
    )


def precipitation_by_year_month(partials: DataFrame) -> DataFrame:
    """Precipitation total of each individual month with rows."""
    return partials.select("city", "year", "month", total_precipitation().alias("total_precipitation_mm"))


def average_monthly_precipitation(partials: DataFrame) -> DataFrame:
    """Mean of the yearly totals of a calendar month over the years with rows, one decimal."""
    from almanac.functions import round1

    return month_stats(partials).select(
        "city", "month",
        round1("_yearly_precipitation").alias("average_monthly_precipitation_mm"),
    )


def monthly_summary(partials: DataFrame, month_labels: Sequence[str] = HEBREW_MONTH_NAMES) -> DataFrame:
    """Per city and calendar month: counts, mean temperature, precipitation, wind and percentages."""
    return monthly_summary_of(month_stats(partials), month_labels)


def monthly_summary_of(stats: DataFrame, month_labels: Sequence[str] = HEBREW_MONTH_NAMES,
                       keys: Sequence[str] = ("city", "month")) -> DataFrame:
    return stats.select(
        *keys, "rainy_days", F.col("friendly_days").alias("travel_friendly_days"),
        F.col("days").alias("total_days"), "average_temperature_c", "total_precipitation_mm",
        F.col("max_wind").alias("strongest_wind_kmh"),
        labels_lookup("month", month_labels).alias("month_name"),
        "travel_friendly_percent", "rainy_day_percent",
    )


def month_snapshot(partials: DataFrame) -> DataFrame:
    """Typical conditions of each city in each calendar month."""
    return month_snapshot_of(month_stats(partials))


def month_snapshot_of(stats: DataFrame, keys: Sequence[str] = ("city", "month")) -> DataFrame:
    return stats.select(
        *keys, "average_temperature_c", "travel_friendly_percent", "rainy_day_percent",
        F.col("_yearly_precipitation").alias("average_precipitation_mm"),
    )


def monthly_comfort_index(partials: DataFrame) -> DataFrame:
    """How comfortable each city is in each calendar month, from 0 to 100.

    The index is the mean of three parts: the friendly share, the share of days without rain, and
    ``100 / (1 + deviation)`` for steady temperatures. It is NULL for a single day, which has no deviation.
    """
    steady = 100.0 / (1.0 + F.col("temperature_std_c"))
    index = (F.col("travel_friendly_percent") + (100.0 - F.col("rainy_day_percent")) + steady) / 3.0
    return month_stats(partials).select("city", "month", "travel_friendly_percent", "rainy_day_percent",
                                        "temperature_std_c", index.alias("comfort_index"))


def city_stats(partials: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    """Per city (or per ``keys``) over all given partial rows, with the exact mean kept for ranking."""
    return with_metrics(combine_partials(partials, keys))


def city_comparison(partials: DataFrame) -> DataFrame:
    """Comparison of cities over all their days."""
    return city_comparison_of(city_stats(partials))


def city_comparison_of(stats: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    return stats.select(
        *keys, F.col("friendly_days").alias("travel_friendly_days"), F.col("days").alias("total_days"),
        F.col("min_temperature").alias("lowest_temperature_c"), "temperature_std_c",
        "average_temperature_c", F.col("max_temperature").alias("highest_temperature_c"),
        "total_precipitation_mm", "rainy_days", F.col("max_wind").alias("strongest_wind_kmh"),
        "travel_friendly_percent", "rainy_day_percent",
    )


def available_cities(days: DataFrame) -> DataFrame:
    """Distinct city names in code-point order."""
    return days.select("city").distinct().orderBy("city")


def approx_temperature_quantiles(days: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the daily average per city and month.

    A mergeable quantile sketch per group; each value returned is one of the group's values, with a
    rank error of at most ``n / accuracy``.
    """
    q = F.percentile_approx("average_temperature_c", [0.1, 0.5, 0.9], accuracy)
    return days.groupBy("city", "month").agg(q.alias("_q")).select(
        "city", "month", F.col("_q")[0].alias("p10_c"), F.col("_q")[1].alias("p50_c"), F.col("_q")[2].alias("p90_c"),
    )
