"""Dashboard jobs over the combined days: each takes a session and the folder of stored tables.

These answer the three questions of the dashboard for every city at once: which month suits a
destination, which destination suits a period, and what a typical year looks like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import climate, ranking
from almanac.plans.days import load_combined_days, load_partials
from almanac.sources.tables import run_dir


def flag_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored table plus merged additions, with rainy and travel-friendly flags and the source."""
    return load_combined_days(spark, tables_dir)


def available_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The destinations a user can choose."""
    return climate.available_cities(load_combined_days(spark, tables_dir))


def annual_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical year per city: mean temperature, precipitation total and friendly share per month."""
    return climate.annual_profile(load_partials(spark, tables_dir))


def precipitation_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precipitation total of every month of every year per city."""
    return climate.precipitation_by_year_month(load_partials(spark, tables_dir))


def average_monthly_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each calendar month's yearly precipitation totals per city."""
    return climate.average_monthly_precipitation(load_partials(spark, tables_dir))


def city_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, extremes, spread, mean, precipitation, wind and percentages per city."""
    return climate.city_comparison(load_partials(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and calendar month: rainy and friendly days, temperature, precipitation, wind."""
    return climate.monthly_summary(load_partials(spark, tables_dir))


def monthly_comfort_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How comfortable every city is in every calendar month, from 0 to 100."""
    return climate.monthly_comfort_index(load_partials(spark, tables_dir))


def month_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical conditions of every city in every calendar month."""
    return climate.month_snapshot(load_partials(spark, tables_dir))


def city_month_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the per (city, year, month) rollup as a Parquet table and returns it as stored.

    Every dashboard summary and every saved-selection answer can be rebuilt from this table.
    """
    path = out_dir or f"{run_dir(spark, 'city_month_rollup')}/rollup"
    rollup = climate.city_month_rollup(load_partials(spark, tables_dir))
    rollup.write.mode("overwrite").partitionBy("year").parquet(path)
    return spark.read.schema(rollup.schema).parquet(path).select(*rollup.columns)


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the daily average per city and month."""
    return climate.approx_temperature_quantiles(load_combined_days(spark, tables_dir))


def _month_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.month_stats(load_partials(spark, tables_dir))


def best_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the month with the highest travel-friendly share."""
    return ranking.month_winner(_month_stats(spark, tables_dir), "best_month")


def driest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the month with the lowest share of rainy days."""
    return ranking.month_winner(_month_stats(spark, tables_dir), "driest_month")


def warmest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the month with the highest mean daily average temperature."""
    return ranking.month_winner(_month_stats(spark, tables_dir), "warmest_month")


def rainiest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the month with the highest share of rainy days."""
    return ranking.month_winner(_month_stats(spark, tables_dir), "rainiest_month")


def month_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four month winners per city in one row."""
    return ranking.month_rankings(_month_stats(spark, tables_dir))


def _city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.city_stats(load_partials(spark, tables_dir))


def most_travel_friendly_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city with the highest share of travel-friendly days."""
    return ranking.city_winner(_city_stats(spark, tables_dir), "most_travel_friendly_city")


def driest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city with the lowest share of rainy days."""
    return ranking.city_winner(_city_stats(spark, tables_dir), "driest_city")


def warmest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city with the highest mean daily average temperature."""
    return ranking.city_winner(_city_stats(spark, tables_dir), "warmest_city")


def most_stable_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city whose daily average temperature varies least, among cities with two or more days."""
    return ranking.city_winner(_city_stats(spark, tables_dir), "most_stable_city")
