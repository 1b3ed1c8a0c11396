"""Climate-pattern jobs over the combined days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import advice, climate, nearby, patterns, quality
from almanac.plans.days import load_combined_days, load_partials
from almanac.sources.tables import read_table


def anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days more than three deviations from their city's usual value for the month."""
    return patterns.anomaly_days(load_combined_days(spark, tables_dir))


def longest_friendly_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive travel-friendly days per city, and when it happened."""
    return patterns.longest_friendly_streak(load_combined_days(spark, tables_dir))


def friendly_window_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best calendar window of 7 and of 14 days per city by historical travel-friendly share."""
    return patterns.friendly_window_search(load_combined_days(spark, tables_dir))


def temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares warming or cooling trend of monthly temperature anomalies per city."""
    return patterns.temperature_trend(load_partials(spark, tables_dir))


def similar_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three cities with the closest monthly temperature curves, for every city with a full year."""
    return patterns.similar_destinations(load_partials(spark, tables_dir))


def climate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climate types: k-means groups of the cities' monthly temperature, rain and comfort profiles."""
    return patterns.climate_clusters(load_partials(spark, tables_dir))


def rain_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of a rainy day per city and day of year, for scoring future dates."""
    return patterns.rain_probability_model(load_combined_days(spark, tables_dir))


def rain_probability_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of rain for every day of the year after each city's data ends."""
    days = load_combined_days(spark, tables_dir)
    model = patterns.rain_probability_model(days)
    return patterns.score_rain_probability(model, patterns.next_year_dates(days))


def fill_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated estimates for the days missing inside each city's stored history."""
    return patterns.fill_missing_days(read_table(spark, tables_dir, "daily_weather"))


def recommendation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every city and year, how the best month known beforehand turned out."""
    return advice.recommendation_backtest(load_partials(spark, tables_dir))


def best_month_robustness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each month stays a city's best under stricter and looser limits of a friendly day."""
    return advice.best_month_robustness(load_combined_days(spark, tables_dir))


def nearest_better_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every city and month, the nearest other city with a higher share of friendly days."""
    return nearby.nearest_better_destination(climate.month_stats(load_partials(spark, tables_dir)),
                                             read_table(spark, tables_dir, "locations"))


def measure_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each city's measures moved from one year to the next, on the days that both years have."""
    return quality.measure_drift(read_table(spark, tables_dir, "daily_weather"))
