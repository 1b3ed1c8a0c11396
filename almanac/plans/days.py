"""Loading the combined days and their rollup, the starting point of every dashboard job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.config import DEFAULT_THRESHOLDS, ComfortThresholds
from almanac.operators import climate, overlay
from almanac.sources.tables import read_table


def load_combined_days(
    spark: SparkSession, tables_dir: str, thresholds: ComfortThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Stored processed table plus the merged overlay of added cities, flagged."""
    return overlay.combined_days(
        read_table(spark, tables_dir, "daily_weather"),
        read_table(spark, tables_dir, "added_daily"),
        thresholds,
    )


def load_partials(
    spark: SparkSession, tables_dir: str, thresholds: ComfortThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Per (city, year, month) partial aggregates of the combined days."""
    return climate.city_month_partials(load_combined_days(spark, tables_dir, thresholds))
