"""Combining the stored processed table with cities added on request, and merging new days in.

A place is known only by its short name. The combined days keep every base row and every merged
added row with no deduplication between the two, so a base city added again counts twice; callers
who do not want that check additions against the base first (see :func:`readded_base_cities`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.config import DEFAULT_THRESHOLDS, ComfortThresholds
from almanac.schemas import ADDED_DAILY, DAILY_COLUMNS

ADDED_COLUMNS = tuple(f.name for f in ADDED_DAILY.fields)


def merge_added_cities(added: DataFrame) -> DataFrame:
    """The overlay of added cities, additions applied in ascending ``add_seq``.

    For each exact (city, date) the row of the earliest addition stays, so a later place added under
    a known name only contributes the dates the earlier one lacks. Rerunning gives the same overlay.
    The earliest addition is chosen by an aggregate of a struct led by ``add_seq``, which combines
    map-side, so a much re-used name does not gather all its rows in one task.
    """
    rest = [c for c in ADDED_COLUMNS if c not in ("add_seq", "city", "date")]
    first = F.min(F.struct("add_seq", *rest)).alias("_first")
    return (
        added.groupBy("city", "date").agg(first)
        .select(*[F.col(f"_first.{c}") if c in rest or c == "add_seq" else F.col(c) for c in ADDED_COLUMNS])
    )


def travel_friendly(thresholds: ComfortThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Travel-friendly day: rounded average within the inclusive temperature bounds, precipitation
    and wind strictly below their limits."""
    return (
        F.col("average_temperature_c").between(thresholds.min_temperature_c, thresholds.max_temperature_c)
        & (F.col("precipitation_mm") < thresholds.max_precipitation_mm)
        & (F.col("max_wind_speed_kmh") < thresholds.max_wind_speed_kmh)
    )


def flag_days(days: DataFrame, thresholds: ComfortThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Recomputes the rainy flag and adds the travel-friendly flag."""
    return days.withColumns({
        "is_rainy_day": F.col("precipitation_mm") > 0,
        "is_travel_friendly_day": travel_friendly(thresholds),
    })


def combined_days(
    daily: DataFrame,
    added: DataFrame | None = None,
    thresholds: ComfortThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Every base row plus every row of the merged overlay, flagged; ``source`` tells them apart.

    ``added`` is the raw table of additions; it is merged with :func:`merge_added_cities` here.
    """
    base = daily.select(*DAILY_COLUMNS, F.lit("base").alias("source"))
    if added is not None:
        overlay = merge_added_cities(added).select(*DAILY_COLUMNS, F.lit("added").alias("source"))
        base = base.unionByName(overlay)
    flagged = flag_days(base, thresholds)
    return flagged.select(*DAILY_COLUMNS, "is_travel_friendly_day", "source")


def readded_base_cities(daily: DataFrame, added: DataFrame) -> DataFrame:
    """Additions whose name is already a base city: their days then count twice in every summary.

    One row per such addition: ``base_days`` rows of the city in the base table, ``added_days`` rows
    of the addition kept by the overlay merge.
    """
    base_days = daily.groupBy("city").agg(F.count("*").alias("base_days"))
    kept = merge_added_cities(added).groupBy("add_seq", "city").agg(F.count("*").alias("added_days"))
    additions = added.select("add_seq", "city").distinct()
    return (
        additions.join(base_days, "city")
        .join(kept, ["add_seq", "city"], "left")
        .select("add_seq", "city", "base_days", F.coalesce("added_days", F.lit(0)).cast("long").alias("added_days"))
    )


def insert_absent_days(table: DataFrame, new_rows: DataFrame, order_col: str = "ingest_seq") -> DataFrame:
    """Rows of ``new_rows`` whose exact (city, date) the table lacks, one per pair: the row with the
    smallest ``order_col``. Appending them to the table is an insert-if-absent merge; a rerun with
    the same input finds nothing left to insert."""
    rest = [c for c in DAILY_COLUMNS if c not in ("city", "date")]
    first = new_rows.groupBy("city", "date").agg(F.min(F.struct(order_col, *rest)).alias("_first"))
    firsts = first.select(*[F.col(f"_first.{c}") if c in rest else F.col(c) for c in DAILY_COLUMNS])
    existing = table.select("city", "date")
    return firsts.join(existing, ["city", "date"], "left_anti").select(*DAILY_COLUMNS)


def upsert_daily(table: DataFrame, new_rows: DataFrame, order_col: str = "ingest_seq") -> DataFrame:
    """The whole table after an insert-if-absent merge of ``new_rows``; existing rows never change."""
    return table.select(*DAILY_COLUMNS).unionByName(insert_absent_days(table, new_rows, order_col))
