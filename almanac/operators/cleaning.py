"""From landed text rows to the validated, typed and enriched daily table.

The order of steps matters. Deduplication comes first and looks at the *text* of the day, so a bad
first delivery hides a good later one (the day is then lost), and two spellings of one day both
survive. Validation follows on the surviving candidates only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.config import ARCHIVE_DAILY_MEASURES, ENGLISH_MONTH_NAMES, MEASURE_COLUMNS
from almanac.functions import labels_lookup, parse_day, parse_measure, round1, with_computed_once
from almanac.schemas import DAILY_COLUMNS

MEASURES = tuple(MEASURE_COLUMNS.values())
REQUIRED = ("city", "date", *MEASURES)


# Deliveries of one key meet in so many tasks at most before their first results are combined.
SHARES_OF_A_KEY = 16


def dealt_by_key(raw: DataFrame, key: Sequence[str], order_col: str = "ingest_seq") -> DataFrame:
    """The rows dealt to tasks by ``key``, for an aggregate over texts that has to sort them.

    Without this a task sorts all it reads from the files at once. A key with very many deliveries is spread over
    :data:`SHARES_OF_A_KEY` tasks, each of which hands on one row of it.
    """
    return raw.repartition(*key, F.pmod(F.col(order_col), F.lit(SHARES_OF_A_KEY)))


def first_deliveries(
    raw: DataFrame,
    order_col: str = "ingest_seq",
    key: Sequence[str] = ("city", "time"),
    carry: Sequence[str] = ARCHIVE_DAILY_MEASURES,
) -> DataFrame:
    """The earliest delivery of each exact key: the smallest ``order_col`` wins.

    Exact copies of one delivery collapse into one row. The choice is an aggregate of a struct led
    by ``order_col``, so it combines in steps and a hot key never gathers its rows in one task.
    """
    first = F.min(F.struct(F.col(order_col), *[F.col(c) for c in carry])).alias("_first")
    return dealt_by_key(raw, key, order_col).groupBy(*key).agg(first).select(*key, f"_first.{order_col}", *[f"_first.{c}" for c in carry])


def coerce_types(candidates: DataFrame) -> DataFrame:
    """Day text to DATE and measure text to DOUBLE; anything unreadable becomes NULL."""
    return coerce_types_keeping(candidates, ())


def is_complete() -> Column:
    """City, day and all four measures are present."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_plausible() -> Column:
    """Minimum not above maximum, no negative precipitation or wind (NULL-safe: NULL is False)."""
    return F.coalesce(
        (F.col("min_temperature_c") <= F.col("max_temperature_c"))
        & (F.col("precipitation_mm") >= 0)
        & (F.col("max_wind_speed_kmh") >= 0),
        F.lit(False),
    )


def enrich(clean: DataFrame, month_labels: Sequence[str] = ENGLISH_MONTH_NAMES) -> DataFrame:
    """Adds the derived columns of the processed table to validated typed rows."""
    return clean.withColumns({
        "average_temperature_c": round1((F.col("max_temperature_c") + F.col("min_temperature_c")) / 2.0),
        "temperature_range_c": round1(F.col("max_temperature_c") - F.col("min_temperature_c")),
        "year": F.year("date"),
        "month": F.month("date"),
        "month_name": labels_lookup(F.month("date"), month_labels),
        "is_rainy_day": F.col("precipitation_mm") > 0,
    })


def clean_daily(raw: DataFrame, order_col: str = "ingest_seq", group: Sequence[str] = ()) -> DataFrame:
    """Landed rows ``(order_col, city, time, four measure texts)`` to processed rows.

    ``group`` names extra key columns (such as the fetch a row came from) that keep separately
    delivered histories apart during deduplication; they lead the output.
    Output: ``group``, ``order_col``, then the 12 processed columns; one row per kept candidate.
    """
    candidates = first_deliveries(raw.withColumnRenamed(order_col, "ingest_seq"), key=(*group, "city", "time"))
    typed = coerce_types_keeping(candidates, group)
    kept = typed.where(is_complete() & is_plausible())
    return enrich(kept).select(*group, F.col("ingest_seq").alias(order_col), *DAILY_COLUMNS)


def coerce_types_keeping(candidates: DataFrame, group: Sequence[str]) -> DataFrame:
    """Typed columns of the candidates, parsed once per row even when later filters read them."""
    parsed = {"date": parse_day("time"), **{dst: parse_measure(src) for src, dst in MEASURE_COLUMNS.items()}}
    return with_computed_once(candidates, parsed, (*group, "ingest_seq", "city", "time"))


def sort_daily(daily: DataFrame) -> DataFrame:
    """The processed table in its stored order: city, then date. Used only where rows are written."""
    return daily.orderBy("city", "date")


def processed_columns(clean: DataFrame) -> DataFrame:
    """The 12 processed columns in stored order."""
    return clean.select(*DAILY_COLUMNS)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Every distinct landed row that cleaning drops, with the first reason that applies.

    ``duplicate``: an earlier delivery has the same exact (city, time); ``missing``: the day or a
    measure cannot be read; ``invalid``: min above max, or negative precipitation or wind.
    The earliest delivery per key is an aggregate (combined map-side) joined back on the key, so a
    hot key is split by adaptive skew-join handling rather than gathered in one window task. Exact
    copies of a delivery give equal rows and are made distinct last, among the dropped rows only.
    """
    firsts = raw.groupBy("city", "time").agg(F.min("ingest_seq").alias("_first_seq"))
    parsed = {"date": parse_day("time"), **{dst: parse_measure(src) for src, dst in MEASURE_COLUMNS.items()}}
    typed = with_computed_once(raw.join(firsts, ["city", "time"]), parsed,
                               ("ingest_seq", "city", "time", "_first_seq"))
    reason = (
        F.when(F.col("ingest_seq") > F.col("_first_seq"), F.lit("duplicate"))
        .when(~is_complete(), F.lit("missing"))
        .when(~is_plausible(), F.lit("invalid"))
    )
    dropped = typed.select("ingest_seq", "city", "time", reason.alias("reason")).where(F.col("reason").isNotNull())
    return dropped.dropDuplicates()
