"""Every version of each landed day, with the time during which it was current.

Rows of one city and date are put in order of landing. A row starts a new version if a measure differs from the row
before it, and closes the version before. A stored history grows by whole loads: each load continues from the open
versions of the last one and adds only what is new, so closed versions never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.config import MEASURE_COLUMNS
from almanac.functions import parse_day, parse_measure, with_computed_once
from almanac.operators.cleaning import MEASURES, is_complete, is_plausible

VERSION_COLUMNS = ("city", "date", "version", *MEASURES, "ingest_seq", "valid_from", "valid_to")
_STORED = ("city string, date date, version int, " + "".join(f"{m} double, " for m in MEASURES)
           + "ingest_seq long, valid_from timestamp, valid_to timestamp, load int")


def usable_rows(raw: DataFrame) -> DataFrame:
    """Landed rows that pass the checks of date and measures by themselves, typed. An earlier row with the same day
    doesn't hide them."""
    parsed = {"date": parse_day("time"), **{dst: parse_measure(src) for src, dst in MEASURE_COLUMNS.items()}}
    typed = with_computed_once(raw, parsed, ("ingest_seq", "city", "landed_at"))
    return typed.where(is_complete() & is_plausible())


def value_versions(rows: DataFrame, open_versions: DataFrame | None = None) -> DataFrame:
    """Versions of usable ``rows``, continuing ``open_versions`` (as returned here, ``valid_to`` NULL) if given.

    A value that returns after a change is a new version; exact copies of a delivery start none. Rows that landed before
    their day's open version are already part of the history and are left out, so loading rows again adds nothing.
    One window task holds the deliveries of one city and date.
    """
    day = ("city", "date")
    # A stored version stands before a copy of the row that started it.
    landing = Window.partitionBy(*day).orderBy("valid_from", "ingest_seq", F.col("version").desc_nulls_last())
    rows = rows.select(*day, F.lit(None).cast("int").alias("version"), *MEASURES, "ingest_seq",
                       F.col("landed_at").alias("valid_from"))
    if open_versions is not None:
        rows = rows.unionByName(open_versions.select(*rows.columns))
    rows = rows.withColumns({
        "first": F.max("version").over(landing),
        "stored": F.max("version").over(Window.partitionBy(*day)),
    }).where(F.col("stored").isNull() | F.col("first").isNotNull())
    changed = F.lag("ingest_seq").over(landing).isNull()
    for measure in MEASURES:
        changed = changed | (F.col(measure) != F.lag(measure).over(landing))
    starts = rows.withColumn("changed", changed).where("changed or version is not null")
    return starts.select(
        *day, (F.coalesce("first", F.lit(1)) + F.row_number().over(landing) - 1).cast("int").alias("version"),
        *MEASURES, "ingest_seq", "valid_from", F.lead("valid_from").over(landing).alias("valid_to"))


def load_versions(spark: SparkSession, raw: DataFrame, table_path: str) -> None:
    """Adds landed rows, which landed after those of earlier loads, to the history stored at ``table_path``.

    A load appends the versions that it closes or opens, and the versions still open; files of earlier loads stay as
    they are. If a load fails nothing of it is visible, and it can be run again.
    """
    spark.createDataFrame([], _STORED).write.mode("append").parquet(table_path)
    stored = spark.read.schema(_STORED).parquet(table_path)
    last = stored.agg(F.max("load")).first()[0]
    open_versions = None if last is None else stored.where((F.col("load") == last) & F.col("valid_to").isNull())
    versions = value_versions(usable_rows(raw), open_versions)
    versions.withColumn("load", F.lit(0 if last is None else last + 1)).write.mode("append").parquet(table_path)


def read_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored history: closed versions of all loads and the open ones of the last."""
    stored = spark.read.schema(_STORED).parquet(table_path)
    last = stored.agg(F.max("load")).first()[0]
    return stored.where(F.col("valid_to").isNotNull() | (F.col("load") == F.lit(last))).select(*VERSION_COLUMNS)
