"""Batch ETL: from archive responses to the processed daily table, and the jobs around it.

``build_daily`` is the base job. It keeps the latest good response of each city, lands it as a JSON
document under the city's slug, reads the landed documents back, splits them into daily rows (array
position standing for arrival order) and cleans those exactly as landed rows are cleaned, writing
the processed table, the quality report and the final audit. Landing first means a recomputed task
reads the landed copy and never repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.config import ARCHIVE_END_DATE, ARCHIVE_START_DATE
from almanac.operators import cleaning, overlay, quality
from almanac.plans.landed import clean_with_report
from almanac.schemas import DAILY, DAILY_COLUMNS
from almanac.sources import archive, interchange, places
from almanac.sources.tables import read_table, run_dir


def build_daily_from(spark: SparkSession, payloads: DataFrame, out_dir: str) -> DataFrame:
    """Runs the base job on stored responses; everything it writes goes under ``out_dir``."""
    chosen = archive.choose_landed_payloads(payloads)
    archive.land_payloads(chosen, f"{out_dir}/landing")
    landed = archive.read_landed_payloads(spark, f"{out_dir}/landing").select(
        "fetch_id", F.lit(None).cast("long").alias("location_id"), "city",
        F.lit(200).alias("http_status"), "payload")

    shaped = archive.with_shape(landed).drop("payload")
    parsed = f"{run_dir(spark, 'build_daily')}/parsed"
    shaped.write.parquet(parsed)  # the documents are opened and parsed once, for the report and for the days
    shaped = spark.read.schema(shaped.schema).parquet(parsed)
    unusable = archive.errors_of(shaped).select("fetch_id", "city", "reason")
    unusable.write.mode("overwrite").parquet(f"{out_dir}/report/unusable_bodies")

    rows = archive.days_of(shaped, measures_as_text=True).select(
        F.col("position").cast("long").alias("ingest_seq"), "city", "time",
        "temperature_2m_max", "temperature_2m_min", "precipitation_sum", "wind_speed_10m_max")
    clean_with_report(spark, rows, out_dir)
    return spark.read.schema(DAILY).parquet(f"{out_dir}/daily")


def build_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Base batch job over the stored archive responses; returns the processed table as written."""
    return build_daily_from(spark, read_table(spark, tables_dir, "archive_payloads"),
                            out_dir or run_dir(spark, "build_daily"))


def build_place_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job from archive responses to a processed daily table per place.

    Places that share a short name stay apart, and a later fetch corrects or extends earlier ones: for each place and
    date the usable row of the latest fetch wins (then of the larger ``fetch_id``, then the first position), so a bad or
    lacking day never removes a good one. Writes the table, and reports of unusable responses, fetches of unknown
    places, missing values and rule violations, and an audit of the table as written, to the new folder ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "build_place_daily")
    payloads, known = read_table(spark, tables_dir, "archive_payloads"), read_table(spark, tables_dir, "locations")
    shaped = archive.with_shape(payloads).drop("payload")
    shaped.write.parquet(f"{out_dir}/responses")  # parsed once, for the report and for the days
    shaped = spark.read.schema(shaped.schema).parquet(f"{out_dir}/responses")
    archive.errors_of(shaped).write.parquet(f"{out_dir}/report/unusable_bodies")
    fetches = shaped.select("fetch_id", "location_id", "fetched_at")
    fetches.join(known, "location_id", "left_anti").write.parquet(f"{out_dir}/report/unknown_places")

    rows = archive.days_of(shaped, measures_as_text=True).withColumnRenamed("position", "ingest_seq")
    typed = cleaning.coerce_types_keeping(rows, ("fetch_id",))
    quality.stage_counts_by_city(typed.withColumn("deliveries", F.lit(1))).write.parquet(f"{out_dir}/report/problems")
    usable = typed.where(cleaning.is_complete() & cleaning.is_plausible()).join(fetches, "fetch_id")
    latest = usable.groupBy("location_id", "date").agg(F.max(F.struct(
        "fetched_at", "fetch_id", -F.col("ingest_seq"), *cleaning.MEASURES)).alias("d"))
    label = F.concat_ws(", ", *[F.coalesce(c, F.lit("")) for c in ("city", "admin1", "country")])
    days = latest.select("location_id", "date", "d.fetch_id", *[f"d.{m}" for m in cleaning.MEASURES]).join(
        known.select("location_id", "city", label.alias("label")), "location_id")
    table = cleaning.enrich(days).select("location_id", "label", "fetch_id", *DAILY_COLUMNS)
    table.write.parquet(f"{out_dir}/daily")
    written = spark.read.schema(table.schema).parquet(f"{out_dir}/daily")
    quality.final_audit(written, written.columns, ("location_id", "date")).write.parquet(f"{out_dir}/report/final_audit")
    return written


def land_raw_payloads(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Lands the latest good response of each city under its slug and returns what was landed."""
    path = landing_dir or f"{run_dir(spark, 'land_raw_payloads')}/landing"
    archive.land_payloads(archive.choose_landed_payloads(read_table(spark, tables_dir, "archive_payloads")), path)
    return archive.read_landed_payloads(spark, path)


def flatten_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day of every usable archive response."""
    return archive.flatten_daily(read_table(spark, tables_dir, "archive_payloads"))


def payload_shape_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive responses that yield no daily rows, with the reason."""
    return archive.payload_shape_errors(read_table(spark, tables_dir, "archive_payloads"))


def latest_payload_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, the latest good fetch and how many days it covers."""
    return archive.latest_payload_per_location(read_table(spark, tables_dir, "archive_payloads"),
                                               read_table(spark, tables_dir, "locations"))


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, failed fetches, the last failure status and whether any fetch succeeded."""
    return archive.fetch_failures(read_table(spark, tables_dir, "archive_payloads"))


def refetch_value_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose values changed between the two latest good fetches of a location."""
    return archive.refetch_value_changes(read_table(spark, tables_dir, "archive_payloads"))


def plan_missing_fetches(spark: SparkSession, tables_dir: str, first_day: str = ARCHIVE_START_DATE,
                         last_day: str = ARCHIVE_END_DATE) -> DataFrame:
    """The date ranges still to be requested for every location."""
    return archive.missing_ranges(read_table(spark, tables_dir, "archive_payloads"),
                                  read_table(spark, tables_dir, "locations"), first_day, last_day)


def export_daily_csv(spark: SparkSession, tables_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Writes the processed table as CSV and returns it as read back, ordered by city then date."""
    path = csv_dir or f"{run_dir(spark, 'export_daily_csv')}/daily_csv"
    interchange.write_daily_csv(read_table(spark, tables_dir, "daily_weather"), path)
    return cleaning.sort_daily(interchange.read_daily_csv(spark, path))


def preview_daily(spark: SparkSession, tables_dir: str, rows: int = 5) -> DataFrame:
    """The first rows of the processed table in its stored order (city, then date).

    A top-k: each task keeps its own first ``rows`` and only those meet, so nothing is fully sorted.
    """
    return cleaning.sort_daily(read_table(spark, tables_dir, "daily_weather")).limit(rows)


def valid_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place-name searches worth sending, with the term trimmed."""
    return places.valid_search_terms(read_table(spark, tables_dir, "place_searches"))


def geocode_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate places of every stored search response, with their labels."""
    return places.geocode_candidates(read_table(spark, tables_dir, "place_searches"))


def resolve_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short name and coordinates of the place each search settles on."""
    return places.resolve_locations(read_table(spark, tables_dir, "place_searches"))


def city_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short names shared by several locations."""
    return places.city_name_collisions(read_table(spark, tables_dir, "locations"))


def merge_added_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overlay of added cities, earlier additions winning."""
    return overlay.merge_added_cities(read_table(spark, tables_dir, "added_daily"))


def readded_base_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additions whose name is already a base city."""
    return overlay.readded_base_cities(read_table(spark, tables_dir, "daily_weather"),
                                       read_table(spark, tables_dir, "added_daily"))


def clean_fetched_history(fetched: DataFrame) -> DataFrame:
    """Cleans freshly fetched responses of added places into processed rows, each body on its own,
    array position standing for arrival order. Output: ``fetch_id`` and the 12 processed columns."""
    rows = archive.flatten_daily(fetched, measures_as_text=True).withColumn(
        "position", F.col("position").cast("long"))
    return cleaning.clean_daily(rows, order_col="position", group=("fetch_id",)).drop("position")


def append_additions(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Adds newly fetched cities to earlier additions; on an equal (city, date) the earlier row wins.

    ``existing`` and ``new`` carry ``add_seq``, ``added_at`` and the 12 processed columns.
    """
    fresh = new.join(existing.select("city", "date"), ["city", "date"], "left_anti")
    return existing.unionByName(fresh)
