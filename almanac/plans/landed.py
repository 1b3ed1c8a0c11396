"""Jobs over the landed daily rows: cleaning with its quality report, checks, and merges.

The cleaning job takes the first delivery of each exact (city, day text) with one aggregate that also
counts the deliveries per key, so the duplicate count comes from the same shuffle. The typed
candidates are stored once in the shared folder: the quality counts and the kept rows read only the
columns they need, and a lost executor reads them again rather than the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import cleaning, overlay, quality, versions
from almanac.operators.cleaning import MEASURES
from almanac.schemas import DAILY, DAILY_COLUMNS
from almanac.sources.tables import read_table, run_dir


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_daily")


def clean_with_report(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Cleans landed rows; writes the processed table (sorted by city, then date) and the report.

    Every stage count comes from one aggregate per city over the stored candidates, written
    once to ``out_dir/report/stage_counts``; the report tables returned are read from it. The final
    audit reads the processed table as written (``out_dir/daily``, overwritten) and is stored in
    ``out_dir/report/final_audit``. Returns the kept rows (with ``ingest_seq``) and the report.
    """
    candidates = quality.candidates_with_deliveries(raw)
    stored = f"{run_dir(spark, 'clean_daily')}/candidates"
    candidates.write.parquet(stored)
    typed = spark.read.schema(candidates.schema).parquet(stored)
    kept = cleaning.enrich(typed.where(cleaning.is_complete() & cleaning.is_plausible())).select(
        "ingest_seq", *DAILY_COLUMNS)
    stage_counts = quality.stage_counts_by_city(typed)
    stage_counts.write.mode("overwrite").parquet(f"{out_dir}/report/stage_counts")
    cleaning.sort_daily(kept.select(*DAILY_COLUMNS)).write.mode("overwrite").parquet(f"{out_dir}/daily")
    audit = quality.final_audit(spark.read.schema(DAILY).parquet(f"{out_dir}/daily"))
    audit.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/report/final_audit")
    return kept, _report(spark, out_dir)


def _report(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    counts = spark.read.parquet(f"{out_dir}/report/stage_counts")
    total = F.coalesce(F.sum("raw_rows"), F.lit(0))
    missing = ("city", "date", *MEASURES)
    per_city = counts.where(F.col("kept_rows") > 0).select("city", F.col("kept_rows").alias("row_count"))
    return {
        "duplicate_count": counts.agg(total.cast("long").alias("raw_rows"),
                                      (total - F.coalesce(F.sum("candidates"), F.lit(0))).cast("long").alias("duplicate_rows")),
        "missing_value_profile": counts.agg(
            *[F.coalesce(F.sum(f"missing_{c}"), F.lit(0)).cast("long").alias(c) for c in missing]
        ).unpivot([], list(missing), "column_name", "missing_rows"),
        "rule_violation_counts": counts.agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
              for c in ("min_above_max", "negative_precipitation", "negative_wind")]),
        "rows_per_city": per_city.unionByName(counts.agg(
            F.lit(None).cast("string").alias("city"),
            F.coalesce(F.sum("kept_rows"), F.lit(0)).cast("long").alias("row_count"))),
        "final_audit": spark.read.parquet(f"{out_dir}/report/final_audit"),
    }


def clean_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed text rows to the validated, typed and enriched daily table, with its quality report."""
    kept, _ = clean_with_report(spark, _raw(spark, tables_dir), out_dir or run_dir(spark, "clean_daily"))
    return kept


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows and rows beyond the first of each exact city and day text."""
    return quality.duplicate_count(_raw(spark, tables_dir))


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column after deduplication and type coercion."""
    return quality.missing_value_profile(_raw(spark, tables_dir))


def rule_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impossible measurements among complete deduplicated rows."""
    return quality.rule_violation_counts(_raw(spark, tables_dir))


def quality_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaning stage count per city of the landed feed."""
    return quality.quality_by_city(_raw(spark, tables_dir))


def rows_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving cleaning per city, plus the total."""
    return quality.rows_per_city(cleaning.clean_daily(_raw(spark, tables_dir)))


def final_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, missing values and duplicate city-date keys of the cleaned table."""
    return quality.final_audit(cleaning.processed_columns(cleaning.clean_daily(_raw(spark, tables_dir))))


def quarantine_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every landed row cleaning did not keep, with the reason; written to its own table."""
    path = out_dir or f"{run_dir(spark, 'quarantine_rows')}/quarantine"
    quality_rows = cleaning.quarantine_rows(_raw(spark, tables_dir))
    quality_rows.write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.schema(quality_rows.schema).parquet(path).select("ingest_seq", "city", "time", "reason")


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-day keys delivered more than once with differing measure values."""
    return quality.conflicting_duplicates(_raw(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, lateness_days: int = 7) -> DataFrame:
    """Landed rows that arrived more than ``lateness_days`` after the end of their day."""
    return quality.late_arrivals(_raw(spark, tables_dir), lateness_days)


def approx_distinct_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct day texts and exact rows per city of the landed feed."""
    return quality.approx_distinct_city_days(_raw(spark, tables_dir))


def date_spelling_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-date pairs stored more than once in the processed table."""
    return quality.date_spelling_collisions(read_table(spark, tables_dir, "daily_weather"))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing days inside each city's history in the processed table."""
    return quality.coverage_gaps(read_table(spark, tables_dir, "daily_weather"))


def merge_into_table(spark: SparkSession, table_path: str, new_rows: DataFrame) -> DataFrame:
    """Insert-if-absent merge of cleaned rows into the stored processed table at ``table_path``.

    Only (city, date) pairs the table lacks are appended, in place; existing rows never change, and
    a rerun with the same input appends nothing. Returns the whole table after the merge.
    """
    table = spark.read.schema(DAILY).parquet(table_path)
    inserts = overlay.insert_absent_days(table, new_rows)
    inserts.write.mode("append").parquet(table_path)
    return spark.read.schema(DAILY).parquet(table_path).select(*DAILY_COLUMNS)


def upsert_daily(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Cleans the landed rows and merges them into the stored processed table at ``table_path``."""
    return merge_into_table(spark, table_path, cleaning.clean_daily(_raw(spark, tables_dir)))


def daily_value_versions(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Every version of each landed day with the time it was current; adds the landed rows to the history at
    ``table_path`` and returns it."""
    path = table_path or f"{run_dir(spark, 'daily_value_versions')}/versions"
    versions.load_versions(spark, _raw(spark, tables_dir), path)
    return versions.read_versions(spark, path)
