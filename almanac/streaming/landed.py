"""Continuous cleaning of landed daily rows, with running quality counts, a monthly summary, a side
table of late rows, and an insert-if-absent merge into the stored processed table.

Two streaming queries read the landed files:

* A stateful one reads each row's day and measures once and keeps, per exact (city, time), those of the
  first delivery (the smallest ``ingest_seq``), the running number of deliveries, and the first and last
  micro-batch that touched the key, in Spark's state store inside its checkpoint. The store is backed by
  RocksDB, since the keys ever seen outgrow the memory of the executors. In update mode
  each micro-batch hands the keys it touched to one ``foreachBatch`` function; a key is new exactly
  when its first and last batch are this one, so deciding costs work in proportion to the batch,
  not to everything seen before. Every output of batch N goes to the ``batch_id=N`` partition of
  its table, overwritten: when a batch is replayed after a failure, Spark restores the state as it
  was before the batch and the function replaces exactly its own output.
* A stateless one routes rows that arrived more than ``lateness_days`` after the end of their day
  to a side table through Spark's exactly-once file sink.

Tables under ``state_dir``: ``touched`` (the keys each batch touched, with running counts), ``clean``
(kept rows), ``quality`` (per-batch counts), ``monthly`` (per-batch partial aggregates per
(city, year, month)) and ``late`` (the side table).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from almanac.config import DEFAULT_THRESHOLDS, ComfortThresholds
from almanac.functions import count_true
from almanac.operators import climate, cleaning, overlay, quality
from almanac.schemas import CLEAN_DAILY, DAILY, DAILY_COLUMNS, RAW_DAILY, with_batch_id

QUALITY_COLUMNS = (
    "new_keys", "missing_date", "missing_max", "missing_min", "missing_precipitation",
    "missing_wind", "min_above_max", "negative_precipitation", "negative_wind", "kept_rows",
)

TOUCHED = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("time", T.StringType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("first_seen", T.TimestampType()), T.StructField("last_seen", T.TimestampType()),
    T.StructField("ingest_seq", T.LongType()), T.StructField("date", T.DateType()),
    *[T.StructField(m, T.DoubleType()) for m in cleaning.MEASURES],
])

# How a new checkpoint keeps its keys: on disk, with one memory limit for all stores of an executor. Each batch stores
# the files it added, so a restarted stream copies files instead of putting every earlier change in again.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}


def _write_partition(frame: DataFrame, path: str, batch_id: int) -> None:
    (frame.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Creates an empty state table if none exists yet (appending nothing leaves one unchanged)."""
    spark.createDataFrame([], with_batch_id(schema)).write.mode("append").partitionBy("batch_id").parquet(path)


def _before(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows of a table written by batches before ``batch_id``."""
    return spark.read.schema(with_batch_id(schema)).parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")


def _of_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows a batch wrote to a table (none when its partition is empty)."""
    return spark.read.schema(with_batch_id(schema)).parquet(path).where(F.col("batch_id") == batch_id).drop("batch_id")


def _all(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(with_batch_id(schema)).parquet(path).drop("batch_id")


def _state_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Schemas of the tables the stream fills, derived from the operators that fill them."""
    kept = spark.createDataFrame([], CLEAN_DAILY)
    return {
        "touched": TOUCHED,
        "clean": CLEAN_DAILY,
        "quality": T.StructType([T.StructField(c, T.LongType()) for c in QUALITY_COLUMNS]),
        "monthly": climate.city_month_partials(overlay.flag_days(kept)).schema,
    }


def landed_rows_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landed Parquet files arriving in ``source_dir``, as a stream in file order."""
    return (spark.readStream.schema(RAW_DAILY).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def first_deliveries_stream(rows: DataFrame) -> DataFrame:
    """Stateful per exact (city, time): first delivery, typed, running deliveries, first and last batch.

    Every kept value has a fixed width, so Spark aggregates by hashing instead of sorting the rows.

    ``current_timestamp()`` is the micro-batch's own timestamp, recorded in the checkpoint, so a
    replayed batch sees the same value.
    """
    typed = cleaning.coerce_types(rows).withColumn("_batch_at", F.current_timestamp())
    return typed.groupBy("city", "time").agg(
        F.count("*").alias("deliveries"),
        F.min("_batch_at").alias("first_seen"),
        F.max("_batch_at").alias("last_seen"),
        F.min("ingest_seq").alias("ingest_seq"),
        *[F.min_by(c, "ingest_seq").alias(c) for c in ("date", *cleaning.MEASURES)],
    )


@dataclass(frozen=True)
class LandedBatchHandler:
    """The ``foreachBatch`` function: takes the keys a micro-batch touched and extends the tables."""

    state_dir: str
    processed_table: str | None = None
    thresholds: ComfortThresholds = DEFAULT_THRESHOLDS

    def __call__(self, touched: DataFrame, batch_id: int) -> None:
        spark = touched.sparkSession
        state = self.state_dir
        _write_partition(touched.select(*TOUCHED.fieldNames()), f"{state}/touched", batch_id)
        keys = _of_batch(spark, f"{state}/touched", TOUCHED, batch_id)

        typed = keys.where(F.col("first_seen") == F.col("last_seen"))
        complete = cleaning.is_complete()
        kept = cleaning.enrich(typed.where(complete & cleaning.is_plausible())).select(*CLEAN_DAILY.fieldNames())
        _write_partition(kept, f"{state}/clean", batch_id)
        kept = _of_batch(spark, f"{state}/clean", CLEAN_DAILY, batch_id)

        counts = typed.agg(
            F.count("*").alias("new_keys"),
            count_true(F.col("date").isNull()).alias("missing_date"),
            count_true(F.col("max_temperature_c").isNull()).alias("missing_max"),
            count_true(F.col("min_temperature_c").isNull()).alias("missing_min"),
            count_true(F.col("precipitation_mm").isNull()).alias("missing_precipitation"),
            count_true(F.col("max_wind_speed_kmh").isNull()).alias("missing_wind"),
            count_true(complete & (F.col("min_temperature_c") > F.col("max_temperature_c"))).alias("min_above_max"),
            count_true(complete & (F.col("precipitation_mm") < 0)).alias("negative_precipitation"),
            count_true(complete & (F.col("max_wind_speed_kmh") < 0)).alias("negative_wind"),
            count_true(complete & cleaning.is_plausible()).alias("kept_rows"),
        )
        _write_partition(counts, f"{state}/quality", batch_id)

        partials = climate.city_month_partials(overlay.flag_days(kept, self.thresholds))
        _write_partition(partials, f"{state}/monthly", batch_id)

        if self.processed_table:
            # Only the table rows sharing a (city, date) with this batch matter. The batch's keys are
            # the small side of a semi-join (broadcast when within the size threshold), so the table
            # is probed where it lies instead of being shuffled for every batch.
            table = _before(spark, self.processed_table, DAILY, batch_id)
            relevant = table.join(kept.select("city", "date"), ["city", "date"], "left_semi")
            _write_partition(overlay.insert_absent_days(relevant, kept), self.processed_table, batch_id)


def init_processed_table(daily: DataFrame, table_path: str) -> None:
    """Stores a processed table in the layout the stream merges into (its rows as batch -1)."""
    _write_partition(daily.select(*DAILY_COLUMNS), table_path, -1)


def prepare_state(spark: SparkSession, state_dir: str) -> None:
    """Creates the stream's tables if they do not exist yet."""
    for name, schema in _state_schemas(spark).items():
        _ensure_table(spark, f"{state_dir}/{name}", schema)


def _start_stateful(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Starts a query with :data:`STATE_STORE`; it keeps these settings, the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_landed_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    processed_table: str | None = None,
    lateness_days: int = 7,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Starts both streaming queries over Parquet files of landed rows arriving in ``source_dir``.

    With ``available_now`` they process what is there, in batches of ``max_files_per_trigger`` files,
    and stop; started again with the same ``checkpoint_dir`` they carry on with new files only.
    ``processed_table``, when given, must have been stored with :func:`init_processed_table`.
    """
    prepare_state(spark, state_dir)

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")

    keys = first_deliveries_stream(landed_rows_stream(spark, source_dir, max_files_per_trigger))
    cleaning_query = _start_stateful(spark, trigger(
        keys.writeStream.outputMode("update")
        .foreachBatch(LandedBatchHandler(state_dir, processed_table))
        .option("checkpointLocation", f"{checkpoint_dir}/cleaning")
    ))
    late = quality.late_rows(landed_rows_stream(spark, source_dir, max_files_per_trigger), lateness_days)
    late_query = trigger(
        late.writeStream.format("parquet").option("path", f"{state_dir}/late")
        .option("checkpointLocation", f"{checkpoint_dir}/late")
    ).start()
    return [cleaning_query, late_query]


def clean_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """All rows the stream has kept so far (the cleaned daily table with ``ingest_seq``)."""
    return _all(spark, f"{state_dir}/clean", CLEAN_DAILY)


def quality_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Running quality counts over everything the stream has read.

    Raw rows are the latest running delivery count of each key (counts only grow), added up.
    """
    per_key = _all(spark, f"{state_dir}/touched", TOUCHED).groupBy("city", "time").agg(
        F.max("deliveries").alias("raw_rows"))
    q = _all(spark, f"{state_dir}/quality", _state_schemas(spark)["quality"])
    both = per_key.select("raw_rows").unionByName(q, allowMissingColumns=True)
    totals = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("raw_rows", *QUALITY_COLUMNS)])
    return totals.select(
        "raw_rows", (F.col("raw_rows") - F.col("new_keys")).alias("duplicate_rows"),
        "missing_date", "missing_max", "missing_min", "missing_precipitation", "missing_wind",
        "min_above_max", "negative_precipitation", "negative_wind", "kept_rows")


def monthly_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The per city and calendar month summary of every day the stream has kept, late days included."""
    parts = _all(spark, f"{state_dir}/monthly", _state_schemas(spark)["monthly"])
    per_month = climate.combine_partials(parts, ("city", "year", "month"))
    return climate.monthly_summary(per_month)


def late_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The side table of rows that arrived too late for a time-bounded job, one row per delivery."""
    return spark.read.parquet(f"{state_dir}/late").dropDuplicates(["ingest_seq"])


def processed_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored processed table the stream merges into, as it stands."""
    return _all(spark, table_path, DAILY).select(*DAILY_COLUMNS)
