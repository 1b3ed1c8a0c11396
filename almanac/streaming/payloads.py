"""Continuous flattening of archive responses as they are fetched.

Each micro-batch of responses is parsed once and stored as arrays, with the reason if a response is
unusable. Daily rows and errors are read from that one table, each with only the columns it needs. A
batch is written to its own ``batch_id=N`` partition, overwriting, so a batch replayed after a restart
replaces its output instead of adding to it. Earlier responses are never parsed again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from almanac.schemas import ARCHIVE_PAYLOADS, with_batch_id
from almanac.sources import archive


def _write_partition(frame: DataFrame, path: str, batch_id: int) -> None:
    (frame.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _parsed(payloads: DataFrame) -> DataFrame:
    return archive.with_shape(payloads).drop("payload")


def _schema(spark: SparkSession) -> T.StructType:
    return with_batch_id(_parsed(spark.createDataFrame([], ARCHIVE_PAYLOADS)).schema)


@dataclass(frozen=True)
class PayloadBatchHandler:
    """The ``foreachBatch`` function of the response stream."""

    state_dir: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        payloads = batch.select(*ARCHIVE_PAYLOADS.fieldNames())
        _write_partition(_parsed(payloads), f"{self.state_dir}/responses", batch_id)


def start_payload_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts flattening Parquet files of archive responses arriving in ``source_dir``."""
    (spark.createDataFrame([], _schema(spark)).write.mode("append")
     .partitionBy("batch_id").parquet(f"{state_dir}/responses"))
    stream = (spark.readStream.schema(ARCHIVE_PAYLOADS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    writer = stream.writeStream.foreachBatch(PayloadBatchHandler(state_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _responses(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(_schema(spark)).parquet(f"{state_dir}/responses")


def flattened_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Daily rows of every response the stream has read."""
    return archive.days_of(_responses(spark, state_dir))


def error_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Responses the stream could not split, with the reason."""
    return archive.errors_of(_responses(spark, state_dir))
