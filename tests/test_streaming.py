"""The streaming jobs, fed in several batches with a stop and restart, must end where the batch jobs do."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from almanac.operators import cleaning, overlay, quality
from almanac.plans import etl
from almanac.streaming import landed as landed_stream
from almanac.streaming import payloads as payload_stream
from tests.helpers import assert_same_rows


def _land_in_ranges(frame, order_col, folder, pieces):
    """Writes ``frame`` into ``folder`` as ``pieces`` files in ``order_col`` order, one write each,
    so the files arrive in order."""
    bounds = frame.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // pieces + 1
    writes = []
    for i in range(pieces):
        part = frame.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        writes.append(lambda part=part: part.coalesce(1).write.mode("append").parquet(folder))
    return writes


@pytest.fixture(scope="module")
def landed_run(spark, sf001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("landed-stream"))
    raw = spark.read.parquet(f"{sf001}/raw_daily.parquet")
    writes = _land_in_ranges(raw, "ingest_seq", f"{base}/source", 6)
    table = f"{base}/processed"
    landed_stream.init_processed_table(spark.read.parquet(f"{sf001}/daily_weather.parquet"), table)
    for write in writes[:3]:
        write()
    for query in landed_stream.start_landed_stream(spark, f"{base}/source", f"{base}/state", f"{base}/checkpoint",
                                                   processed_table=table, max_files_per_trigger=2):
        query.awaitTermination()
    for write in writes[3:]:
        write()
    for query in landed_stream.start_landed_stream(spark, f"{base}/source", f"{base}/state", f"{base}/checkpoint",
                                                   processed_table=table, max_files_per_trigger=1):
        query.awaitTermination()
    return raw, base, table


def test_stream_clean_daily_equals_batch_cleaning(spark, landed_run):
    raw, base, _ = landed_run
    assert_same_rows(landed_stream.clean_rows(spark, f"{base}/state").collect(),
                     cleaning.clean_daily(raw).collect())
    batches = [d for d in os.listdir(f"{base}/state/clean") if d.startswith("batch_id=")]
    assert len(batches) >= 3


def test_first_seen_keys_are_kept_on_disk_and_the_session_keeps_its_settings(spark, landed_run):
    _, base, _ = landed_run
    with open(f"{base}/checkpoint/cleaning/offsets/0", encoding="utf-8") as log:
        assert "RocksDBStateStoreProvider" in log.read()
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_a_restart_reads_stored_keys_instead_of_replaying_every_change(landed_run):
    _, base, _ = landed_run
    stored = os.listdir(f"{base}/checkpoint/cleaning/state/0/0")
    assert any(name.endswith(".zip") for name in stored)
    assert not any(name.endswith(".changelog") for name in stored)


def test_stream_quality_counts_equal_batch_counts(spark, landed_run):
    raw, base, _ = landed_run
    got = landed_stream.quality_counts(spark, f"{base}/state").first().asDict()
    dup = quality.duplicate_count(raw).first()
    missing = {r.column_name: r.missing_rows for r in quality.missing_value_profile(raw).collect()}
    viol = quality.rule_violation_counts(raw).first()
    assert got == {
        "raw_rows": dup.raw_rows, "duplicate_rows": dup.duplicate_rows,
        "missing_date": missing["date"], "missing_max": missing["max_temperature_c"],
        "missing_min": missing["min_temperature_c"], "missing_precipitation": missing["precipitation_mm"],
        "missing_wind": missing["max_wind_speed_kmh"], "min_above_max": viol.min_above_max,
        "negative_precipitation": viol.negative_precipitation, "negative_wind": viol.negative_wind,
        "kept_rows": cleaning.clean_daily(raw).count(),
    }


def test_stream_monthly_summary_equals_batch_summary(spark, landed_run):
    from almanac.operators import climate

    raw, base, _ = landed_run
    days = overlay.flag_days(cleaning.clean_daily(raw))
    expected = climate.monthly_summary(climate.city_month_partials(days))
    assert_same_rows(landed_stream.monthly_summary(spark, f"{base}/state").collect(), expected.collect())


def test_stream_upsert_equals_batch_upsert(spark, sf001, landed_run):
    raw, base, table = landed_run
    stored = spark.read.parquet(f"{sf001}/daily_weather.parquet")
    expected = overlay.upsert_daily(stored, cleaning.clean_daily(raw))
    assert_same_rows(landed_stream.processed_table(spark, table).collect(), expected.collect())


def test_two_spellings_of_a_day_in_one_batch_are_inserted_once_and_a_stored_day_stays(spark, tmp_path):
    # Days made up for the test.
    def landed(seq, day, high):
        return (seq, "Aa", day, str(high), "1.0", "0.0", "9.0", None)

    table = str(tmp_path / "table")
    stored = cleaning.clean_daily(spark.createDataFrame([landed(0, "2021-01-01", 5.5)], landed_stream.RAW_DAILY))
    landed_stream.init_processed_table(stored, table)
    rows = [landed(1, "2021-01-01", 7.5), landed(2, "2021-1-1", 8.5),
            landed(3, "2021-01-02", 9.5), landed(4, "2021-1-2", 10.5)]
    batch = landed_stream.first_deliveries_stream(spark.createDataFrame(rows, landed_stream.RAW_DAILY))
    landed_stream.prepare_state(spark, str(tmp_path / "state"))
    landed_stream.LandedBatchHandler(str(tmp_path / "state"), table)(batch, 0)
    assert landed_stream.clean_rows(spark, str(tmp_path / "state")).count() == 4
    assert sorted((str(r.date), r.max_temperature_c) for r in landed_stream.processed_table(spark, table).collect()) == [
        ("2021-01-01", 5.5), ("2021-01-02", 9.5)]


def test_late_rows_are_routed_to_the_side_table(spark, landed_run):
    raw, base, _ = landed_run
    assert_same_rows(landed_stream.late_rows(spark, f"{base}/state").collect(),
                     quality.late_arrivals(raw).collect())


class _FailsOnceAfter:
    """Runs the batch function, then fails once after batch ``fail_at`` has written its output, as if
    the driver died before the batch was committed."""

    def __init__(self, handler, fail_at):
        self.handler, self.fail_at, self.failed = handler, fail_at, False

    def __call__(self, frame, batch_id):
        self.handler(frame, batch_id)
        if batch_id == self.fail_at and not self.failed:
            self.failed = True
            raise RuntimeError("made-up failure after the batch's writes")


def test_a_batch_replayed_after_a_failure_adds_nothing_twice(spark, sf001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("replay"))
    raw = spark.read.parquet(f"{sf001}/raw_daily.parquet")
    for write in _land_in_ranges(raw, "ingest_seq", f"{base}/source", 4):
        write()
    landed_stream.prepare_state(spark, f"{base}/state")
    handler = _FailsOnceAfter(landed_stream.LandedBatchHandler(f"{base}/state"), fail_at=1)

    def run():
        keys = landed_stream.first_deliveries_stream(landed_stream.landed_rows_stream(spark, f"{base}/source", 1))
        return (keys.writeStream.outputMode("update").foreachBatch(handler)
                .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())

    with pytest.raises(Exception):
        run().awaitTermination()
    run().awaitTermination()
    assert handler.failed
    assert_same_rows(landed_stream.clean_rows(spark, f"{base}/state").collect(),
                     cleaning.clean_daily(raw).collect())
    assert landed_stream.quality_counts(spark, f"{base}/state").first().raw_rows == raw.count()


def test_stream_flatten_payloads_equals_batch_flatten(spark, sf001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("payload-stream"))
    payloads = spark.read.parquet(f"{sf001}/archive_payloads.parquet")
    writes = _land_in_ranges(payloads, "fetch_id", f"{base}/source", 4)
    for write in writes[:2]:
        write()
    payload_stream.start_payload_stream(spark, f"{base}/source", f"{base}/state", f"{base}/ck").awaitTermination()
    for write in writes[2:]:
        write()
    payload_stream.start_payload_stream(spark, f"{base}/source", f"{base}/state", f"{base}/ck").awaitTermination()
    assert_same_rows(payload_stream.flattened_rows(spark, f"{base}/state").collect(),
                     etl.flatten_daily(spark, sf001).collect())
    assert_same_rows(payload_stream.error_rows(spark, f"{base}/state").collect(),
                     etl.payload_shape_errors(spark, sf001).collect())


def test_unusable_responses_are_kept_apart_and_a_replayed_batch_replaces_them(spark, tmp_path):
    # Responses made up for the test.
    day = ('{"daily": {"time": ["2021-01-01"], "temperature_2m_max": [5.5], "temperature_2m_min": [1.0], '
           '"precipitation_sum": [0.0], "wind_speed_10m_max": [9.0]}}')
    batch = spark.createDataFrame(
        [(1, 1, "Aa", None, 200, day), (2, 2, "Bb", None, 500, "{}"), (3, 3, "Cc", None, None, None),
         (4, 4, "Dd", None, 200, "{}")], payload_stream.ARCHIVE_PAYLOADS)
    for _ in range(2):
        payload_stream.PayloadBatchHandler(str(tmp_path))(batch, 0)
    assert [(r.fetch_id, r.time, r.temperature_2m_max) for r in payload_stream.flattened_rows(
        spark, str(tmp_path)).collect()] == [(1, "2021-01-01", 5.5)]
    assert sorted((r.fetch_id, r.reason) for r in payload_stream.error_rows(spark, str(tmp_path)).collect()) == [
        (2, "http_error"), (3, "no_response"), (4, "no_daily")]
