"""Sources and merges on small made-up inputs: round trips, failures and odd shapes."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from almanac.operators import cleaning, climate, overlay, quality
from almanac.plans import etl
from almanac.schemas import ADDED_DAILY, DAILY, RAW_DAILY
from almanac.sources import interchange


def _raw(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], RAW_DAILY)


def test_csv_with_byte_order_mark_and_capitalised_booleans_reads_back(spark, scratch_dir):
    path = os.path.join(scratch_dir, "daily.csv")
    header = ",".join(f.name for f in DAILY.fields)
    with open(path, "w", encoding="utf-8-sig") as out:  # made-up rows, written the way a pandas export is
        out.write(header + "\n")
        out.write("2021-01-05,10.0,2.0,0.0,5.5,Tel Aviv,6.0,8.0,2021,1,January,False\n")
        out.write("2021-01-06,11.0,3.0,1.2,6.5,Tel Aviv,7.0,8.0,2021,1,January,True\n")
    rows = interchange.read_daily_csv(spark, scratch_dir).orderBy("date").collect()
    assert [(r.date, r.city, r.is_rainy_day) for r in rows] == [
        (dt.date(2021, 1, 5), "Tel Aviv", False), (dt.date(2021, 1, 6), "Tel Aviv", True)]


def test_csv_round_trip_keeps_odd_city_names(spark, scratch_dir):
    # Made-up rows with a comma, a quote and a line break inside city names.
    rows = [(dt.date(2021, 1, 1), 1.0, 0.0, 0.0, 1.0, name, 0.5, 1.0, 2021, 1, "January", False)
            for name in ('Port "A", Sud', "San\nTomé", "Ülm")]
    df = spark.createDataFrame(rows, DAILY)
    interchange.write_daily_csv(df, f"{scratch_dir}/out")
    back = interchange.read_daily_csv(spark, f"{scratch_dir}/out").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


class _FailingForOne:
    """Made-up transport: every request succeeds except the one for latitude 13."""

    def __call__(self, params):
        if float(params["latitude"]) == 13.0:
            return 500, '{"error": true, "reason": "made up"}'
        body = {"daily": {"time": ["2021-01-01"], "temperature_2m_max": [5.0], "temperature_2m_min": [1.0],
                          "precipitation_sum": [0.0], "wind_speed_10m_max": [3.0]}}
        return 200, json.dumps(body)


def test_two_spellings_of_one_day_both_survive_and_the_audit_sees_them(spark):
    raw = _raw(spark, [(1, "A", "2021-01-05", "10", "5", "0", "3"), (2, "A", "2021-1-5", "11", "6", "0", "3")])
    clean = cleaning.clean_daily(raw)
    assert clean.count() == 2
    audit = {r.check: r.value for r in quality.final_audit(cleaning.processed_columns(clean)).collect()}
    assert audit == {"rows": 2, "columns": 12, "missing_values": 0, "duplicate_keys": 1}


def _added(spark, rows):
    full = [(seq, dt.datetime(2026, 1, seq), d, mx, 0.0, 0.0, 1.0, city, mx / 2, mx, d.year, d.month, "January", False)
            for seq, city, d, mx in rows]
    return spark.createDataFrame(full, ADDED_DAILY)


def test_an_earlier_addition_keeps_its_days(spark):
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    added = _added(spark, [(1, "Nova", d1, 10.0), (2, "Nova", d1, 20.0), (2, "Nova", d2, 30.0)])
    got = sorted((r.add_seq, r.date, r.max_temperature_c) for r in overlay.merge_added_cities(added).collect())
    assert got == [(1, d1, 10.0), (2, d2, 30.0)]
    again = sorted((r.add_seq, r.date, r.max_temperature_c) for r in overlay.merge_added_cities(added).collect())
    assert again == got
    appended = etl.append_additions(overlay.merge_added_cities(added.where("add_seq = 1")),
                                    overlay.merge_added_cities(added.where("add_seq = 2")))
    assert sorted((r.add_seq, r.date) for r in appended.collect()) == [(1, d1), (2, d2)]


def test_a_base_city_added_again_counts_twice(spark):
    d1 = dt.date(2021, 1, 1)
    base = spark.createDataFrame([(d1, 20.0, 10.0, 2.0, 5.0, "Rome", 15.0, 10.0, 2021, 1, "January", True)], DAILY)
    added = _added(spark, [(1, "Rome", d1, 20.0)])
    stats = {r.city: r for r in climate.city_comparison(
        climate.city_month_partials(overlay.combined_days(base, added))).collect()}
    assert stats["Rome"].total_days == 2
    flagged = {r.add_seq: (r.base_days, r.added_days) for r in overlay.readded_base_cities(base, added).collect()}
    assert flagged == {1: (1, 1)}
