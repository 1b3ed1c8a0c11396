"""Archive, place-search and overlay jobs against their result SQL on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from almanac.plans import etl, etl_sql
from tests.helpers import assert_same_rows, duck

CASES = [
    ("flatten_daily", etl_sql.FLATTEN_DAILY_SQL),
    ("payload_shape_errors", etl_sql.PAYLOAD_SHAPE_ERRORS_SQL),
    ("latest_payload_per_location", etl_sql.LATEST_PAYLOAD_PER_LOCATION_SQL),
    ("fetch_failures", etl_sql.FETCH_FAILURES_SQL),
    ("refetch_value_changes", etl_sql.REFETCH_VALUE_CHANGES_SQL),
    ("valid_search_terms", etl_sql.VALID_SEARCH_TERMS_SQL),
    ("geocode_candidates", etl_sql.GEOCODE_CANDIDATES_SQL),
    ("resolve_locations", etl_sql.RESOLVE_LOCATIONS_SQL),
    ("city_name_collisions", etl_sql.CITY_NAME_COLLISIONS_SQL),
    ("merge_added_cities", etl_sql.MERGE_ADDED_CITIES_SQL),
    ("readded_base_cities", etl_sql.READDED_BASE_CITIES_SQL),
    ("plan_missing_fetches", etl_sql.PLAN_MISSING_FETCHES_SQL),
    ("build_place_daily", etl_sql.BUILD_PLACE_DAILY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf001, name, sql):
    actual = getattr(etl, name)(spark, sf001).collect()
    assert_same_rows(actual, duck(sf001, sql))


def test_land_raw_payloads_writes_one_document_per_slug_and_reruns_in_place(spark, sf001, scratch_dir):
    landing = f"{scratch_dir}/landing"
    first = etl.land_raw_payloads(spark, sf001, landing).collect()
    assert_same_rows(first, duck(sf001, etl_sql.LAND_RAW_PAYLOADS_SQL))
    again = etl.land_raw_payloads(spark, sf001, landing).collect()
    assert_same_rows(again, first)
    slugs = [d for d in os.listdir(f"{landing}/documents") if d.startswith("city_slug=")]
    assert len(slugs) == len(first)


def test_export_daily_csv_round_trips(spark, sf001, scratch_dir):
    back = etl.export_daily_csv(spark, sf001, f"{scratch_dir}/csv")
    assert_same_rows(back.collect(), duck(sf001, etl_sql.EXPORT_DAILY_CSV_SQL), ordered=False)
    keys = [(r.city, r.date) for r in back.select("city", "date").collect()]
    assert keys == sorted(keys)


def test_reading_a_missing_csv_path_fails(spark, scratch_dir):
    from almanac.sources.interchange import read_daily_csv

    with pytest.raises(AnalysisException):
        read_daily_csv(spark, f"{scratch_dir}/absent").count()


def test_build_daily_matches_result_sql(spark, sf001, scratch_dir):
    built = etl.build_daily(spark, sf001, scratch_dir)
    assert_same_rows(built.collect(), duck(sf001, etl_sql.BUILD_DAILY_SQL))
    assert os.path.isdir(f"{scratch_dir}/landing/documents")
    for report in ("stage_counts", "final_audit", "unusable_bodies"):
        assert os.path.isdir(f"{scratch_dir}/report/{report}")
