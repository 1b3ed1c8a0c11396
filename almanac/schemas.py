"""Declared schemas of every table the jobs read or write. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _I, _B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LOCATIONS = _struct(
    ("location_id", _L), ("city", _S), ("admin1", _S), ("country", _S),
    ("latitude", _D), ("longitude", _D), ("elevation", _D), ("timezone", _S),
    ("registered_at", T.TimestampType()),
)

ARCHIVE_PAYLOADS = _struct(
    ("fetch_id", _L), ("location_id", _L), ("city", _S), ("fetched_at", T.TimestampType()),
    ("http_status", _I), ("payload", _S),
)

RAW_DAILY = _struct(
    ("ingest_seq", _L), ("city", _S), ("time", _S),
    ("temperature_2m_max", _S), ("temperature_2m_min", _S),
    ("precipitation_sum", _S), ("wind_speed_10m_max", _S),
    ("landed_at", T.TimestampType()),
)

# The processed daily table, in stored column order.
DAILY_FIELDS = (
    ("date", T.DateType()),
    ("max_temperature_c", _D), ("min_temperature_c", _D),
    ("precipitation_mm", _D), ("max_wind_speed_kmh", _D),
    ("city", _S),
    ("average_temperature_c", _D), ("temperature_range_c", _D),
    ("year", _I), ("month", _I), ("month_name", _S),
    ("is_rainy_day", _B),
)
DAILY = _struct(*DAILY_FIELDS)
DAILY_COLUMNS = tuple(name for name, _ in DAILY_FIELDS)

ADDED_DAILY = _struct(("add_seq", _L), ("added_at", T.TimestampType()), *DAILY_FIELDS)

PLACE_SEARCHES = _struct(
    ("search_id", _L), ("term", _S), ("searched_at", T.TimestampType()),
    ("response", _S), ("chosen_label", _S),
)

SELECTIONS = _struct(
    ("selection_id", _L), ("created_at", T.TimestampType()),
    ("cities", T.ArrayType(_S)), ("months", T.ArrayType(_I)),
)

PLACE_HISTORIES = _struct(
    ("history_id", _L), ("search_id", _L), ("fetched_at", T.TimestampType()), ("http_status", _I), ("payload", _S),
)

IMPORTED_SELECTIONS = _struct(
    ("import_id", _L), ("imported_at", T.TimestampType()),
    ("cities", T.ArrayType(_S)), ("months", T.ArrayType(_I)),
)

# Body of an archive response as the jobs read it. Measures stay text so that one odd
# element spoils only its own day, not the whole array.
ARCHIVE_BODY = _struct(
    ("daily", _struct(
        ("time", T.ArrayType(_S)),
        ("temperature_2m_max", T.ArrayType(_S)),
        ("temperature_2m_min", T.ArrayType(_S)),
        ("precipitation_sum", T.ArrayType(_S)),
        ("wind_speed_10m_max", T.ArrayType(_S)),
    )),
)

# A place-search response: each candidate is kept as its JSON text, so that an absent
# key and a JSON null can still be told apart.
PLACE_RESPONSE = _struct(("results", T.ArrayType(_S)))

PLACE_CANDIDATE = _struct(
    ("name", _S), ("admin1", _S), ("country", _S), ("latitude", _D), ("longitude", _D),
)

TABLES = {
    "locations": LOCATIONS,
    "archive_payloads": ARCHIVE_PAYLOADS,
    "raw_daily": RAW_DAILY,
    "daily_weather": DAILY,
    "added_daily": ADDED_DAILY,
    "place_searches": PLACE_SEARCHES,
    "place_histories": PLACE_HISTORIES,
    "selections": SELECTIONS,
    "imported_selections": IMPORTED_SELECTIONS,
}

# Cleaned rows with their arrival order, as the cleaning job and the stream keep them.
CLEAN_DAILY = T.StructType([T.StructField("ingest_seq", _L, True), *DAILY.fields])


def with_batch_id(schema: T.StructType) -> T.StructType:
    """The schema of a state table partitioned by micro-batch."""
    return T.StructType([*schema.fields, T.StructField("batch_id", _L, True)])
