"""Result SQL (DuckDB dialect) of what the response stream holds once every response is read."""

from almanac.plans.etl_sql import FLATTEN_DAILY_SQL

STREAM_FLATTEN_PAYLOADS_SQL = FLATTEN_DAILY_SQL
