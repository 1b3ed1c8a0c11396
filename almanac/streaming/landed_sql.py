"""Result SQL (DuckDB dialect) of what the landed-rows stream holds once the whole feed is read."""

from almanac.plans.landed_sql import CLEAN_DAILY_SQL, TYPED_CANDIDATES_CTE, UPSERT_DAILY_SQL

STREAM_CLEAN_DAILY_SQL = CLEAN_DAILY_SQL

STREAM_UPSERT_DAILY_SQL = UPSERT_DAILY_SQL

STREAM_QUALITY_COUNTS_SQL = f"""WITH {TYPED_CANDIDATES_CTE}
SELECT CAST((SELECT count(*) FROM raw_daily) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM raw_daily) - (SELECT count(*) FROM typed) AS BIGINT) AS duplicate_rows,
       CAST((SELECT count_if(date IS NULL) FROM typed) AS BIGINT) AS missing_date,
       CAST((SELECT count_if(max_temperature_c IS NULL) FROM typed) AS BIGINT) AS missing_max,
       CAST((SELECT count_if(min_temperature_c IS NULL) FROM typed) AS BIGINT) AS missing_min,
       CAST((SELECT count_if(precipitation_mm IS NULL) FROM typed) AS BIGINT) AS missing_precipitation,
       CAST((SELECT count_if(max_wind_speed_kmh IS NULL) FROM typed) AS BIGINT) AS missing_wind,
       CAST((SELECT count_if(min_temperature_c > max_temperature_c) FROM complete) AS BIGINT) AS min_above_max,
       CAST((SELECT count_if(precipitation_mm < 0) FROM complete) AS BIGINT) AS negative_precipitation,
       CAST((SELECT count_if(max_wind_speed_kmh < 0) FROM complete) AS BIGINT) AS negative_wind,
       CAST((SELECT count(*) FROM clean) AS BIGINT) AS kept_rows"""

STREAM_MONTHLY_SUMMARY_SQL = f"""WITH {TYPED_CANDIDATES_CTE},
flagged AS (
  SELECT *, (average_temperature_c BETWEEN 18 AND 28 AND precipitation_mm < 1 AND max_wind_speed_kmh < 25) AS friendly
  FROM clean
)
SELECT city, CAST(month AS INTEGER) AS month,
       CAST(count_if(is_rainy_day) AS BIGINT) AS rainy_days,
       CAST(count_if(friendly) AS BIGINT) AS travel_friendly_days,
       CAST(count(*) AS BIGINT) AS total_days,
       avg(average_temperature_c) AS average_temperature_c,
       sum(precipitation_mm) AS total_precipitation_mm,
       max(max_wind_speed_kmh) AS strongest_wind_kmh,
       ['ינואר', 'פברואר', 'מרץ', 'אפריל', 'מאי', 'יוני', 'יולי', 'אוגוסט', 'ספטמבר', 'אוקטובר', 'נובמבר', 'דצמבר'][month]
         AS month_name,
       round_even(CAST(count_if(friendly) AS DOUBLE) / count(*) * 100 * 10, 0) / 10 + 0.0 AS travel_friendly_percent,
       round_even(CAST(count_if(is_rainy_day) AS DOUBLE) / count(*) * 100 * 10, 0) / 10 + 0.0 AS rainy_day_percent
FROM flagged GROUP BY city, month"""
