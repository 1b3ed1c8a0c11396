"""Result SQL (DuckDB dialect) of the jobs over landed rows, over the stored tables as named views."""

# First delivery of each exact (city, time), typed. A day must be year-month-day text naming a real
# date; a measure must read as a finite number.
TYPED_CANDIDATES_CTE = """
candidates AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city, time ORDER BY ingest_seq) AS rn FROM raw_daily
  ) WHERE rn = 1
),
casted AS (
  SELECT ingest_seq, city, time,
         CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(time, '%Y-%m-%d') AS DATE) END AS date,
         TRY_CAST(temperature_2m_max AS DOUBLE) AS mx,
         TRY_CAST(temperature_2m_min AS DOUBLE) AS mn,
         TRY_CAST(precipitation_sum AS DOUBLE) AS pr,
         TRY_CAST(wind_speed_10m_max AS DOUBLE) AS wi
  FROM candidates
),
typed AS (
  SELECT ingest_seq, city, time, date,
         CASE WHEN isfinite(mx) THEN mx END AS max_temperature_c,
         CASE WHEN isfinite(mn) THEN mn END AS min_temperature_c,
         CASE WHEN isfinite(pr) THEN pr END AS precipitation_mm,
         CASE WHEN isfinite(wi) THEN wi END AS max_wind_speed_kmh
  FROM casted
),
complete AS (
  SELECT * FROM typed
  WHERE city IS NOT NULL AND date IS NOT NULL AND max_temperature_c IS NOT NULL
    AND min_temperature_c IS NOT NULL AND precipitation_mm IS NOT NULL AND max_wind_speed_kmh IS NOT NULL
),
clean AS (
  SELECT ingest_seq, date, max_temperature_c, min_temperature_c, precipitation_mm, max_wind_speed_kmh, city,
         round_even((max_temperature_c + min_temperature_c) / 2 * 10, 0) / 10 + 0.0 AS average_temperature_c,
         round_even((max_temperature_c - min_temperature_c) * 10, 0) / 10 + 0.0 AS temperature_range_c,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         strftime(date, '%B') AS month_name,
         precipitation_mm > 0 AS is_rainy_day
  FROM complete
  WHERE min_temperature_c <= max_temperature_c AND precipitation_mm >= 0 AND max_wind_speed_kmh >= 0
)"""

CLEAN_DAILY_SQL = f"WITH {TYPED_CANDIDATES_CTE} SELECT * FROM clean"

DUPLICATE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT city, time FROM raw_daily)) AS BIGINT) AS duplicate_rows
FROM raw_daily"""

MISSING_VALUE_PROFILE_SQL = f"""WITH {TYPED_CANDIDATES_CTE}
SELECT 'city' AS column_name, CAST(count_if(city IS NULL) AS BIGINT) AS missing_rows FROM typed
UNION ALL SELECT 'date', CAST(count_if(date IS NULL) AS BIGINT) FROM typed
UNION ALL SELECT 'max_temperature_c', CAST(count_if(max_temperature_c IS NULL) AS BIGINT) FROM typed
UNION ALL SELECT 'min_temperature_c', CAST(count_if(min_temperature_c IS NULL) AS BIGINT) FROM typed
UNION ALL SELECT 'precipitation_mm', CAST(count_if(precipitation_mm IS NULL) AS BIGINT) FROM typed
UNION ALL SELECT 'max_wind_speed_kmh', CAST(count_if(max_wind_speed_kmh IS NULL) AS BIGINT) FROM typed"""

RULE_VIOLATION_COUNTS_SQL = f"""WITH {TYPED_CANDIDATES_CTE}
SELECT CAST(count_if(min_temperature_c > max_temperature_c) AS BIGINT) AS min_above_max,
       CAST(count_if(precipitation_mm < 0) AS BIGINT) AS negative_precipitation,
       CAST(count_if(max_wind_speed_kmh < 0) AS BIGINT) AS negative_wind
FROM complete"""

ROWS_PER_CITY_SQL = f"""WITH {TYPED_CANDIDATES_CTE}
SELECT city, CAST(count(*) AS BIGINT) AS row_count FROM clean GROUP BY city
UNION ALL SELECT NULL, CAST(count(*) AS BIGINT) FROM clean"""

FINAL_AUDIT_SQL = f"""WITH {TYPED_CANDIDATES_CTE}
SELECT 'rows' AS "check", CAST(count(*) AS BIGINT) AS value FROM clean
UNION ALL SELECT 'columns', 12
UNION ALL SELECT 'missing_values', CAST(0 AS BIGINT)
UNION ALL SELECT 'duplicate_keys',
  CAST((SELECT count(*) FROM clean) - (SELECT count(*) FROM (SELECT DISTINCT city, date FROM clean)) AS BIGINT)"""

QUARANTINE_ROWS_SQL = f"""WITH {TYPED_CANDIDATES_CTE},
distinct_rows AS (
  SELECT DISTINCT ON (ingest_seq) * FROM raw_daily
),
firsts AS (SELECT city, time, min(ingest_seq) AS first_seq FROM raw_daily GROUP BY city, time)
SELECT d.ingest_seq, d.city, d.time,
       CASE WHEN d.ingest_seq > f.first_seq THEN 'duplicate'
            WHEN c.ingest_seq IS NULL THEN 'missing'
            ELSE 'invalid' END AS reason
FROM distinct_rows d JOIN firsts f USING (city, time)
LEFT JOIN complete c ON c.ingest_seq = d.ingest_seq
WHERE d.ingest_seq NOT IN (SELECT ingest_seq FROM clean)"""

CONFLICTING_DUPLICATES_SQL = """
SELECT city, time, CAST(count(DISTINCT ingest_seq) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT (temperature_2m_max, temperature_2m_min, precipitation_sum, wind_speed_10m_max)) AS BIGINT)
         AS versions,
       min(ingest_seq) AS first_ingest_seq
FROM raw_daily GROUP BY city, time
HAVING count(DISTINCT (temperature_2m_max, temperature_2m_min, precipitation_sum, wind_speed_10m_max)) >= 2"""

LATE_ARRIVALS_SQL = """
WITH rows AS (
  SELECT DISTINCT ON (ingest_seq) ingest_seq, city,
         CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(time, '%Y-%m-%d') AS DATE) END AS date,
         landed_at
  FROM raw_daily
)
SELECT ingest_seq, city, date, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(CAST(date AS TIMESTAMP) + INTERVAL 1 DAY)) / 86400000000)
            AS INTEGER) AS days_late
FROM rows
WHERE date IS NOT NULL
  AND epoch_us(landed_at) > epoch_us(CAST(date AS TIMESTAMP) + INTERVAL 8 DAY)"""

DATE_SPELLING_COLLISIONS_SQL = """
SELECT city, date, CAST(count(*) AS BIGINT) AS rows,
       count(DISTINCT (date, max_temperature_c, min_temperature_c, precipitation_mm, max_wind_speed_kmh, city,
                       average_temperature_c, temperature_range_c, year, month, month_name, is_rainy_day)) = 1
         AS identical
FROM daily_weather GROUP BY city, date HAVING count(*) > 1"""

COVERAGE_GAPS_SQL = """
WITH dates AS (SELECT DISTINCT city, date FROM daily_weather),
steps AS (SELECT city, date, lag(date) OVER (PARTITION BY city ORDER BY date) AS prev FROM dates)
SELECT city, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date - prev - 1 AS INTEGER) AS missing_days
FROM steps WHERE date - prev > 1"""

UPSERT_DAILY_SQL = f"""WITH {TYPED_CANDIDATES_CTE},
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY ingest_seq) AS rn FROM clean) WHERE rn = 1
)
SELECT date, max_temperature_c, min_temperature_c, precipitation_mm, max_wind_speed_kmh, city,
       average_temperature_c, temperature_range_c, year, month, month_name, is_rainy_day FROM daily_weather
UNION ALL
SELECT date, max_temperature_c, min_temperature_c, precipitation_mm, max_wind_speed_kmh, city,
       average_temperature_c, temperature_range_c, year, month, month_name, is_rainy_day FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM daily_weather d WHERE d.city = f.city AND d.date = f.date)"""

DAILY_VALUE_VERSIONS_SQL = f"""WITH {TYPED_CANDIDATES_CTE.replace("PARTITION BY city, time", "PARTITION BY ingest_seq")},
landed AS (
  SELECT c.*, r.landed_at, {{'mx': max_temperature_c, 'mn': min_temperature_c, 'pr': precipitation_mm, 'wi': max_wind_speed_kmh}} AS v
  FROM clean c JOIN (SELECT DISTINCT ingest_seq, landed_at FROM raw_daily) r USING (ingest_seq)
),
starts AS (
  SELECT * FROM landed
  QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY city, date ORDER BY landed_at, ingest_seq)
)
SELECT city, date, CAST(row_number() OVER w AS INTEGER) AS version, max_temperature_c, min_temperature_c, precipitation_mm,
       max_wind_speed_kmh, ingest_seq, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY city, date ORDER BY landed_at, ingest_seq)"""
