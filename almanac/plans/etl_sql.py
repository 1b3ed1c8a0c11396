"""Result SQL (DuckDB dialect) of the archive, place-search and overlay jobs."""

from almanac.plans.landed_sql import TYPED_CANDIDATES_CTE

SHAPED_CTE = """
shaped AS (
  SELECT *,
    CASE WHEN http_status IS NULL OR payload IS NULL THEN 'no_response'
         WHEN http_status <> 200 THEN 'http_error'
         WHEN NOT json_valid(payload) THEN 'not_json'
         WHEN json_type(payload) <> 'OBJECT' THEN 'not_json'
         WHEN coalesce(json_type(payload, '$.daily'), 'NULL') <> 'OBJECT' THEN 'no_daily'
         WHEN coalesce(json_type(payload, '$.daily.time'), '') <> 'ARRAY'
           OR coalesce(json_type(payload, '$.daily.temperature_2m_max'), '') <> 'ARRAY'
           OR coalesce(json_type(payload, '$.daily.temperature_2m_min'), '') <> 'ARRAY'
           OR coalesce(json_type(payload, '$.daily.precipitation_sum'), '') <> 'ARRAY'
           OR coalesce(json_type(payload, '$.daily.wind_speed_10m_max'), '') <> 'ARRAY'
           OR json_array_length(payload, '$.daily.temperature_2m_max') <> json_array_length(payload, '$.daily.time')
           OR json_array_length(payload, '$.daily.temperature_2m_min') <> json_array_length(payload, '$.daily.time')
           OR json_array_length(payload, '$.daily.precipitation_sum') <> json_array_length(payload, '$.daily.time')
           OR json_array_length(payload, '$.daily.wind_speed_10m_max') <> json_array_length(payload, '$.daily.time')
           THEN 'unequal_arrays'
    END AS reason
  FROM archive_payloads
),
arrays AS (
  SELECT fetch_id, location_id, city, fetched_at,
         json_extract_string(payload, '$.daily.time[*]') AS t,
         json_extract_string(payload, '$.daily.temperature_2m_max[*]') AS mx,
         json_extract_string(payload, '$.daily.temperature_2m_min[*]') AS mn,
         json_extract_string(payload, '$.daily.precipitation_sum[*]') AS pr,
         json_extract_string(payload, '$.daily.wind_speed_10m_max[*]') AS wi
  FROM shaped WHERE reason IS NULL
),
indexed AS (
  SELECT *, unnest(generate_series(1, len(t))) AS i FROM arrays
),
flat AS (
  SELECT fetch_id, CAST(i - 1 AS INTEGER) AS position, city, t[i] AS time,
         TRY_CAST(mx[i] AS DOUBLE) AS temperature_2m_max, TRY_CAST(mn[i] AS DOUBLE) AS temperature_2m_min,
         TRY_CAST(pr[i] AS DOUBLE) AS precipitation_sum, TRY_CAST(wi[i] AS DOUBLE) AS wind_speed_10m_max,
         location_id, fetched_at
  FROM indexed
)"""

FLATTEN_DAILY_SQL = f"""WITH {SHAPED_CTE}
SELECT fetch_id, position, city, time, temperature_2m_max, temperature_2m_min, precipitation_sum, wind_speed_10m_max
FROM flat"""

PAYLOAD_SHAPE_ERRORS_SQL = f"""WITH {SHAPED_CTE}
SELECT fetch_id, location_id, city, http_status, reason FROM shaped WHERE reason IS NOT NULL"""

LAND_RAW_PAYLOADS_SQL = """
SELECT city_slug, city, fetch_id, payload FROM (
  SELECT *, replace(lower(city), ' ', '_') AS city_slug,
         row_number() OVER (PARTITION BY replace(lower(city), ' ', '_') ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM archive_payloads WHERE http_status = 200 AND payload IS NOT NULL
) WHERE rn = 1"""

LATEST_PAYLOAD_PER_LOCATION_SQL = """
SELECT p.location_id, l.city, p.fetch_id, p.fetched_at,
       CAST(CASE WHEN json_type(p.payload, '$.daily.time') = 'ARRAY'
                 THEN json_array_length(p.payload, '$.daily.time') END AS INTEGER) AS days
FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM archive_payloads WHERE http_status = 200 AND payload IS NOT NULL
) p LEFT JOIN locations l USING (location_id)
WHERE rn = 1"""

FETCH_FAILURES_SQL = """
WITH f AS (
  SELECT *, NOT coalesce(http_status = 200 AND payload IS NOT NULL, false) AS failed FROM archive_payloads
)
SELECT location_id, CAST(count_if(failed) AS BIGINT) AS failed_fetches,
       arg_max(http_status, (fetched_at, fetch_id)) FILTER (WHERE failed) AS last_status,
       bool_or(NOT failed) AS has_success
FROM f GROUP BY location_id HAVING count_if(failed) > 0"""

REFETCH_VALUE_CHANGES_SQL = f"""WITH {SHAPED_CTE},
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id, time ORDER BY position) AS rn FROM flat)
  WHERE rn = 1
),
fetches AS (
  SELECT fetch_id, location_id,
         row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, fetch_id DESC) AS rk
  FROM (SELECT DISTINCT fetch_id, location_id, fetched_at FROM flat)
),
ranked AS (SELECT f.*, r.rk FROM firsts f JOIN fetches r USING (fetch_id, location_id) WHERE r.rk <= 2)
SELECT n.location_id, n.time, o.fetch_id AS older_fetch_id, n.fetch_id AS newer_fetch_id,
       CAST((n.temperature_2m_max IS DISTINCT FROM o.temperature_2m_max)::INT
          + (n.temperature_2m_min IS DISTINCT FROM o.temperature_2m_min)::INT
          + (n.precipitation_sum IS DISTINCT FROM o.precipitation_sum)::INT
          + (n.wind_speed_10m_max IS DISTINCT FROM o.wind_speed_10m_max)::INT AS INTEGER) AS changed
FROM ranked n JOIN ranked o ON n.location_id = o.location_id AND n.time = o.time AND n.rk = 1 AND o.rk = 2
WHERE (n.temperature_2m_max IS DISTINCT FROM o.temperature_2m_max)
   OR (n.temperature_2m_min IS DISTINCT FROM o.temperature_2m_min)
   OR (n.precipitation_sum IS DISTINCT FROM o.precipitation_sum)
   OR (n.wind_speed_10m_max IS DISTINCT FROM o.wind_speed_10m_max)"""

VALID_SEARCH_TERMS_SQL = """
SELECT search_id, t AS term FROM (
  SELECT search_id, regexp_replace(term, '^[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{1c}-\\x{1f}]+|[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{1c}-\\x{1f}]+$', '', 'g') AS t
  FROM place_searches WHERE term IS NOT NULL
) WHERE length(t) >= 3"""

CANDIDATES_CTE = """
cands AS (
  SELECT search_id, chosen_label, CAST(i AS INTEGER) AS position, json_extract(response, '$.results[' || (i - 1) || ']') AS e
  FROM (
    SELECT *, unnest(generate_series(1, CAST(least(5, json_array_length(response, '$.results')) AS BIGINT))) AS i
    FROM place_searches
    WHERE response IS NOT NULL AND json_type(response, '$.results') = 'ARRAY'
  )
),
labelled AS (
  SELECT search_id, chosen_label, position,
         json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.admin1') AS admin1,
         json_extract_string(e, '$.country') AS country,
         TRY_CAST(json_extract(e, '$.latitude') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract(e, '$.longitude') AS DOUBLE) AS longitude,
         concat_ws(', ',
           CASE WHEN json_extract(e, '$.name') IS NULL THEN '' ELSE coalesce(json_extract_string(e, '$.name'), 'None') END,
           CASE WHEN json_extract(e, '$.admin1') IS NULL THEN '' ELSE coalesce(json_extract_string(e, '$.admin1'), 'None') END,
           CASE WHEN json_extract(e, '$.country') IS NULL THEN '' ELSE coalesce(json_extract_string(e, '$.country'), 'None') END
         ) AS label
  FROM cands
)"""

GEOCODE_CANDIDATES_SQL = f"""WITH {CANDIDATES_CTE}
SELECT search_id, position, name, admin1, country, latitude, longitude, label FROM labelled"""

RESOLVE_LOCATIONS_SQL = f"""WITH {CANDIDATES_CTE},
wanted AS (
  SELECT l.*, coalesce(chosen_label, first_value(label) OVER (PARTITION BY search_id ORDER BY position)) AS want
  FROM labelled l
)
SELECT search_id, arg_max(label, position) AS label, arg_max(name, position) AS city,
       arg_max(latitude, position) AS latitude, arg_max(longitude, position) AS longitude
FROM wanted WHERE label = want GROUP BY search_id"""

CITY_NAME_COLLISIONS_SQL = """
SELECT city, CAST(count(DISTINCT location_id) AS BIGINT) AS locations,
       CAST(count(DISTINCT country) AS BIGINT) AS countries
FROM locations GROUP BY city HAVING count(DISTINCT location_id) >= 2"""

MERGE_ADDED_CITIES_SQL = """
SELECT add_seq, added_at, date, max_temperature_c, min_temperature_c, precipitation_mm, max_wind_speed_kmh, city,
       average_temperature_c, temperature_range_c, year, month, month_name, is_rainy_day
FROM (SELECT *, min(add_seq) OVER (PARTITION BY city, date) AS first_seq FROM added_daily)
WHERE add_seq = first_seq"""

READDED_BASE_CITIES_SQL = f"""WITH merged AS ({MERGE_ADDED_CITIES_SQL})
SELECT a.add_seq, a.city, b.base_days, CAST(coalesce(k.kept, 0) AS BIGINT) AS added_days
FROM (SELECT DISTINCT add_seq, city FROM added_daily) a
JOIN (SELECT city, CAST(count(*) AS BIGINT) AS base_days FROM daily_weather GROUP BY city) b USING (city)
LEFT JOIN (SELECT add_seq, count(*) AS kept FROM merged GROUP BY add_seq) k USING (add_seq)"""

PREVIEW_DAILY_SQL = "SELECT * FROM daily_weather ORDER BY city, date LIMIT 5"

EXPORT_DAILY_CSV_SQL = "SELECT * FROM daily_weather ORDER BY city, date"

BUILD_DAILY_SQL = f"""WITH {SHAPED_CTE},
landed AS (
  SELECT fetch_id FROM (
    SELECT fetch_id, row_number() OVER (PARTITION BY replace(lower(city), ' ', '_')
                                        ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM archive_payloads WHERE http_status = 200 AND payload IS NOT NULL
  ) WHERE rn = 1
),
raw_daily AS (
  SELECT CAST(i - 1 AS BIGINT) AS ingest_seq, city, t[i] AS time,
         mx[i] AS temperature_2m_max, mn[i] AS temperature_2m_min, pr[i] AS precipitation_sum,
         wi[i] AS wind_speed_10m_max
  FROM indexed WHERE fetch_id IN (SELECT fetch_id FROM landed)
),
{TYPED_CANDIDATES_CTE.strip()}
SELECT date, max_temperature_c, min_temperature_c, precipitation_mm, max_wind_speed_kmh, city,
       average_temperature_c, temperature_range_c, year, month, month_name, is_rainy_day
FROM clean"""

PLAN_MISSING_FETCHES_SQL = f"""WITH flat AS ({FLATTEN_DAILY_SQL}),
held AS (
  SELECT DISTINCT p.location_id, CAST(try_strptime(f.time, '%Y-%m-%d') AS DATE) AS day
  FROM flat f JOIN archive_payloads p USING (fetch_id) WHERE regexp_full_match(f.time, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
),
wanted AS (SELECT location_id, latitude, longitude, CAST(unnest(generate_series(DATE '2021-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day FROM locations),
missing AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY location_id ORDER BY day) AS INTEGER) AS run
  FROM wanted w WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.location_id = w.location_id AND h.day = w.day)
)
SELECT location_id, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days, latitude, longitude
FROM missing GROUP BY location_id, run, latitude, longitude"""

# The place name carries the history, so that each history is deduplicated by itself.
ONBOARD_FROM_SEARCHES_SQL = f"""WITH picked AS (
  SELECT * FROM ({RESOLVE_LOCATIONS_SQL}) WHERE search_id IN (SELECT search_id FROM ({VALID_SEARCH_TERMS_SQL}))
),
archive_payloads AS (
  SELECT h.history_id AS fetch_id, h.search_id AS location_id, p.city, h.fetched_at, h.http_status, h.payload
  FROM place_histories h JOIN picked p USING (search_id)
),
{SHAPED_CTE},
raw_daily AS (
  SELECT position AS ingest_seq, fetch_id || '|' || city AS city, time, temperature_2m_max, temperature_2m_min,
         precipitation_sum, wind_speed_10m_max
  FROM flat
),
{TYPED_CANDIDATES_CTE}
SELECT date, max_temperature_c, min_temperature_c, precipitation_mm, max_wind_speed_kmh, p.city, average_temperature_c,
       temperature_range_c, year, month, month_name, is_rainy_day, p.label, h.history_id
FROM clean c JOIN place_histories h ON h.history_id = CAST(split_part(c.city, '|', 1) AS BIGINT) JOIN picked p USING (search_id)
QUALIFY row_number() OVER (PARTITION BY p.city, date ORDER BY h.history_id, ingest_seq) = 1"""

ONBOARDING_FUNNEL_SQL = f"""WITH steps AS (
  SELECT CAST(date_trunc('week', searched_at) AS DATE) AS week_start,
         search_id IN (SELECT search_id FROM ({VALID_SEARCH_TERMS_SQL})) AS s1,
         search_id IN (SELECT search_id FROM ({GEOCODE_CANDIDATES_SQL})) AS s2,
         search_id IN (SELECT search_id FROM ({RESOLVE_LOCATIONS_SQL})) AS s3,
         search_id IN (SELECT search_id FROM place_histories) AS s4,
         search_id IN (
           SELECT search_id FROM place_histories WHERE history_id IN (SELECT fetch_id FROM (
             WITH archive_payloads AS (SELECT history_id AS fetch_id, search_id AS location_id, '' AS city, * FROM place_histories),
             {SHAPED_CTE} SELECT fetch_id FROM flat))) AS s5,
         search_id IN (SELECT search_id FROM place_histories WHERE history_id IN (
           SELECT history_id FROM ({ONBOARD_FROM_SEARCHES_SQL}))) AS s6
  FROM place_searches
)
SELECT week_start, count(*) AS searches, count_if(s1) AS valid_terms, count_if(s1 AND s2) AS with_candidates,
       count_if(s1 AND s2 AND s3) AS resolved, count_if(s1 AND s2 AND s3 AND s4) AS requested,
       count_if(s1 AND s2 AND s3 AND s4 AND s5) AS readable, count_if(s1 AND s2 AND s3 AND s4 AND s5 AND s6) AS added
FROM steps GROUP BY week_start"""

BUILD_PLACE_DAILY_SQL = f"""WITH {SHAPED_CTE},
raw_daily AS (
  SELECT row_number() OVER () AS ingest_seq, CAST(location_id AS VARCHAR) AS city, time, temperature_2m_max,
         temperature_2m_min, precipitation_sum, wind_speed_10m_max, location_id, fetch_id, fetched_at, position
  FROM flat
),
{TYPED_CANDIDATES_CTE.replace("PARTITION BY city, time", "PARTITION BY ingest_seq")},
latest AS (
  SELECT c.*, r.location_id, r.fetch_id FROM clean c JOIN raw_daily r USING (ingest_seq)
  QUALIFY row_number() OVER (PARTITION BY r.location_id, c.date ORDER BY fetched_at DESC, fetch_id DESC, position) = 1
)
SELECT location_id, coalesce(l.city, '') || ', ' || coalesce(l.admin1, '') || ', ' || coalesce(l.country, '') AS label, fetch_id,
       date, max_temperature_c, min_temperature_c, precipitation_mm, max_wind_speed_kmh, l.city, average_temperature_c,
       temperature_range_c, year, month, month_name, is_rainy_day
FROM latest d JOIN locations l USING (location_id)"""
