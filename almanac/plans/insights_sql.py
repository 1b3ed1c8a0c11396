"""Result SQL (DuckDB dialect) of the climate-pattern jobs whose results can be stated exactly.

The nearest-destination statement compares every pair of cities; it is a brute-force check of the
grid search, affordable only on test-sized tables.
"""

from almanac.plans.dashboard_sql import COMBINED_DAYS_CTE, MONTHLY_CTE

ANOMALY_DAYS_SQL = f"""WITH {COMBINED_DAYS_CTE},
stats AS (
  SELECT city, month, avg(average_temperature_c) AS mean, stddev_samp(average_temperature_c) AS std
  FROM days GROUP BY city, month HAVING count(*) >= 30
)
SELECT d.city, d.date, d.average_temperature_c, s.mean AS month_mean_c,
       (d.average_temperature_c - s.mean) / s.std AS z_score
FROM days d JOIN stats s USING (city, month)
WHERE s.std > 0 AND abs(d.average_temperature_c - s.mean) > 3 * s.std"""

LONGEST_FRIENDLY_STREAK_SQL = f"""WITH {COMBINED_DAYS_CTE},
per_date AS (SELECT city, date, bool_and(is_travel_friendly_day) AS ok FROM days GROUP BY city, date),
islands AS (
  SELECT city, date, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS grp
  FROM per_date WHERE ok
),
runs AS (SELECT city, count(*) AS n, min(date) AS s, max(date) AS e FROM islands GROUP BY city, grp),
best AS (SELECT city, arg_min((n, s, e), (-n, s)) AS b FROM runs GROUP BY city)
SELECT c.city, CAST(coalesce(b.b[1], 0) AS INTEGER) AS streak_days, b.b[2] AS streak_start, b.b[3] AS streak_end
FROM (SELECT DISTINCT city FROM days) c LEFT JOIN best b USING (city)"""

FRIENDLY_WINDOW_SEARCH_SQL = f"""WITH {COMBINED_DAYS_CTE},
per_day AS (
  SELECT city, dayofyear(date) AS doy, count(*) AS rows, count_if(is_travel_friendly_day) AS friendly
  FROM days GROUP BY city, dayofyear(date)
),
windows AS (
  SELECT p.city, l.length, s.start, sum(p.rows) AS rows, sum(p.friendly) AS friendly
  FROM (VALUES (7), (14)) l(length), range(1, 367) s(start), per_day p
  WHERE ((p.doy - s.start + 366) % 366) < l.length
  GROUP BY p.city, l.length, s.start
)
SELECT city, CAST(length AS INTEGER) AS length,
       CAST(arg_min(start, (-round_even(CAST(friendly AS DOUBLE) / rows * 100 * 10, 0) / 10, start)) AS INTEGER)
         AS best_start,
       max(round_even(CAST(friendly AS DOUBLE) / rows * 100 * 10, 0) / 10 + 0.0) AS share_percent,
       CAST(arg_min(rows, (-round_even(CAST(friendly AS DOUBLE) / rows * 100 * 10, 0) / 10, start)) AS BIGINT) AS rows
FROM windows GROUP BY city, length"""

TEMPERATURE_TREND_SQL = f"""WITH {MONTHLY_CTE},
ym AS (SELECT city, year, month, avg(average_temperature_c) AS m FROM days GROUP BY city, year, month),
pts AS (
  SELECT ym.city, (ym.year - 2021) + (ym.month - 1) / 12.0 AS t, ym.m - p.average_temperature_c AS a
  FROM ym JOIN monthly p USING (city, month)
)
SELECT city, CAST(count(*) AS INTEGER) AS months_used, regr_slope(a, t) AS slope_c_per_year
FROM pts GROUP BY city HAVING count(*) >= 24"""

SIMILAR_DESTINATIONS_SQL = f"""WITH {MONTHLY_CTE},
full_year AS (SELECT city FROM monthly GROUP BY city HAVING count(*) = 12),
prof AS (SELECT city, month, average_temperature_c AS v FROM monthly WHERE city IN (SELECT city FROM full_year)),
pairs AS (
  SELECT a.city, b.city AS neighbour, sqrt(sum((a.v - b.v) * (a.v - b.v))) AS distance
  FROM prof a JOIN prof b ON a.month = b.month AND a.city <> b.city
  GROUP BY a.city, b.city
)
SELECT city, CAST(rank AS INTEGER) AS rank, neighbour, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY distance, neighbour) AS rank FROM pairs
) WHERE rank <= 3"""

# Friendly share of every (city, year or all years, month), in the same rounding as the summaries.
_SHARE = "round_even(CAST(count_if(is_travel_friendly_day) AS DOUBLE) / count(*) * 100 * 10, 0) / 10 + 0.0"

RECOMMENDATION_BACKTEST_SQL = f"""WITH {COMBINED_DAYS_CTE},
per_year AS (SELECT city, year, month, {_SHARE} AS share FROM days GROUP BY ALL),
past AS (
  SELECT d.city, t.year AS test_year, month, {_SHARE} AS share
  FROM days d JOIN (SELECT DISTINCT city, year FROM days) t ON d.city = t.city AND d.year < t.year
  GROUP BY ALL
),
advised AS (SELECT * FROM past QUALIFY row_number() OVER (PARTITION BY city, test_year ORDER BY share DESC, month) = 1),
top AS (SELECT * FROM per_year QUALIFY row_number() OVER (PARTITION BY city, year ORDER BY share DESC, month) = 1)
SELECT a.city, a.test_year, a.month AS advised_month, a.share AS expected_percent, p.share AS actual_percent,
       t.month AS top_month, t.share AS top_percent, t.share - p.share AS missed_percent
FROM advised a JOIN per_year p ON p.city = a.city AND p.year = a.test_year AND p.month = a.month
JOIN top t ON t.city = a.city AND t.year = a.test_year"""

NEAREST_BETTER_DESTINATION_SQL = f"""WITH {COMBINED_DAYS_CTE},
placed AS (SELECT city, any_value(latitude) AS lat, any_value(longitude) AS lon FROM locations GROUP BY city HAVING count(*) = 1),
shares AS (SELECT city, month, lat, lon, {_SHARE} AS share FROM days JOIN placed USING (city) GROUP BY ALL),
pairs AS (
  SELECT a.city, a.month, b.city AS alternative, a.share AS city_percent, b.share AS alternative_percent,
         2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM shares a JOIN shares b ON a.month = b.month AND b.share > a.share
)
SELECT city, month, alternative, distance_km, city_percent, alternative_percent FROM pairs
QUALIFY row_number() OVER (PARTITION BY city, month ORDER BY round(distance_km, 9), alternative) = 1"""

BEST_MONTH_ROBUSTNESS_SQL = f"""WITH {COMBINED_DAYS_CTE},
settings AS (
  SELECT * FROM (SELECT unnest([16, 18, 20]) AS lowest) CROSS JOIN (SELECT unnest([26, 28, 30]) AS highest)
  CROSS JOIN (SELECT unnest([0.5, 1, 2]) AS rain) CROSS JOIN (SELECT unnest([20, 25, 30]) AS wind)
),
shares AS (
  SELECT city, month, lowest, highest, rain, wind, round_even(CAST(count_if(
    average_temperature_c BETWEEN lowest AND highest AND precipitation_mm < rain AND max_wind_speed_kmh < wind)
    AS DOUBLE) / count(*) * 100 * 10, 0) / 10 + 0.0 AS share
  FROM days CROSS JOIN settings GROUP BY ALL
),
winners AS (
  SELECT * FROM shares
  QUALIFY row_number() OVER (PARTITION BY city, lowest, highest, rain, wind ORDER BY share DESC, month) = 1
)
SELECT city, month, CAST(count(*) AS INTEGER) AS settings_won, min(share) AS lowest_percent, max(share) AS highest_percent,
       bool_or(lowest = 18 AND highest = 28 AND rain = 1 AND wind = 25) AS is_advised
FROM winners GROUP BY city, month"""

MEASURE_DRIFT_SQL = """WITH days AS (SELECT *, day(date) AS day FROM daily_weather),
shared AS (
  SELECT DISTINCT a.city, a.year, a.month, a.day FROM days a JOIN days b
  ON a.city = b.city AND a.month = b.month AND a.day = b.day AND b.year = a.year - 1
),
rows AS (
  SELECT s.city, s.year, d.year = s.year AS now, unnest(['max_temperature_c', 'min_temperature_c', 'precipitation_mm', 'max_wind_speed_kmh']) AS measure,
         unnest([max_temperature_c, min_temperature_c, precipitation_mm, max_wind_speed_kmh]) AS value
  FROM shared s JOIN days d ON d.city = s.city AND d.month = s.month AND d.day = s.day AND d.year IN (s.year, s.year - 1)
),
up_to AS (
  SELECT city, year, measure,
         count(*) FILTER (now) OVER v / count(*) FILTER (now) OVER w
         - count(*) FILTER (NOT now) OVER v / count(*) FILTER (NOT now) OVER w AS gap
  FROM rows WINDOW w AS (PARTITION BY city, year, measure),
    v AS (PARTITION BY city, year, measure ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT city, year, measure, CAST((SELECT count(*) FROM shared s WHERE s.city = r.city AND s.year = r.year) AS INTEGER) AS shared_days,
       avg(value) FILTER (now) AS mean_value, avg(value) FILTER (NOT now) AS previous_mean,
       (SELECT max(abs(gap)) FROM up_to u WHERE u.city = r.city AND u.year = r.year AND u.measure = r.measure) AS drift
FROM rows r GROUP BY city, year, measure"""
