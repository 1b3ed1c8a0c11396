"""Result SQL (DuckDB dialect) of the dashboard jobs, over the stored tables as named views.

Tests run each statement and compare it with the job of the same name. The SQL states the results
directly, with plain floating-point sums; the jobs accumulate exactly, so values agree to rounding.
Where a result is rounded after averaging, the statement sums exactly as well, since a float sum can
land on either side of a half.
"""

# Combined days: the stored table plus the merged overlay of additions, flagged.
COMBINED_DAYS_CTE = """
merged_added AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY add_seq) AS rn FROM added_daily
  ) WHERE rn = 1
),
stacked AS (
  SELECT date, max_temperature_c, min_temperature_c, precipitation_mm, max_wind_speed_kmh, city,
         average_temperature_c, temperature_range_c, year, month, month_name, 'base' AS source
  FROM daily_weather
  UNION ALL
  SELECT date, max_temperature_c, min_temperature_c, precipitation_mm, max_wind_speed_kmh, city,
         average_temperature_c, temperature_range_c, year, month, month_name, 'added' AS source
  FROM merged_added
),
days AS (
  SELECT date, max_temperature_c, min_temperature_c, precipitation_mm, max_wind_speed_kmh, city,
         average_temperature_c, temperature_range_c, year, month, month_name,
         precipitation_mm > 0 AS is_rainy_day,
         (average_temperature_c BETWEEN 18 AND 28 AND precipitation_mm < 1 AND max_wind_speed_kmh < 25)
           AS is_travel_friendly_day,
         source
  FROM stacked
)"""


def _pct(a: str, n: str) -> str:
    return f"round_even(CAST({a} AS DOUBLE) / {n} * 100 * 10, 0) / 10 + 0.0"


FLAG_DAYS_SQL = f"WITH {COMBINED_DAYS_CTE} SELECT * FROM days"

AVAILABLE_CITIES_SQL = f"WITH {COMBINED_DAYS_CTE} SELECT DISTINCT city FROM days ORDER BY city"

MONTHLY_CTE = f"""{COMBINED_DAYS_CTE},
monthly AS (
  SELECT city, month,
         CAST(count_if(is_rainy_day) AS BIGINT) AS rainy_days,
         CAST(count_if(is_travel_friendly_day) AS BIGINT) AS travel_friendly_days,
         CAST(count(*) AS BIGINT) AS total_days,
         avg(average_temperature_c) AS average_temperature_c,
         sum(precipitation_mm) AS total_precipitation_mm,
         max(max_wind_speed_kmh) AS strongest_wind_kmh,
         ['ינואר', 'פברואר', 'מרץ', 'אפריל', 'מאי', 'יוני', 'יולי', 'אוגוסט', 'ספטמבר', 'אוקטובר', 'נובמבר', 'דצמבר'][month]
           AS month_name
  FROM days GROUP BY city, month
),
monthly_pct AS (
  SELECT *, {_pct('travel_friendly_days', 'total_days')} AS travel_friendly_percent,
            {_pct('rainy_days', 'total_days')} AS rainy_day_percent
  FROM monthly
),
yearly AS (
  SELECT city, month, year, sum(CAST(precipitation_mm AS DECIMAL(18, 6))) AS total
  FROM days GROUP BY city, month, year
),
yearly_mean AS (
  SELECT city, month, CAST(sum(total) AS DOUBLE) / count(*) AS mean_total FROM yearly GROUP BY city, month
)"""

ANNUAL_PROFILE_SQL = f"""WITH {MONTHLY_CTE}
SELECT city, CAST(month AS INTEGER) AS month, average_temperature_c, total_precipitation_mm,
       travel_friendly_days, total_days, travel_friendly_percent
FROM monthly_pct"""

MONTHLY_SUMMARY_SQL = f"""WITH {MONTHLY_CTE}
SELECT city, CAST(month AS INTEGER) AS month, rainy_days, travel_friendly_days, total_days, average_temperature_c,
       total_precipitation_mm, strongest_wind_kmh, month_name, travel_friendly_percent, rainy_day_percent
FROM monthly_pct"""

MONTHLY_COMFORT_INDEX_SQL = f"""WITH {MONTHLY_CTE},
spread AS (SELECT city, month, stddev_samp(average_temperature_c) AS std FROM days GROUP BY city, month)
SELECT m.city, CAST(m.month AS INTEGER) AS month, m.travel_friendly_percent, m.rainy_day_percent,
       s.std AS temperature_std_c,
       (m.travel_friendly_percent + 100 - m.rainy_day_percent + 100 / (1 + s.std)) / 3 AS comfort_index
FROM monthly_pct m JOIN spread s USING (city, month)"""

MONTH_SNAPSHOT_SQL = f"""WITH {MONTHLY_CTE}
SELECT m.city, CAST(m.month AS INTEGER) AS month, m.average_temperature_c, m.travel_friendly_percent,
       m.rainy_day_percent, y.mean_total AS average_precipitation_mm
FROM monthly_pct m JOIN yearly_mean y USING (city, month)"""

PRECIPITATION_BY_YEAR_MONTH_SQL = f"""WITH {MONTHLY_CTE}
SELECT city, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(total AS DOUBLE) AS total_precipitation_mm
FROM yearly"""

AVERAGE_MONTHLY_PRECIPITATION_SQL = f"""WITH {MONTHLY_CTE}
SELECT city, CAST(month AS INTEGER) AS month,
       round_even(mean_total * 10, 0) / 10 + 0.0 AS average_monthly_precipitation_mm
FROM yearly_mean"""

CITY_CTE = f"""{COMBINED_DAYS_CTE},
per_city AS (
  SELECT city,
         CAST(count_if(is_travel_friendly_day) AS BIGINT) AS travel_friendly_days,
         CAST(count(*) AS BIGINT) AS total_days,
         min(min_temperature_c) AS lowest_temperature_c,
         stddev_samp(average_temperature_c) AS temperature_std_c,
         avg(average_temperature_c) AS average_temperature_c,
         max(max_temperature_c) AS highest_temperature_c,
         sum(precipitation_mm) AS total_precipitation_mm,
         CAST(count_if(is_rainy_day) AS BIGINT) AS rainy_days,
         max(max_wind_speed_kmh) AS strongest_wind_kmh
  FROM days GROUP BY city
),
city_pct AS (
  SELECT *, {_pct('travel_friendly_days', 'total_days')} AS travel_friendly_percent,
            {_pct('rainy_days', 'total_days')} AS rainy_day_percent
  FROM per_city
)"""

CITY_COMPARISON_SQL = f"WITH {CITY_CTE} SELECT * FROM city_pct"


def _month_winner_sql(metric: str, descending: bool) -> str:
    order = f"{metric} DESC" if descending else metric
    return f"""WITH {MONTHLY_CTE}
SELECT city, CAST(month AS INTEGER) AS month, {metric} FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY {order}, month) AS rn FROM monthly_pct
) WHERE rn = 1"""


BEST_MONTH_SQL = _month_winner_sql("travel_friendly_percent", True)
DRIEST_MONTH_SQL = _month_winner_sql("rainy_day_percent", False)
WARMEST_MONTH_SQL = _month_winner_sql("average_temperature_c", True)
RAINIEST_MONTH_SQL = _month_winner_sql("rainy_day_percent", True)

MONTH_RANKINGS_SQL = f"""WITH {MONTHLY_CTE}
SELECT city,
       CAST(arg_min(month, (-travel_friendly_percent, month)) AS INTEGER) AS best_month,
       CAST(arg_min(month, (rainy_day_percent, month)) AS INTEGER) AS driest_month,
       CAST(arg_min(month, (-average_temperature_c, month)) AS INTEGER) AS warmest_month,
       CAST(arg_min(month, (-rainy_day_percent, month)) AS INTEGER) AS rainiest_month
FROM monthly_pct GROUP BY city"""


def _city_winner_sql(metric: str, descending: bool) -> str:
    order = f"{metric} DESC" if descending else metric
    return f"""WITH {CITY_CTE}
SELECT city, {metric} FROM city_pct WHERE {metric} IS NOT NULL ORDER BY {order}, city LIMIT 1"""


MOST_TRAVEL_FRIENDLY_CITY_SQL = _city_winner_sql("travel_friendly_percent", True)
DRIEST_CITY_SQL = _city_winner_sql("rainy_day_percent", False)
WARMEST_CITY_SQL = _city_winner_sql("average_temperature_c", True)
MOST_STABLE_CITY_SQL = _city_winner_sql("temperature_std_c", False)

CITY_MONTH_ROLLUP_SQL = f"""WITH {COMBINED_DAYS_CTE}
SELECT city, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS days,
       CAST(count_if(is_rainy_day) AS BIGINT) AS rainy_days,
       CAST(count_if(is_travel_friendly_day) AS BIGINT) AS friendly_days,
       sum(precipitation_mm) AS precipitation_sum,
       sum(average_temperature_c) AS temperature_sum,
       sum(average_temperature_c * average_temperature_c) AS temperature_square_sum,
       min(min_temperature_c) AS min_temperature,
       max(max_temperature_c) AS max_temperature,
       max(max_wind_speed_kmh) AS max_wind
FROM days GROUP BY city, year, month"""
