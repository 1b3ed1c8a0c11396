"""Result SQL (DuckDB dialect) of the selection jobs, stated over the day rows directly."""

from almanac.plans.dashboard_sql import COMBINED_DAYS_CTE

CHOSEN_CTE = f"""{COMBINED_DAYS_CTE},
chosen_cities AS (
  SELECT DISTINCT selection_id, unnest(cities) AS city FROM selections
),
chosen_months AS (
  SELECT DISTINCT selection_id, m AS month FROM (SELECT selection_id, unnest(months) AS m FROM selections)
  WHERE m BETWEEN 1 AND 12
),
counts AS (
  SELECT s.selection_id,
         CAST((SELECT count(*) FROM chosen_cities c WHERE c.selection_id = s.selection_id AND c.city IS NOT NULL)
              AS INTEGER) AS chosen_cities,
         CAST((SELECT count(*) FROM chosen_months m WHERE m.selection_id = s.selection_id) AS INTEGER) AS chosen_months
  FROM selections s
),
modes AS (
  SELECT *, CASE WHEN chosen_cities = 0 OR chosen_months = 0 THEN NULL
                 WHEN chosen_cities = 1 AND chosen_months = 1 THEN 'snapshot'
                 WHEN chosen_cities = 1 THEN 'compare_months'
                 ELSE 'compare_cities' END AS mode
  FROM counts
),
sel_days AS (
  SELECT c.selection_id, d.*
  FROM chosen_cities c JOIN chosen_months m USING (selection_id)
  JOIN days d ON d.city = c.city AND d.month = m.month
)"""


def _pct(a: str, n: str) -> str:
    return f"round_even(CAST({a} AS DOUBLE) / {n} * 100 * 10, 0) / 10 + 0.0"


SELECTION_MODES_SQL = f"""WITH {CHOSEN_CTE}
SELECT m.selection_id, m.chosen_cities, m.chosen_months, m.mode,
       CAST(coalesce(n.matched, 0) AS BIGINT) AS matched_days,
       m.mode IS NOT NULL AND coalesce(n.matched, 0) > 0 AS answerable
FROM modes m LEFT JOIN (SELECT selection_id, count(*) AS matched FROM sel_days GROUP BY selection_id) n
USING (selection_id)"""

SELECTION_DETAIL_ROWS_SQL = f"""WITH {CHOSEN_CTE}
SELECT selection_id, strftime(date, '%d/%m/%Y') AS date_text, city, max_temperature_c, min_temperature_c,
       average_temperature_c, precipitation_mm, max_wind_speed_kmh
FROM sel_days"""

SEL_CITY_CTE = f"""{CHOSEN_CTE},
sel_city AS (
  SELECT selection_id, city,
         CAST(count_if(is_travel_friendly_day) AS BIGINT) AS travel_friendly_days,
         CAST(count(*) AS BIGINT) AS total_days,
         min(min_temperature_c) AS lowest_temperature_c,
         stddev_samp(average_temperature_c) AS temperature_std_c,
         avg(average_temperature_c) AS average_temperature_c,
         max(max_temperature_c) AS highest_temperature_c,
         sum(precipitation_mm) AS total_precipitation_mm,
         CAST(count_if(is_rainy_day) AS BIGINT) AS rainy_days,
         max(max_wind_speed_kmh) AS strongest_wind_kmh,
         {_pct('count_if(is_travel_friendly_day)', 'count(*)')} AS travel_friendly_percent,
         {_pct('count_if(is_rainy_day)', 'count(*)')} AS rainy_day_percent
  FROM sel_days GROUP BY selection_id, city
)"""

SELECTION_CITY_COMPARISON_SQL = f"WITH {SEL_CITY_CTE} SELECT * FROM sel_city"

SEL_MONTH_CTE = f"""{CHOSEN_CTE},
sel_month AS (
  SELECT selection_id, city, CAST(month AS INTEGER) AS month,
         CAST(count_if(is_rainy_day) AS BIGINT) AS rainy_days,
         CAST(count_if(is_travel_friendly_day) AS BIGINT) AS travel_friendly_days,
         CAST(count(*) AS BIGINT) AS total_days,
         avg(average_temperature_c) AS average_temperature_c,
         sum(precipitation_mm) AS total_precipitation_mm,
         max(max_wind_speed_kmh) AS strongest_wind_kmh,
         ['ינואר', 'פברואר', 'מרץ', 'אפריל', 'מאי', 'יוני', 'יולי', 'אוגוסט', 'ספטמבר', 'אוקטובר', 'נובמבר', 'דצמבר'][month]
           AS month_name,
         {_pct('count_if(is_travel_friendly_day)', 'count(*)')} AS travel_friendly_percent,
         {_pct('count_if(is_rainy_day)', 'count(*)')} AS rainy_day_percent
  FROM sel_days GROUP BY selection_id, city, month
),
sel_years AS (
  SELECT selection_id, city, month, avg(total) AS average_precipitation_mm FROM (
    SELECT selection_id, city, month, year, sum(precipitation_mm) AS total FROM sel_days
    GROUP BY selection_id, city, month, year
  ) GROUP BY selection_id, city, month
)"""

SELECTION_MONTHLY_SUMMARY_SQL = f"WITH {SEL_MONTH_CTE} SELECT * FROM sel_month"

RECOMMEND_SQL = f"""WITH {SEL_MONTH_CTE},
sel_city AS (
  SELECT selection_id, city,
         stddev_samp(average_temperature_c) AS temperature_std_c,
         avg(average_temperature_c) AS average_temperature_c,
         {_pct('count_if(is_travel_friendly_day)', 'count(*)')} AS travel_friendly_percent,
         {_pct('count_if(is_rainy_day)', 'count(*)')} AS rainy_day_percent
  FROM sel_days GROUP BY selection_id, city
),
snap AS (
  SELECT s.selection_id, 'snapshot' AS mode, f.finding, s.city, s.month, f.value
  FROM sel_month s JOIN modes USING (selection_id)
  JOIN sel_years y USING (selection_id, city, month),
  LATERAL (VALUES ('average_temperature_c', s.average_temperature_c),
                  ('travel_friendly_percent', s.travel_friendly_percent),
                  ('rainy_day_percent', s.rainy_day_percent),
                  ('average_precipitation_mm', y.average_precipitation_mm)) f(finding, value)
  WHERE modes.mode = 'snapshot'
),
month_rank AS (
  SELECT s.selection_id, s.city,
         arg_min((s.month, s.travel_friendly_percent), (-s.travel_friendly_percent, s.month)) AS best_month,
         arg_min((s.month, s.rainy_day_percent), (s.rainy_day_percent, s.month)) AS driest_month,
         arg_min((s.month, s.average_temperature_c), (-s.average_temperature_c, s.month)) AS warmest_month,
         arg_min((s.month, s.rainy_day_percent), (-s.rainy_day_percent, s.month)) AS rainiest_month
  FROM sel_month s JOIN modes USING (selection_id) WHERE modes.mode = 'compare_months'
  GROUP BY s.selection_id, s.city
),
months AS (
  SELECT selection_id, 'compare_months' AS mode, f.finding, city, CAST(f.m AS INTEGER) AS month, f.value
  FROM month_rank,
  LATERAL (VALUES ('best_month', best_month[1], best_month[2]),
                  ('driest_month', driest_month[1], driest_month[2]),
                  ('warmest_month', warmest_month[1], warmest_month[2]),
                  ('rainiest_month', rainiest_month[1], rainiest_month[2])) f(finding, m, value)
),
city_rank AS (
  SELECT c.selection_id,
         arg_min((c.city, c.travel_friendly_percent), (-c.travel_friendly_percent, c.city)) AS friendliest,
         arg_min((c.city, c.rainy_day_percent), (c.rainy_day_percent, c.city)) AS driest,
         arg_min((c.city, c.temperature_std_c), (round(c.temperature_std_c, 9), c.city))
           FILTER (WHERE c.temperature_std_c IS NOT NULL) AS stable,
         arg_min((c.city, c.average_temperature_c), (-c.average_temperature_c, c.city)) AS warmest
  FROM sel_city c JOIN modes USING (selection_id) WHERE modes.mode = 'compare_cities'
  GROUP BY c.selection_id
),
cities AS (
  SELECT selection_id, 'compare_cities' AS mode, f.finding, f.city, CAST(NULL AS INTEGER) AS month, f.value
  FROM city_rank,
  LATERAL (VALUES ('most_travel_friendly_city', friendliest[1], friendliest[2]),
                  ('driest_city', driest[1], driest[2]),
                  ('most_stable_city', stable[1], stable[2]),
                  ('warmest_city', warmest[1], warmest[2])) f(finding, city, value)
)
SELECT * FROM snap UNION ALL SELECT * FROM months UNION ALL SELECT * FROM cities"""

UNMATCHED_SELECTION_CITIES_SQL = f"""WITH {CHOSEN_CTE}
SELECT selection_id, city FROM chosen_cities
WHERE city IS NOT NULL AND city NOT IN (SELECT DISTINCT city FROM days)"""


SELECTION_CITY_MONTHS_CTE = f"""{CHOSEN_CTE},
sel_city_days AS (
  SELECT c.selection_id, d.*
  FROM chosen_cities c JOIN days d ON d.city = c.city
  WHERE c.selection_id IN (SELECT selection_id FROM chosen_months)
)"""

SELECTION_ANNUAL_PROFILE_SQL = f"""WITH {SELECTION_CITY_MONTHS_CTE}
SELECT selection_id, city, CAST(month AS INTEGER) AS month, avg(average_temperature_c) AS average_temperature_c,
       sum(precipitation_mm) AS total_precipitation_mm,
       CAST(count_if(is_travel_friendly_day) AS BIGINT) AS travel_friendly_days, CAST(count(*) AS BIGINT) AS total_days,
       {_pct('count_if(is_travel_friendly_day)', 'count(*)')} AS travel_friendly_percent
FROM sel_city_days GROUP BY selection_id, city, month"""

SELECTION_AVERAGE_MONTHLY_PRECIPITATION_SQL = f"""WITH {SELECTION_CITY_MONTHS_CTE}
SELECT selection_id, city, CAST(month AS INTEGER) AS month,
       round_even(CAST(sum(total) AS DOUBLE) / count(*) * 10, 0) / 10 + 0.0 AS average_monthly_precipitation_mm
FROM (SELECT selection_id, city, month, year, sum(CAST(precipitation_mm AS DECIMAL(18, 6))) AS total
      FROM sel_city_days GROUP BY selection_id, city, month, year)
GROUP BY selection_id, city, month"""

SELECTION_FINDINGS_FOR_ADDED_PLACES_SQL = f"""SELECT * FROM ({RECOMMEND_SQL}) WHERE selection_id IN (
  SELECT selection_id FROM (SELECT selection_id, unnest(cities) AS city FROM selections)
  WHERE city IN (SELECT city FROM added_daily))"""

SUGGEST_DESTINATIONS_SQL = f"""WITH {CHOSEN_CTE},
candidates AS (
  SELECT m.selection_id, d.city, {_pct("count_if(is_travel_friendly_day)", "count(*)")} AS friendly,
         {_pct("count_if(is_rainy_day)", "count(*)")} AS rainy,
         bool_or(c.city IS NOT NULL) AS chosen
  FROM chosen_months m JOIN days d USING (month)
  LEFT JOIN chosen_cities c ON c.selection_id = m.selection_id AND c.city = d.city
  GROUP BY m.selection_id, d.city
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY selection_id ORDER BY friendly DESC, city) AS INTEGER) AS rank
  FROM candidates WHERE NOT chosen
)
SELECT selection_id, rank, city, friendly AS travel_friendly_percent, rainy AS rainy_day_percent,
       (SELECT max(friendly) FROM candidates c WHERE c.selection_id = r.selection_id AND c.chosen) AS best_chosen_percent
FROM ranked r WHERE rank <= 3"""
