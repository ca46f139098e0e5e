"""DuckDB SQL stating what the weather-reply queries return, over tables
registered as views under their own names."""

NUMERIC_JSON_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')"

PARSED = f"""
ok AS (
  SELECT DISTINCT ON (response_id) *,
         CASE WHEN json_valid(body) THEN body END AS vb
  FROM weather_responses WHERE status_code = 200
), objects AS (
  SELECT *, CASE WHEN json_type(vb) = 'OBJECT' THEN vb END AS jb FROM ok
), mains AS (
  SELECT *, CASE WHEN json_type(jb, '$.main') = 'OBJECT' THEN json_extract(jb, '$.main') END AS m,
         CASE WHEN json_type(jb, '$.rain') = 'OBJECT' THEN json_extract(jb, '$.rain') END AS r,
         COALESCE(list_contains(json_keys(jb), 'rain'), FALSE) AS has_rain
  FROM objects
), parsed AS (
  SELECT *,
    CASE
      WHEN jb IS NULL THEN 'invalid_json'
      WHEN m IS NULL OR NOT list_contains(json_keys(m), 'temp')
           OR json_type(m, '$.temp') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE',
                                              'HUGEINT', 'INTEGER')
        THEN 'bad_temp'
      WHEN has_rain AND (r IS NULL OR COALESCE(json_type(r, '$."1h"') NOT IN {NUMERIC_JSON_TYPES},
                                               TRUE))
        THEN 'bad_rain'
    END AS reason
  FROM mains
), fields AS (
  SELECT *,
    CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(m, '$.temp') AS DOUBLE)
    END AS temperature,
    CASE WHEN reason IS NULL THEN
      CASE WHEN has_rain THEN TRY_CAST(json_extract_string(r, '$."1h"') AS DOUBLE) ELSE 0.0 END
    END AS precipitation
  FROM parsed
)"""

SUCCESSFUL_RESPONSES_SQL = "SELECT * FROM weather_responses WHERE status_code = 200"

WEATHER_JSON_FIELDS_SQL = f"""WITH {PARSED}
SELECT response_id, temperature, precipitation, reason IS NULL AS accepted FROM fields"""

WEATHER_JSON_INGEST_SQL = f"""WITH {PARSED}
SELECT response_id, location, date, temperature, precipitation, fetched_at
FROM fields WHERE reason IS NULL"""

WEATHER_RESPONSE_REJECTS_SQL = f"""WITH {PARSED}
SELECT response_id, location, date, fetched_at, reason FROM fields WHERE reason IS NOT NULL"""

DAILY = PARSED + """,
daily AS (
  SELECT location, date, temperature, precipitation, response_id, fetched_at
  FROM fields WHERE reason IS NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY location, date
                             ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

WEATHER_DAILY_SQL = f"WITH {DAILY} SELECT * FROM daily"

WEATHER_FETCH_STATUS_SUMMARY_SQL = f"""WITH {DAILY},
per_city AS (
  SELECT location,
         COUNT(DISTINCT date) AS requested_days,
         COUNT(DISTINCT response_id) AS responses,
         COUNT(DISTINCT CASE WHEN status_code = 200 THEN response_id END) AS ok_responses,
         COUNT(DISTINCT CASE WHEN status_code <> 200 THEN response_id END) AS failed_responses,
         COUNT(*) - COUNT(DISTINCT response_id) AS redelivered_rows
  FROM weather_responses GROUP BY location
), rej AS (
  SELECT location, COUNT(*) AS rejected_responses FROM fields
  WHERE reason IS NOT NULL GROUP BY location
), good AS (
  SELECT location, COUNT(*) AS days_with_weather FROM daily GROUP BY location
)
SELECT p.location, requested_days, responses, ok_responses, failed_responses,
       COALESCE(rejected_responses, 0) AS rejected_responses, redelivered_rows,
       COALESCE(days_with_weather, 0) AS days_with_weather,
       requested_days - COALESCE(days_with_weather, 0) AS days_without_weather
FROM per_city p LEFT JOIN rej USING (location) LEFT JOIN good USING (location)"""

EPOCH_SECONDS_SQL = """
SELECT DISTINCT date, CAST(epoch(CAST(date AS TIMESTAMP)) AS BIGINT) AS epoch_seconds
FROM weather_responses"""

DATE_STRINGS_SQL = """
SELECT DISTINCT date, strftime(date, '%Y-%m-%d') AS date_iso, strftime(date, '%Y%m%d') AS date_compact
FROM weather_responses"""

SPINE = """
spine AS (
  SELECT location, CAST(d AS DATE) AS date
  FROM (SELECT location, MIN(date) AS lo, MAX(date) AS hi FROM weather_responses GROUP BY 1),
       generate_series(lo, hi, INTERVAL 1 DAY) AS t(d)
)"""

DATE_SPINE_SQL = f"WITH {SPINE} SELECT * FROM spine"

WEATHER_REFETCH_PLAN_SQL = f"""WITH {DAILY}, {SPINE}
SELECT s.location, s.date, CAST(epoch(CAST(s.date AS TIMESTAMP)) AS BIGINT) AS request_epoch,
       strftime(s.date, '%Y-%m-%d') AS date_iso, strftime(s.date, '%Y%m%d') AS date_compact
FROM spine s LEFT JOIN daily d ON s.location = d.location AND s.date = d.date
WHERE d.date IS NULL"""
