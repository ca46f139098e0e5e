"""DuckDB SQL stating what the station-reply queries return."""

OBSERVATIONS = """
recs AS (
  SELECT request_id, location, fetched_at, i AS idx,
         json_extract(body, '$.records[' || i || ']') AS rec
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.records') AS BIGINT))) AS i
        FROM station_responses
        WHERE status_code = 200 AND start_date <= end_date AND json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_type(body, '$.records') = 'ARRAY')
), typed AS (
  SELECT request_id, location, fetched_at, idx,
         CASE WHEN regexp_full_match(json_extract_string(rec, '$.day'), '[0-9]{8}')
              THEN CAST(try_strptime(json_extract_string(rec, '$.day'), '%Y%m%d') AS DATE) END
           AS day,
         TRY_CAST(trim(json_extract_string(rec, '$.temp'), ' \t\n\r') AS DOUBLE) AS temperature,
         TRY_CAST(trim(json_extract_string(rec, '$.rain'), ' \t\n\r') AS DOUBLE) AS precipitation
  FROM recs WHERE json_type(rec) = 'OBJECT'
), observations AS (
  SELECT request_id, location, day, temperature, precipitation, fetched_at FROM typed
  WHERE day IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY request_id, day ORDER BY idx DESC) = 1
), daily AS (
  SELECT location, day, temperature, precipitation, request_id FROM observations
  QUALIFY ROW_NUMBER() OVER (PARTITION BY location, day
                             ORDER BY fetched_at DESC, request_id DESC) = 1
)"""

OBSERVATION_ENVELOPE_SQL = """
SELECT request_id, location, start_date, end_date, status_code,
       CASE WHEN status_code < 400 THEN body END AS observation
FROM station_responses"""

STATION_OBSERVATION_INGEST_SQL = f"WITH {OBSERVATIONS} SELECT * FROM observations"

STATION_DAILY_OBSERVATIONS_SQL = f"WITH {OBSERVATIONS} SELECT * FROM daily"

STATION_DATE_RANGE_SQL = f"""WITH {OBSERVATIONS}
SELECT * FROM daily WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'"""

TRAILING_DAYS_SQL = f"""WITH {OBSERVATIONS}
SELECT * FROM daily WHERE day BETWEEN DATE '2024-12-31' - INTERVAL 30 DAY AND DATE '2024-12-31'"""
