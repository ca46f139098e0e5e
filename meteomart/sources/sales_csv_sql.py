"""DuckDB SQL stating what the sales-export queries return."""

CLASSIFIED = r"""
headers AS (
  SELECT file_name, FIRST(line) AS header FROM sales_csv_lines WHERE line_no = 1 GROUP BY 1
), header_names AS (
  SELECT file_name, header,
         list_transform(regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: regexp_replace(
                  CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                       THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END,
                  '^\s+|\s+$', '', 'g')) AS names
  FROM headers
), data AS (
  SELECT l.*, h.names,
         list_transform(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                     THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END)
           AS fields
  FROM sales_csv_lines l LEFT JOIN header_names h USING (file_name)
  WHERE l.line_no > 1
), picked AS (
  SELECT *,
    regexp_full_match(line, '\s*') AS blank,
    COALESCE(list_contains(names, 'date') AND list_contains(names, 'sales')
             AND list_contains(names, 'store') AND list_contains(names, 'location'), FALSE)
      AS has_all,
    len(fields) = len(names) AS count_ok,
    regexp_replace(fields[list_position(names, 'date')], '^\s+|\s+$', '', 'g') AS date_text,
    fields[list_position(names, 'sales')] AS sales_text,
    regexp_replace(fields[list_position(names, 'store')], '^\s+|\s+$', '', 'g') AS store,
    regexp_replace(fields[list_position(names, 'location')], '^\s+|\s+$', '', 'g') AS location
  FROM data
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN regexp_full_match(regexp_replace(sales_text, '^\s+|\s+$', '', 'g'),
                                '[+-]?[0-9]{1,18}')
         THEN CAST(ltrim(regexp_replace(sales_text, '^\s+|\s+$', '', 'g'), '+') AS BIGINT)
    END AS sales
  FROM picked
), classified AS (
  SELECT *,
    CASE WHEN blank THEN NULL
         WHEN NOT has_all THEN 'missing_column'
         WHEN NOT count_ok THEN 'field_count'
         WHEN date IS NULL THEN 'bad_date'
         WHEN sales IS NULL THEN 'bad_sales' END AS reason
  FROM typed
)"""

SALES_CSV_INGEST_SQL = f"""WITH {CLASSIFIED}
SELECT file_name, line_no, location, store, date, sales, file_time
FROM classified WHERE NOT blank AND reason IS NULL"""

SALES_CSV_REJECTS_SQL = f"""WITH {CLASSIFIED}
SELECT file_name, line_no, line, reason FROM classified WHERE NOT blank AND reason IS NOT NULL"""

PARSE_SALES_SQL = f"""WITH {CLASSIFIED}
SELECT file_name, line_no, sales_text, sales FROM classified
WHERE NOT blank AND list_contains(names, 'sales') AND count_ok"""

DAILY_SALES = CLASSIFIED + """,
sales_daily AS (
  SELECT location, store, date, sales, file_name, file_time
  FROM classified WHERE NOT blank AND reason IS NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY location, store, date
                             ORDER BY file_time DESC, file_name DESC, line_no DESC) = 1
)"""

SALES_DAILY_SQL = f"WITH {DAILY_SALES} SELECT * FROM sales_daily"

SALES_FILE_HEADER_CHECK_SQL = f"""WITH {CLASSIFIED},
files AS (SELECT file_name, MAX(file_time) AS file_time FROM sales_csv_lines GROUP BY 1),
counts AS (
  SELECT file_name, COUNT(*) AS data_lines,
         COUNT(*) FILTER (WHERE blank) AS blank_lines,
         COUNT(*) FILTER (WHERE NOT blank AND reason IS NULL) AS accepted_lines,
         COUNT(*) FILTER (WHERE NOT blank AND reason IS NOT NULL) AS rejected_lines
  FROM classified GROUP BY 1
)
SELECT f.file_name, f.file_time, h.header,
       COALESCE(list_contains(h.names, 'date') AND list_contains(h.names, 'sales')
                AND list_contains(h.names, 'store') AND list_contains(h.names, 'location'),
                FALSE) AS has_required,
       COALESCE(data_lines, 0) AS data_lines, COALESCE(blank_lines, 0) AS blank_lines,
       COALESCE(accepted_lines, 0) AS accepted_lines, COALESCE(rejected_lines, 0) AS rejected_lines
FROM files f LEFT JOIN header_names h USING (file_name) LEFT JOIN counts c USING (file_name)"""
