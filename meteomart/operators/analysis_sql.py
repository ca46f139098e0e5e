"""DuckDB SQL stating what the history queries return, over tables registered
as views under their own names.  Tests compare the Spark jobs with these."""

CLEANED = """
cleaned AS (
  SELECT * FROM weather_sales
  WHERE temperature BETWEEN -50 AND 50
    AND precipitation >= 0 AND NOT isnan(precipitation)
    AND sales >= 0
)"""

OUTLIER_FILTER_SQL = f"WITH {CLEANED} SELECT * FROM cleaned"

PROCESSED = CLEANED + """,
processed AS (
  SELECT location, store, date, temperature, precipitation, sales,
         AVG(temperature) OVER w7 AS avg_temp_7days,
         SUM(precipitation) OVER w7 AS total_precip_7days,
         LAG(sales, 7) OVER w AS sales_7days_ago,
         CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
         CAST(month(date) AS INTEGER) AS month
  FROM cleaned
  WINDOW w AS (PARTITION BY location, store
               ORDER BY date ASC NULLS FIRST, temperature, precipitation, sales),
         w7 AS (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)"""

PROCESSED_WEATHER_SALES_SQL = f"WITH {PROCESSED} SELECT * FROM processed"

AVG_TEMP_7DAYS_SQL = f"""WITH {PROCESSED}
SELECT location, store, date, temperature, avg_temp_7days FROM processed"""

TOTAL_PRECIP_7DAYS_SQL = f"""WITH {PROCESSED}
SELECT location, store, date, precipitation, total_precip_7days FROM processed"""

SALES_7DAYS_AGO_SQL = f"""WITH {PROCESSED}
SELECT location, store, date, sales, sales_7days_ago FROM processed"""

DAY_OF_WEEK_SQL = """
SELECT DISTINCT date, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week
FROM weather_sales WHERE date IS NOT NULL"""

MONTH_OF_YEAR_SQL = """
SELECT DISTINCT date, CAST(month(date) AS INTEGER) AS month
FROM weather_sales WHERE date IS NOT NULL"""

VALIDATION_SUMMARY_SQL = f"""WITH {CLEANED}
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT date) AS unique_dates,
       AVG(temperature) AS avg_temperature, MAX(precipitation) AS max_precipitation,
       AVG(sales) AS avg_sales
FROM cleaned"""

VALIDATION_SUMMARY_BY_SERIES_SQL = f"""WITH {CLEANED}
SELECT location, store, COUNT(*) AS total_rows, COUNT(DISTINCT date) AS unique_dates,
       COUNT(date) - COUNT(DISTINCT date) AS duplicate_dates,
       AVG(temperature) AS avg_temperature, MAX(precipitation) AS max_precipitation,
       AVG(sales) AS avg_sales
FROM cleaned GROUP BY location, store"""

TWO_DECIMAL_TEXT_SQL = f"""WITH {CLEANED}
SELECT printf('%.2f', AVG(temperature)) AS avg_temperature_text,
       printf('%.2f', MAX(precipitation)) AS max_precipitation_text,
       printf('%.2f', AVG(sales)) AS avg_sales_text
FROM cleaned"""

CHRONOLOGICAL_ORDER_SQL = f"""WITH {CLEANED}
SELECT ROW_NUMBER() OVER (ORDER BY date ASC NULLS FIRST, location COLLATE "C", store COLLATE "C",
                          temperature, precipitation, sales) AS pos,
       location, store, date, temperature, precipitation, sales
FROM cleaned"""

DUPLICATE_SERIES_DATES_SQL = """
SELECT location, store, date, COUNT(*) AS rows,
       COUNT(DISTINCT (temperature, precipitation, sales)) AS distinct_values,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM weather_sales WHERE date IS NOT NULL
GROUP BY location, store, date HAVING COUNT(*) >= 2"""

SERIES_DATE_GAPS_SQL = """
WITH bounds AS (
  SELECT location, store, MIN(date) AS lo, MAX(date) AS hi
  FROM weather_sales WHERE date IS NOT NULL GROUP BY location, store
), days AS (
  SELECT location, store, CAST(d AS DATE) AS date
  FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) AS t(d)
)
SELECT d.location, d.store, d.date FROM days d
LEFT JOIN (SELECT DISTINCT location, store, date FROM weather_sales) h
  ON d.location = h.location AND d.store = h.store AND d.date = h.date
WHERE h.date IS NULL"""

MONTHLY_SALES_SQL = f"""WITH {CLEANED}
SELECT CAST(month(date) AS INTEGER) AS month, AVG(sales) AS avg_sales
FROM cleaned GROUP BY 1"""

MONTHLY_SALES_BY_LOCATION_SQL = f"""WITH {CLEANED}
SELECT location, CAST(month(date) AS INTEGER) AS month, AVG(sales) AS avg_sales
FROM cleaned GROUP BY 1, 2"""

MONTHLY_SALES_RANGE_SQL = f"""WITH {CLEANED}, monthly AS (
  SELECT month(date) AS month, AVG(sales) AS avg_sales FROM cleaned GROUP BY 1)
SELECT MIN(avg_sales) AS min_avg_sales, MAX(avg_sales) AS max_avg_sales FROM monthly"""

TEMP_SALES_CORRELATION_SQL = f"""WITH {CLEANED}
SELECT CASE WHEN COUNT(*) < 2 OR VAR_POP(temperature) = 0 OR VAR_POP(sales) = 0 THEN NULL
            ELSE CORR(temperature, sales) END AS temp_sales_corr
FROM cleaned"""

TEMP_SALES_CORRELATION_BY_SERIES_SQL = f"""WITH {CLEANED}
SELECT location, store, COUNT(*) AS rows,
       CASE WHEN COUNT(*) < 2 OR VAR_POP(temperature) = 0 OR VAR_POP(sales) = 0 THEN NULL
            ELSE CORR(temperature, sales) END AS temp_sales_corr
FROM cleaned GROUP BY location, store"""

TOP = CLEANED + """,
top AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY sales DESC, date ASC NULLS LAST, location COLLATE "C",
                                 store COLLATE "C", temperature, precipitation) AS INTEGER) AS rank,
         date, location, store, temperature, precipitation, sales
  FROM cleaned
  QUALIFY rank <= 10
)"""

TOP_SALES_DAYS_SQL = f"WITH {TOP} SELECT * FROM top"

BEST_SALES_DAY_SQL = f"WITH {TOP} SELECT date, location, store, sales FROM top WHERE rank = 1"

TOP_DAYS_WEATHER_SQL = f"""WITH {TOP}, b AS (
  SELECT MIN(precipitation) AS lo, MAX(precipitation) AS hi FROM top)
SELECT rank, date, temperature, precipitation, sales,
       CASE WHEN hi = lo THEN 20.0 ELSE 20 + 180 * (precipitation - lo) / (hi - lo) END
         AS point_size
FROM top, b"""

TOP_SALES_DAYS_BY_SERIES_SQL = f"""WITH {CLEANED}
SELECT location, store,
       CAST(ROW_NUMBER() OVER (PARTITION BY location, store
                               ORDER BY sales DESC, date ASC NULLS LAST,
                                        temperature, precipitation) AS INTEGER) AS rank,
       date, temperature, precipitation, sales
FROM cleaned QUALIFY rank <= 10"""

EDA_ANALYSIS_SQL = f"""WITH {TOP}
SELECT 'monthly_sales' AS analysis, CAST(month(date) AS INTEGER) AS item,
       CAST(NULL AS DATE) AS date, CAST(NULL AS VARCHAR) AS location,
       CAST(NULL AS VARCHAR) AS store, AVG(sales) AS value
FROM cleaned GROUP BY 2
UNION ALL
SELECT 'temp_sales_correlation', 1, NULL, NULL, NULL,
       CASE WHEN COUNT(*) < 2 OR VAR_POP(temperature) = 0 OR VAR_POP(sales) = 0 THEN NULL
            ELSE CORR(temperature, sales) END
FROM cleaned
UNION ALL
SELECT 'top_sales_days', rank, date, location, store, CAST(sales AS DOUBLE) FROM top"""

TRAINING_FRAME_SQL = f"""WITH {PROCESSED}
SELECT location, store, date, temperature, precipitation, avg_temp_7days, total_precip_7days,
       sales_7days_ago, day_of_week, month, sales
FROM processed WHERE date IS NOT NULL"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {PROCESSED}, frame AS (
  SELECT * FROM processed WHERE date IS NOT NULL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (
           ORDER BY md5('42|' || location || '|' || store || '|' || strftime(date, '%Y-%m-%d')
                        || '|' || CAST(sales AS VARCHAR)), temperature, precipitation) AS pos,
         COUNT(*) OVER () AS n
  FROM frame
)
SELECT location, store, date, temperature, precipitation, sales,
       CASE WHEN pos <= CEIL(n * 0.2) THEN 'test' ELSE 'train' END AS split
FROM ranked"""

SALES_BY_WEATHER_SQL = f"""WITH {CLEANED},
relative AS (
  SELECT *, AVG(sales) OVER (PARTITION BY location, store) AS store_mean FROM cleaned)
SELECT CAST(FLOOR(temperature / 5) * 5 AS INTEGER), precipitation > 0, COUNT(*), AVG(sales),
       AVG(sales / store_mean)
FROM relative WHERE store_mean > 0 GROUP BY ALL"""

HISTORY_REPAIR_SQL = """
SELECT location, store, date, temperature, precipitation, sales, loaded_at FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY location, store, date
    ORDER BY loaded_at DESC, sales DESC NULLS LAST, precipitation DESC NULLS LAST,
             temperature DESC NULLS LAST) AS place
  FROM weather_sales)
WHERE date IS NULL OR place = 1"""
