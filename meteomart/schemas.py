"""Declared schemas of the stored inputs and of the tables the jobs write.

Reading with a declared schema keeps a job independent of what a folder
happens to contain and lets the Parquet reader prune columns by name.
"""

from pyspark.sql import types as T

WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

STATION_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SALES_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_time", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SALES_ARCHIVES = T.StructType([
    T.StructField("archive_name", T.StringType()),
    T.StructField("archived_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

WEATHER_SALES = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("sales", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PROCESSED_WEATHER_SALES = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("sales", T.LongType()),
    T.StructField("avg_temp_7days", T.DoubleType()),
    T.StructField("total_precip_7days", T.DoubleType()),
    T.StructField("sales_7days_ago", T.LongType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

INPUT_SCHEMAS = {
    "weather_responses": WEATHER_RESPONSES,
    "station_responses": STATION_RESPONSES,
    "sales_csv_lines": SALES_CSV_LINES,
    "sales_archives": SALES_ARCHIVES,
    "weather_sales": WEATHER_SALES,
}

SERIES_KEYS = ("location", "store")
