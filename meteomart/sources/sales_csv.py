"""Store sales exports stored line by line.

Each file's line 1 is its header; columns bind by header name, so the four
layouts in use (and any future order) parse the same way.  Every data line is
classified exactly once as blank (skipped), accepted or rejected with the
first failing reason, in a single pass that stays inside the JVM: the line is
split with a CSV field pattern and each field is unquoted with a
higher-order ``transform``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteomart.functions.compute import with_computed
from meteomart.functions.text import (integer_or_null, is_blank, iso_date_or_null, strip_ws,
                                      unquoted_fields)

# Columns a sales file must name in its header.
REQUIRED_COLUMNS = ("date", "sales", "store", "location")

# Line classes and reject reasons, in the order they are checked.
BLANK = "blank"
ACCEPTED = "accepted"
REJECTED = "rejected"
MISSING_COLUMN = "missing_column"
FIELD_COUNT = "field_count"
BAD_DATE = "bad_date"
BAD_SALES = "bad_sales"


def file_headers(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """One row per file with its header text and trimmed column names."""
    return (lines.where(F.col("line_no") == 1)
            .groupBy(file_col).agg(F.first("line").alias("header"))
            .withColumn("header_names", names_of("header")))


def names_of(header: str) -> Column:
    return F.transform(unquoted_fields(header), strip_ws)


def _header_layout(lines: DataFrame, file_col: str) -> DataFrame:
    """Per file: how many columns its header names, and the place of each required one (0 if it isn't named)."""
    names = F.col("header_names")
    return file_headers(lines, file_col).select(
        file_col, F.size(names).alias("_columns"),
        *[F.array_position(names, c).cast("int").alias(f"_{c}_at") for c in REQUIRED_COLUMNS])


def _field(name: str) -> Column:
    at = F.col(f"_{name}_at")
    return F.when(at > 0, F.try_element_at(F.col("_fields"), at))


def classify_lines(lines: DataFrame, file_col: str = "file_name",
                   time_col: str = "file_time") -> DataFrame:
    """Every data line (line_no > 1) with its class, reason and typed values.

    Output columns: file, line_no, line, file time, ``status`` (blank,
    accepted or rejected), ``reason``, ``sales_text`` and, for accepted
    lines, ``location``, ``store``, ``date`` and ``sales``.

    The header side holds one row per file; the join is planned by AQE, which
    broadcasts it when the measured side is small and shuffles on the file
    name otherwise.  Column places are found once per file; the line is split
    once and each field is parsed once.
    """
    data = lines.where(F.col("line_no") > 1)
    joined = data.join(_header_layout(lines, file_col), file_col, "left")
    split = with_computed(joined, _fields=unquoted_fields("line"))
    named = [F.coalesce(F.col(f"_{c}_at") > 0, F.lit(False)) for c in REQUIRED_COLUMNS]
    typed = with_computed(
        split,
        blank=is_blank(F.col("line")),
        has_all=reduce(and_, named),
        count_ok=F.size("_fields") == F.col("_columns"),
        has_sales=named[REQUIRED_COLUMNS.index("sales")],
        sales_text=_field("sales"),
        date=iso_date_or_null(_field("date")),
        sales=integer_or_null(_field("sales")),
        location=strip_ws(_field("location")),
        store=strip_ws(_field("store")),
    )
    blank, count_ok = F.col("blank"), F.col("count_ok")
    reason = (F.when(~F.col("has_all"), F.lit(MISSING_COLUMN))
              .when(~count_ok, F.lit(FIELD_COUNT))
              .when(F.col("date").isNull(), F.lit(BAD_DATE))
              .when(F.col("sales").isNull(), F.lit(BAD_SALES)))
    status = (F.when(blank, F.lit(BLANK)).when(reason.isNull(), F.lit(ACCEPTED))
              .otherwise(F.lit(REJECTED)))
    accepted = status == ACCEPTED
    return typed.select(
        file_col, "line_no", "line", time_col,
        F.when(~blank, reason).alias("reason"),
        status.alias("status"),
        F.when(~blank & F.col("has_sales") & count_ok, F.col("sales_text")).alias("sales_text"),
        *[F.when(accepted, F.col(c)).alias(c) for c in ("location", "store", "date", "sales")],
    )


def rows_to_keep(classified: DataFrame) -> DataFrame:
    """What :func:`accepted_rows` and :func:`rejected_rows` read, for callers that keep classified lines for both.

    The text of a line, most of its size, stays with rejected lines only.
    """
    rejected = F.col("status") == REJECTED
    return (classified.where(F.col("status") != BLANK).drop("sales_text")
            .withColumn("line", F.when(rejected, F.col("line"))))


def accepted_rows(classified: DataFrame, file_col: str = "file_name",
                  time_col: str = "file_time") -> DataFrame:
    return (classified.where(F.col("status") == ACCEPTED)
            .select(file_col, "line_no", "location", "store", "date", "sales", time_col))


def rejected_rows(classified: DataFrame, file_col: str = "file_name") -> DataFrame:
    return (classified.where(F.col("status") == REJECTED)
            .select(file_col, "line_no", "line", "reason"))


def sales_csv_ingest(lines: DataFrame) -> DataFrame:
    """Accepted data lines as typed rows, bound to their header by name."""
    return accepted_rows(classify_lines(lines))


def sales_csv_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: non-blank data lines that cannot be read, first reason first."""
    return rejected_rows(classify_lines(lines))


def parse_sales(lines: DataFrame) -> DataFrame:
    """The raw sales field of every readable data line and its integer value.

    Lines of files without a sales column, or whose field count differs from
    the header's, have no sales field and give no row.
    """
    classified = classify_lines(lines)
    return (classified.where(F.col("sales_text").isNotNull())
            .select("file_name", "line_no", "sales_text",
                    integer_or_null(F.col("sales_text")).alias("sales")))


def latest_sales(accepted: DataFrame, file_col: str = "file_name",
                 time_col: str = "file_time") -> DataFrame:
    """One row per (location, store, date): the line of the latest file
    (greatest file time, then file name, then line number).

    The choice is a partial-then-final aggregate, so repeated copies of a
    store-day (re-issued files, repeated lines) are reduced in each task
    before the shuffle, however hot the key.
    """
    best = F.max(F.struct(F.col(time_col).alias("file_time"), F.col(file_col).alias("file_name"),
                          "line_no", "sales"))
    return (accepted.groupBy("location", "store", "date").agg(best.alias("_b"))
            .select("location", "store", "date", "_b.sales", "_b.file_name", "_b.file_time"))


def sales_daily(lines: DataFrame) -> DataFrame:
    return latest_sales(sales_csv_ingest(lines))


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: header, whether it names the required columns, and how many
    data lines were accepted, rejected or skipped as blank."""
    classified = classify_lines(lines)
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("status") == BLANK, 1)).alias("blank_lines"),
        F.count(F.when(F.col("status") == ACCEPTED, 1)).alias("accepted_lines"),
        F.count(F.when(F.col("status") == REJECTED, 1)).alias("rejected_lines"))
    files = lines.groupBy("file_name").agg(F.max("file_time").alias("file_time"))
    headers = file_headers(lines)
    has_all = F.coalesce(
        F.forall(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]),
                 lambda c: F.array_contains(F.col("header_names"), c)), F.lit(False))
    zero = F.lit(0).cast("bigint")
    return (files.join(headers, "file_name", "left").join(counts, "file_name", "left")
            .select("file_name", "file_time", "header", has_all.alias("has_required"),
                    *[F.coalesce(c, zero).alias(c) for c in
                      ("data_lines", "blank_lines", "accepted_lines", "rejected_lines")]))
