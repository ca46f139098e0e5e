"""Text expressions: CSV fields, integer text and two-decimal rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field per match, each preceded by its comma (the line is given a
# leading comma): a double-quoted field, in which a doubled quote stands for
# one quote, or any run of characters up to the next comma.  Every match
# consumes a comma, so empty fields at the start, middle or end are kept.
# Possessive repeats keep the matcher from recursing over long fields.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'

# Optional sign and 1 to 18 digits, with white space around them: every such text fits a BIGINT.
# \z is the end of the text, while $ also matches before a last line break.
INTEGER_TEXT_PATTERN = r"^[ \t\n\x0B\f\r]*+[+-]?[0-9]{1,18}[ \t\n\x0B\f\r]*+\z"

# Decimal number with an optional exponent; no NaN, infinity, hex or type suffix.
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Strict ISO day text with white space around it; the calendar check is done by parsing.
ISO_DATE_PATTERN = r"^[ \t\n\x0B\f\r]*+[0-9]{4}-[0-9]{2}-[0-9]{2}[ \t\n\x0B\f\r]*+\z"


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line into its raw fields (quotes still in place)."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), col), F.lit(CSV_FIELD_PATTERN), F.lit(1))


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def unquoted_fields(line: Column | str) -> Column:
    """The line's fields without their quotes; a line that holds no quote is just cut at its commas."""
    col = F.col(line) if isinstance(line, str) else line
    return F.when(F.contains(col, F.lit('"')), F.transform(csv_fields(col), unquote)).otherwise(
        F.split(col, ",", -1))


# Characters trimmed from field ends: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(text: Column) -> Column:
    """Trim white space (spaces, tabs, line breaks) at both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    return F.coalesce(strip_ws(text) == "", F.lit(True))


def integer_or_null(text: Column) -> Column:
    """Text as BIGINT when, white space around it aside, it is 1-18 digits with an optional sign, else NULL.

    Casts skip that white space by themselves.
    """
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("bigint"))


def iso_date_or_null(text: Column) -> Column:
    """Text as DATE when, white space around it aside, it is a valid ``yyyy-MM-dd`` day, else NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def number_or_null(text: Column) -> Column:
    """Trimmed text as DOUBLE when it reads as a number, else NULL."""
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(NUMBER_TEXT_PATTERN), trimmed.try_cast("double"))


def two_decimal_text(value: Column | str) -> Column:
    """Fixed-point text with two decimals, no grouping, halves to even.

    Rounding works on the exact binary value of the double, so 2.675 gives
    '2.67'; a small negative value gives '-0.00'.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.call_function("format_number", col.cast("double"), F.lit("0.00"))
