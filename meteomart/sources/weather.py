"""Stored replies of the daily weather service.

Each reply row holds the requested city and day, the HTTP status and the body
text.  A status-200 body is accepted when it is a JSON object whose ``main``
holds ``temp`` as a number or null; precipitation is ``rain["1h"]`` when the
``rain`` key is present and 0 when it is absent.  The body is parsed once into
a VARIANT, which keeps JSON null, a missing key and a string apart without
leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteomart.functions.compute import with_computed
from meteomart.operators.keys import one_per_key

# Spark type names that schema_of_variant reports for JSON numbers.
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"

# Reject reasons, in the order they are checked.
INVALID_JSON = "invalid_json"
BAD_TEMP = "bad_temp"
BAD_RAIN = "bad_rain"


def successful_responses(responses: DataFrame) -> DataFrame:
    """Replies with status exactly 200; all others are dropped silently."""
    return responses.where(F.col("status_code") == 200)


def _get(v: Column, path: str, type_name: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_name)


def _is_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMERIC_VARIANT), F.lit(False))


def whole_json(body: Column) -> Column:
    """The body's JSON value as a variant; NULL when other text follows it.

    The parser stops after one value, so the body is read as the first of two
    array elements.  The second and last one, a marker, shows that nothing stands between.
    """
    both = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"end of body"]')))
    ends = ((F.try_variant_get(both, "$[1]", "string") == "end of body")
            & F.try_variant_get(both, "$[2]", "variant").isNull())
    return F.when(ends, F.try_variant_get(both, "$[0]", "variant"))


def top_level(body: Column | str = "body") -> Column:
    """The body's ``main`` and ``rain`` members as variants.

    NULL when the body is not a JSON object.  A member that is absent is a
    SQL NULL, while a JSON ``null`` is a variant null, so the two stay apart.
    """
    body = F.col(body) if isinstance(body, str) else body
    return F.try_variant_get(whole_json(body), "$",
                             "struct<main: variant, rain: variant>")


def fields_of(top: Column) -> Column:
    """Struct of ``temperature``, ``precipitation`` and a reject ``reason``
    from :func:`top_level`; ``reason`` is NULL for an accepted body, and the
    two values are NULL for a rejected one."""
    temp = _get(top.getField("main"), "$.temp")
    temp_ok = temp.isNotNull() & (F.is_variant_null(temp) | _is_number(temp))
    rain = top.getField("rain")
    rain_1h = _get(rain, "$['1h']")
    rain_ok = rain.isNull() | _is_number(rain_1h)
    reason = (F.when(top.isNull(), F.lit(INVALID_JSON))
              .when(~temp_ok, F.lit(BAD_TEMP))
              .when(~rain_ok, F.lit(BAD_RAIN)))
    accepted = reason.isNull()
    temperature = F.when(accepted, _get(temp, "$", "double"))
    precipitation = (F.when(accepted & rain.isNull(), F.lit(0.0))
                     .when(accepted, _get(rain_1h, "$", "double")))
    return F.struct(temperature.alias("temperature"), precipitation.alias("precipitation"),
                    reason.alias("reason"))


def parse_bodies(replies: DataFrame, body: str = "body") -> DataFrame:
    """``replies`` plus ``temperature``, ``precipitation`` and ``reason`` (see
    :func:`fields_of`); each body is parsed once."""
    with_top = with_computed(replies, _top=top_level(body))
    parsed = with_computed(with_top, _parsed=fields_of(F.col("_top")))
    return parsed.select("*", "_parsed.*").drop("_top", "_parsed")


def ok_replies(responses: DataFrame) -> DataFrame:
    """Status-200 replies, one row per response_id, with the parsed body.

    Bodies are parsed in the scan's tasks and dropped right after, so the
    shuffle that keeps one row per response_id carries only the typed values.
    Rows sharing a response_id are redelivered copies, so any one stands for
    all; the choice is made map-side before the shuffle.
    """
    parsed = parse_bodies(successful_responses(responses)).drop("body")
    return one_per_key(parsed, ["response_id"])


def weather_json_fields(responses: DataFrame) -> DataFrame:
    """Per status-200 response: the two values and whether the body was accepted."""
    return ok_replies(responses).select(
        "response_id", "temperature", "precipitation",
        F.col("reason").isNull().alias("accepted"))


def weather_json_ingest(responses: DataFrame) -> DataFrame:
    """One (location, date, temperature, precipitation) row per accepted reply.

    ``date`` is the requested day, never the body's own timestamp.
    """
    return (ok_replies(responses).where(F.col("reason").isNull())
            .select("response_id", "location", "date", "temperature", "precipitation",
                    "fetched_at"))


def weather_response_rejects(responses: DataFrame) -> DataFrame:
    """Quarantine: status-200 replies whose body cannot be read, with the reason."""
    return (ok_replies(responses).where(F.col("reason").isNotNull())
            .select("response_id", "location", "date", "fetched_at", "reason"))


def latest_weather(accepted: DataFrame) -> DataFrame:
    """One row per (location, date): the reply with the greatest fetched_at,
    ties to the greater response_id.

    ``max`` over a struct compares field by field, so this is an ordinary
    aggregate with a partial step per task (sort-based, since the buffer is
    a struct); retries of a hot city are reduced before they are shuffled.
    """
    best = F.max(F.struct("fetched_at", "response_id", "temperature", "precipitation"))
    return (accepted.groupBy("location", "date").agg(best.alias("_b"))
            .select("location", "date", "_b.temperature", "_b.precipitation",
                    "_b.response_id", "_b.fetched_at"))


def weather_daily(responses: DataFrame) -> DataFrame:
    return latest_weather(weather_json_ingest(responses))


def fetch_status_summary(responses: DataFrame) -> DataFrame:
    """Per city: requests, failures, rejected bodies, redeliveries and days
    with and without usable weather.

    Bodies are parsed once; one aggregate per response id then carries
    everything the counts need, including the accepted values that decide
    which days have usable weather.
    """
    ok = F.col("status_code") == 200
    parsed = with_computed(responses, _top=F.when(ok, top_level("body")))
    fields = fields_of(F.col("_top"))
    per_reply = (with_computed(parsed, reason=F.when(ok, fields.getField("reason")),
                               temperature=fields.getField("temperature"),
                               precipitation=fields.getField("precipitation"))
                 .groupBy("response_id").agg(
                     F.first("location").alias("location"), F.first("date").alias("date"),
                     F.first("status_code").alias("status_code"),
                     F.first("fetched_at").alias("fetched_at"),
                     F.first("reason").alias("reason"),
                     F.first("temperature").alias("temperature"),
                     F.first("precipitation").alias("precipitation"),
                     F.count(F.lit(1)).alias("copies")))
    is_ok = F.col("status_code") == 200
    replies = per_reply.groupBy("location").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(is_ok, 1)).alias("ok_responses"),
        F.count(F.when(~is_ok, 1)).alias("failed_responses"),
        F.count(F.when(is_ok & F.col("reason").isNotNull(), 1)).alias("rejected_responses"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered_rows"))
    requested = (responses.select("location", "date").distinct()
                 .groupBy("location").agg(F.count(F.lit(1)).alias("requested_days")))
    accepted = per_reply.where(is_ok & F.col("reason").isNull())
    with_weather = (accepted.select("location", "date").distinct()
                    .groupBy("location").agg(F.count(F.lit(1)).alias("days_with_weather")))
    out = (requested.join(replies, "location", "left")
           .join(with_weather, "location", "left")
           .fillna(0, ["days_with_weather"]))
    return out.select(
        "location", "requested_days", "responses", "ok_responses", "failed_responses",
        "rejected_responses", "redelivered_rows", "days_with_weather",
        (F.col("requested_days") - F.col("days_with_weather")).alias("days_without_weather"))
