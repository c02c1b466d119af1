"""Landed quote payloads: classification and flattening of the JSON bodies into typed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.text import parse_decimal, parse_iso_date, parse_whole

SERIES_KEY = "Time Series (Daily)"
THROTTLED_KEY = "Information"
UNKNOWN_KEY = "Error Message"
# Field names of one day in a payload's daily series.
OPEN_FIELD, HIGH_FIELD, LOW_FIELD, CLOSE_FIELD, ADJUSTED_FIELD, VOLUME_FIELD = (
    "1. open", "2. high", "3. low", "4. close", "5. adjusted close", "6. volume")


def parsed(payloads: DataFrame) -> DataFrame:
    """Add the top-level keys (``_keys``) and the daily series (``_series``), a map of raw JSON text per day.

    The body is parsed as the only element of an array, so text before or after the
    object makes it invalid; invalid JSON, or JSON that is not an object, gives null
    keys.  A series that is not an object gives a null series.
    """
    schema = f"array<struct<`{SERIES_KEY}`:map<string,string>>>"
    only = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), schema, {"allowSingleQuotes": "false"})
    rows = payloads.withColumn("_rows", only)
    valid = (F.size("_rows") == 1) & F.get("_rows", F.lit(0)).isNotNull()
    return (rows.withColumn("_keys", F.when(valid, F.json_object_keys("body")))
            .withColumn("_series", F.get("_rows", F.lit(0))[SERIES_KEY]).drop("_rows"))


def classify(payloads: DataFrame) -> DataFrame:
    """Add ``status`` (missing, malformed, throttled, unknown, ok) and ``n_entries``.

    Rules in order: a null body is missing; a body that is not a JSON object is
    malformed; a top-level ``Information`` key means throttled, then a top-level
    ``Error Message`` key means an unknown symbol; a body without a daily-series
    object is malformed.
    """
    p = parsed(payloads)
    status = (F.when(F.col("body").isNull(), "missing")
              .when(F.col("_keys").isNull(), "malformed")
              .when(F.array_contains("_keys", THROTTLED_KEY), "throttled")
              .when(F.array_contains("_keys", UNKNOWN_KEY), "unknown")
              .when(F.col("_series").isNull(), "malformed")
              .otherwise("ok"))
    out = p.withColumn("status", status)
    out = out.withColumn("n_entries", F.when(F.col("status") == "ok", F.size("_series")).otherwise(0).cast("int"))
    return out.drop("_keys")


def days(payloads: DataFrame) -> DataFrame:
    """One row per (payload, date) of every ``ok`` payload, with the day's fields as texts in the map ``f``.

    Keys are stripped and must parse as ``yyyy-MM-dd``; when two keys give one date the key that sorts first wins.
    """
    ok = classify(payloads).where(F.col("status") == "ok")
    e = ok.select("payload_id", "fetched_at", "symbol", F.explode("_series").alias("key", "day"))
    e = e.withColumn("date", parse_iso_date(F.col("key"))).where(F.col("date").isNotNull())
    g = e.groupBy("payload_id", "fetched_at", "symbol", "date").agg(F.min_by("day", "key").alias("day"))
    return g.withColumn("f", F.from_json("day", "map<string,string>")).drop("day")


def adjustment_steps(payloads: DataFrame) -> DataFrame:
    """(symbol, date, step): how the ratio of adjusted close to close changed from the day before, by the newest payload that tells.

    Days without both prices above zero are passed over.
    """
    close, adjusted = (parse_decimal(F.col("f")[field], "double") for field in (CLOSE_FIELD, ADJUSTED_FIELD))
    ratios = (days(payloads).withColumn("ratio", F.when((close > 0) & (adjusted > 0), adjusted / close)).where("ratio is not null"))
    before = F.lag("ratio").over(Window.partitionBy("payload_id", "fetched_at", "symbol").orderBy("date"))
    steps = ratios.withColumn("step", before / F.col("ratio")).where("step is not null")
    return steps.groupBy("symbol", "date").agg(F.max_by("step", F.struct("fetched_at", "payload_id")).alias("step"))


def flatten(payloads: DataFrame) -> DataFrame:
    """One typed bar per (payload, date) of every ``ok`` payload.

    The symbol is the requested one, not the one inside the body.  Keys are
    stripped and must parse as ``yyyy-MM-dd``; when two keys give one date the
    key that sorts first wins.  Prices are decimal(15,6); volume is truncated to
    a whole number; a missing or non-numeric field is null.
    """
    ok = classify(payloads).where(F.col("status") == "ok")
    e = ok.select("payload_id", "fetched_at", "symbol", F.explode("_series").alias("key", "day"))
    e = e.select("payload_id", "fetched_at", "symbol", "key", parse_iso_date(F.col("key")).alias("date"),
                 F.from_json(F.col("day"), "map<string,string>").alias("f")).where(F.col("date").isNotNull())
    e = e.select("payload_id", "fetched_at", "symbol", "key", "date",
                 parse_decimal(F.col("f")[OPEN_FIELD]).alias("open"),
                 parse_decimal(F.col("f")[HIGH_FIELD]).alias("high"),
                 parse_decimal(F.col("f")[LOW_FIELD]).alias("low"),
                 parse_decimal(F.col("f")[CLOSE_FIELD]).alias("close"),
                 parse_whole(F.col("f")[VOLUME_FIELD]).alias("volume"))
    vals = F.struct("open", "high", "low", "close", "volume")
    g = e.groupBy("payload_id", "fetched_at", "symbol", "date").agg(F.min_by(vals, F.col("key")).alias("v"))
    return g.select("payload_id", "fetched_at", "symbol", "date", "v.open", "v.high", "v.low", "v.close",
                    "v.volume")
