"""Rule checks that list every violating row with all the rules it breaks.

Duplicate checks count rows per key with a grouped aggregate (map-side partial
counts, so a hot key costs one small row per task) and join the counts back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.text import parse_count


def reasons_array(rules: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names of the rules whose condition is true."""
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])))


def _dup_count(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    counts = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(name))
    return df.join(counts, keys, "left")


def _gt(c: Column, n: int) -> Column:
    return F.coalesce(c > n, F.lit(False))


def _neg(*cols: str) -> Column:
    out = None
    for c in cols:
        n = F.coalesce(F.col(c) < 0, F.lit(False))
        out = n if out is None else out | n
    return out


def validate_bars(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Bars rows breaking the table rules, with the sorted rule names."""
    b = _dup_count(bars, ["date", "symbol"], "_n")
    known = listings.where(F.col("symbol").isNotNull()).select(F.col("symbol").alias("_known")).distinct()
    b = b.join(known, b["symbol"] == known["_known"], "left")
    v = reasons_array([
        ("null_key", F.col("date").isNull() | F.col("symbol").isNull()),
        ("symbol_too_long", _gt(F.length("symbol"), 10)),
        ("negative_value", _neg("open", "high", "low", "close", "volume")),
        ("duplicate_key", _gt(F.col("_n"), 1)),
        ("unknown_symbol", F.col("symbol").isNotNull() & F.col("_known").isNull()),
    ])
    return b.select("date", "symbol", v.alias("violations")).where(F.size("violations") > 0)


def validate_listings(listings: DataFrame) -> DataFrame:
    """Listings rows breaking key or length rules; lengths count characters."""
    b = _dup_count(listings, ["symbol"], "_n")
    v = reasons_array([
        ("null_key", F.col("symbol").isNull()),
        ("duplicate_key", _gt(F.col("_n"), 1)),
        ("symbol_too_long", _gt(F.char_length("symbol"), 10)),
        ("name_too_long", _gt(F.char_length("name"), 100)),
        ("gics_too_long", _gt(F.char_length("gics"), 50)),
    ])
    return b.select("symbol", "name", v.alias("violations")).where(F.size("violations") > 0)


PREDICTION_KEY = ["date", "config", "symbol", "n_days_backward", "n_days_forward"]


def validate_predictions(log: DataFrame) -> DataFrame:
    """Prediction log rows breaking null, uniqueness, length or day-count rules."""
    b = _dup_count(log, ["id"], "_nid")
    b = _dup_count(b, PREDICTION_KEY, "_nkey")
    v = reasons_array([
        ("null_field", F.col("id").isNull() | F.col("date").isNull() | F.col("config").isNull()
         | F.col("value").isNull()),
        ("duplicate_id", _gt(F.col("_nid"), 1)),
        ("symbol_too_long", _gt(F.char_length("symbol"), 10)),
        ("bad_backward", F.coalesce(F.col("n_days_backward") <= 0, F.lit(False))),
        ("bad_forward", F.coalesce(F.col("n_days_forward") <= 0, F.lit(False))),
        ("duplicate_key", _gt(F.col("_nkey"), 1)),
    ])
    return b.select("id", v.alias("violations")).where(F.size("violations") > 0)


DEFAULT_BACKWARD = 100
DEFAULT_FORWARD = 5


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with parsed day counts (defaults 100 and 5) and a status.

    ``status``: ``no_symbol`` (null or empty symbol), ``bad_backward``,
    ``bad_forward`` or ``ok``, first match wins.  Copies of a request count once.
    """
    r = requests.dropDuplicates(["request_id"])
    back = F.when(F.col("backward").isNull(), F.lit(DEFAULT_BACKWARD)).otherwise(parse_count(F.col("backward")))
    fwd = F.when(F.col("forward").isNull(), F.lit(DEFAULT_FORWARD)).otherwise(parse_count(F.col("forward")))
    back = F.when(back > 0, back)
    fwd = F.when(fwd > 0, fwd)
    r = r.select("request_id", "received_at", "symbol", back.cast("int").alias("n_days_backward"),
                 fwd.cast("int").alias("n_days_forward"))
    status = (F.when(F.col("symbol").isNull() | (F.col("symbol") == ""), "no_symbol")
              .when(F.col("n_days_backward").isNull(), "bad_backward")
              .when(F.col("n_days_forward").isNull(), "bad_forward")
              .otherwise("ok"))
    return r.withColumn("status", status)
