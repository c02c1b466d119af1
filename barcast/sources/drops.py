"""Vendor bar files: typing raw text lines, the quarantine rules, and CSV reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.functions.text import parse_decimal, parse_iso_date, parse_whole, strip_ws
from barcast.operators.validate import reasons_array

RAW_LINE_COLUMNS = ["date", "symbol", "open", "high", "low", "close", "volume"]
CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_LINE_COLUMNS])
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def typed_values(prefix_cols: list[str]) -> list[Column]:
    """Typed date, symbol and values from text columns of the same names."""
    return [*[F.col(c) for c in prefix_cols],
            parse_iso_date(F.col("date")).alias("date"),
            strip_ws(F.col("symbol")).alias("symbol"),
            *[parse_decimal(F.col(c)).alias(c) for c in ["open", "high", "low", "close"]],
            parse_whole(F.col("volume")).alias("volume")]


def type_lines(lines: DataFrame) -> DataFrame:
    """Distinct (drop_id, line_no) lines with typed values; repeated copies count once."""
    d = lines.dropDuplicates(["drop_id", "line_no"])
    return d.select(*typed_values(["drop_id", "line_no", "received_at"]))


def negative(*cols: str) -> Column:
    cond = None
    for c in cols:
        n = F.coalesce(F.col(c) < 0, F.lit(False))
        cond = n if cond is None else cond | n
    return cond


def check_lines(typed: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted names of every rule the line breaks (empty when valid).

    A conflict is a (drop, date, symbol) whose lines differ in typed values.  Each
    task sums up its lines per key first, and only keys in conflict meet the lines
    again, so lines without a full key, however many, are never brought together.
    """
    vals, key = F.struct(*VALUE_COLUMNS), ["drop_id", "date", "symbol"]
    conflicts = (typed.where(F.col("date").isNotNull() & F.col("symbol").isNotNull()).groupBy(*key)
                 .agg(F.min(vals).alias("_lo"), F.max(vals).alias("_hi")).where(~F.col("_lo").eqNullSafe(F.col("_hi")))
                 .select(*key, F.lit(True).alias("_conflict")))
    t = typed.join(conflicts, key, "left").select(*typed.columns, "_conflict")
    known = listed_symbols.select(F.col("symbol").alias("_known")).distinct()
    t = t.join(known, t["symbol"] == known["_known"], "left")
    reasons = reasons_array([
        ("bad_date", F.col("date").isNull()),
        ("unknown_symbol", F.col("_known").isNull()),
        ("symbol_too_long", F.coalesce(F.length("symbol") > 10, F.lit(False))),
        ("negative_value", negative(*VALUE_COLUMNS)),
        ("conflicting_duplicate", F.col("_conflict").isNotNull()),
    ])
    return t.withColumn("reasons", reasons).drop("_conflict", "_known")


def read_bar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV bar files (header, several symbols per file) under a declared all-text schema.

    Fields are typed afterwards so that a field that does not parse becomes null
    instead of failing the read.  Partition folders in ``path`` become columns.
    """
    raw = (spark.read.schema(CSV_SCHEMA).option("header", True).option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    extra = [c for c in raw.columns if c not in RAW_LINE_COLUMNS]
    return raw.select(*typed_values(extra))
