"""Readers for the market-data tables stored as Parquet under one root folder.

Each reader selects the declared columns explicitly so that Catalyst prunes the
scan to them; filters applied later by callers are pushed into the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE = T.DecimalType(15, 6)

BARS_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("volume", T.LongType()),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("gics", T.StringType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("config", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("n_days_backward", T.IntegerType()),
    T.StructField("n_days_forward", T.IntegerType()),
    T.StructField("value", T.ArrayType(T.DoubleType())),
])

BAR_DROPS_SCHEMA = T.StructType([
    T.StructField("drop_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
] + [T.StructField(c, T.StringType()) for c in
     ["date", "symbol", "open", "high", "low", "close", "volume"]])

QUOTE_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

QUOTE_SERVICE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("call_no", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

MEMBER_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

FORECAST_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("backward", T.StringType()),
    T.StructField("forward", T.StringType()),
])

SCHEMAS = {
    "bars": BARS_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "bar_drops": BAR_DROPS_SCHEMA,
    "quote_payloads": QUOTE_PAYLOADS_SCHEMA,
    "quote_service": QUOTE_SERVICE_SCHEMA,
    "member_pages": MEMBER_PAGES_SCHEMA,
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, name: str) -> DataFrame:
    """``df`` projected to the declared columns of table ``name``, in declared order."""
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table, projected to its declared columns in declared order."""
    return typed(spark.read.parquet(table_path(root, name)), name)


def bars(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    """Stored bars, optionally only the given symbols (the filter reaches the Parquet scan)."""
    df = read_table(spark, root, "bars")
    return df if symbols is None else df.where(df["symbol"].isin(list(symbols)))


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "predictions")


def bar_drops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_drops")


def quote_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_payloads")


def quote_service(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_service")


def member_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_pages")


def forecast_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_requests")
