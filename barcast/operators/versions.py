"""Version history of fetched bars, so that the data of any past day can be rebuilt after corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUES = ["open", "high", "low", "close", "volume"]


def bar_versions(fetched: DataFrame) -> DataFrame:
    """One row per version of each (symbol, date), with the time from which and until which it was current.

    ``fetched`` holds a bar per fetch (payload_id, fetched_at, symbol, date and values).
    A fetch opens a version when any value differs from the fetch before it; a value
    that comes back later is a new version.  The newest version has no ``valid_to``.
    """
    bar = Window.partitionBy("symbol", "date")
    fetches = bar.orderBy("fetched_at", "payload_id")
    same = reduce(lambda a, b: a & b, (F.col(v).eqNullSafe(F.lag(v).over(fetches)) for v in VALUES))
    opens = (F.row_number().over(fetches) == 1) | ~same
    numbered = (fetched.withColumn("opens", opens.cast("int"))
                .withColumn("version", F.sum("opens").over(fetches.rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    versions = numbered.groupBy("symbol", "date", "version").agg(
        F.min(F.struct("fetched_at", "payload_id", *VALUES)).alias("first"), F.count("*").alias("n_fetches"))
    valid_to = F.lead("first.fetched_at").over(bar.orderBy("version"))
    return versions.select("symbol", "date", "version", *(f"first.{v}" for v in VALUES), "first.payload_id",
                           F.col("first.fetched_at").alias("valid_from"), valid_to.alias("valid_to"), "n_fetches")
