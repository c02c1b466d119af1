"""Key-based upserts for table refreshes.

Spark's Parquet tables have no MERGE, so an upsert is ``old`` minus the incoming
keys, plus the incoming rows, written as a new snapshot (see
``barcast.sources.store``).  Incoming batches are deduplicated on their key
first, so the union never holds two rows for one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, by a grouped max_by.

    max_by is a partial aggregate: each task keeps one row per key before the
    shuffle, so a key repeated by many fetches costs one row per task.
    """
    g = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_v"))
    return g.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def upsert(base: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``base`` whose key is not incoming, plus every incoming row (same columns)."""
    cols = base.columns
    kept = base.join(incoming.select(*keys), keys, "left_anti")
    return kept.select(*cols).unionByName(incoming.select(*cols))


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """One row per (date, symbol); repeated rows of a key are copies, so any one is kept."""
    return bars.dropDuplicates(["date", "symbol"])
