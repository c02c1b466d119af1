"""Tables kept by month, so that an upsert writes only the months it touches.

A snapshot of such a table is a list of (month, path): the folder with the rows of each
month that was ever written, and one row without a month for the table that all other months
still come from.  An upsert reads the touched months, writes them to new folders and
stages a new list; the list becomes current in the store's publish log.  Readers
hold one list, so they see all months of one version, whatever is written meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators.upsert import dedupe_bars, upsert
from barcast.sources import tables

MONTH_LIST = "month string, path string"


def month_of(date: str = "date") -> Column:
    return F.date_format(date, "yyyy-MM")


def in_months(months: list[str], date: str = "date") -> Column:
    """Whether ``date`` lies in one of ``months``, as date ranges that a Parquet scan can use."""
    def following(month: str) -> str:
        year, number = divmod(int(month[:4]) * 12 + int(month[5:]), 12)
        return f"{year:04}-{number + 1:02}"

    ranges: list[list[str]] = []
    for month in sorted(months):
        if ranges and ranges[-1][1] == month:
            ranges[-1][1] = following(month)
        else:
            ranges.append([month, following(month)])
    first_day = [[F.to_date(F.lit(f"{m}-01")) for m in r] for r in ranges]
    return reduce(lambda a, b: a | b, ((F.col(date) >= a) & (F.col(date) < b) for a, b in first_day), F.lit(False))


def is_month_list(snapshot: DataFrame) -> bool:
    return snapshot.columns == ["month", "path"]


def month_list(spark: SparkSession, path: str) -> list[tuple[str | None, str]]:
    """The month list at ``path``, or one that takes every month from the bars at ``path``."""
    snapshot = spark.read.parquet(path)
    return [tuple(r) for r in snapshot.collect()] if is_month_list(snapshot) else [(None, path)]


def _read(spark: SparkSession, listed: list[tuple[str | None, str]], only: list[str] | None = None) -> DataFrame:
    written = {month: path for month, path in listed if month is not None and (only is None or month in only)}
    rest = [path for month, path in listed if month is None]
    if not rest:  # every month has its own folder
        return spark.read.parquet(*(written.values() or [path for _, path in listed[:1]])).where(F.lit(bool(written)))
    base = tables.typed(spark.read.parquet(*rest), "bars")
    base = base.where(~F.coalesce(in_months([month for month, _ in listed if month is not None]), F.lit(False)))
    base = dedupe_bars(base if only is None else base.where(in_months(only)))
    return base.unionByName(spark.read.schema(base.schema).parquet(*written.values())) if written else base


def read_months(snapshot: DataFrame) -> DataFrame:
    """The rows of a snapshot that is a month list."""
    return _read(snapshot.sparkSession, [tuple(r) for r in snapshot.collect()])


def stage_upsert(store, source: str, incoming: DataFrame, run_id: str) -> None:
    """Stage bars as of ``source`` (a path of bars or of a month list) after upserting ``incoming`` by date and symbol."""
    spark = store.spark
    listed = month_list(spark, source)
    months = [r["month"] for r in incoming.select(month_of().alias("month")).distinct().collect()]
    stage_months(store, listed, months, lambda: upsert(_read(spark, listed, months), incoming, ["date", "symbol"]), run_id)


def stage_changes(store, table: str, source: str, months: list[str], change: Callable[[DataFrame], DataFrame], run_id: str) -> None:
    """Stage ``table`` as of ``source``, a path of a month list, after ``change`` to the rows of ``months``."""
    listed = month_list(store.spark, source)
    stage_months(store, listed, months, lambda: change(_read(store.spark, listed, months)), run_id, table)


def stage_months(store, listed: list[tuple[str | None, str]], months: list[str], rows: Callable[[], DataFrame], run_id: str,
                 table: str = "bars") -> None:
    """Write the rows that ``rows()`` gives for ``months`` and stage ``listed`` with them in place of the old ones."""
    new = {}
    if months:
        folder = f"{store.root}/{table}_by_month/run={run_id}"
        (rows().withColumn("month", month_of()).hint("rebalance", "month")
         .write.mode("overwrite").partitionBy("month").parquet(folder))
        held = store.spark.read.schema("month string").parquet(folder).distinct().collect()
        new = {r["month"]: f"{folder}/month={r['month']}" for r in held}
    entries = [(m, p) for m, p in listed if m not in months] + list(new.items())
    store.stage(table, store.spark.createDataFrame(entries, MONTH_LIST).coalesce(1), run_id)
