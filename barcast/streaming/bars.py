"""Continuous bar upserts from vendor drops and landed quote payloads.

Each source table is read as a file stream; every micro-batch goes through
``foreachBatch`` with a checkpoint, so a restart resumes after the last
committed batch.  A batch is idempotent and order-free:

1. its typed rows are landed under a folder named by the batch id, partitioned
   by month (a replayed batch overwrites the same folder with the same rows);
2. the (date, symbol) keys it touches are recomputed exactly from *all* landed
   rows for those keys (only the touched months are read back), so the winner
   for a key (latest arrival) does not depend on which batch read which row;
3. the batch writes only its changes: the new winner of each touched key, or a
   tombstone when a key no longer has a valid row.

Then the months that the batch touched are written anew from the base bars and the latest
change of every key, and published (see ``barcast.sources.monthly``).  So readers have
current bars after every micro-batch, and a batch writes only the months that it touches.
The result after the whole input is consumed equals the batch ingest job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.operators.upsert import dedupe_bars, latest_per_key, upsert
from barcast.plans.ingest import check_payload_rows
from barcast.sources import drops, monthly, payloads, tables
from barcast.sources.store import Store, is_folder, new_run_id, read_if_written

BAR_COLUMNS = ["date", "symbol", "open", "high", "low", "close", "volume"]
VALUES = ["open", "high", "low", "close", "volume"]


class BarUpsertStream:
    """State and per-batch logic shared by the drop and payload streams."""

    def __init__(self, spark: SparkSession, store: Store, name: str, base_bars: DataFrame, listings: DataFrame,
                 order: list[str], check: Callable[[DataFrame, DataFrame], DataFrame], row_key: list[str]):
        self.spark, self.store, self.name = spark, store, name
        self.base = base_bars
        self.listings = listings
        self.order, self.check, self.row_key = order, check, row_key
        self.landed = f"{store.root}/{name}_landed"
        self.changes = f"{store.root}/{name}_changes"

    def landed_rows(self) -> DataFrame | None:
        return read_if_written(self.spark, self.landed)

    def process(self, typed: DataFrame, batch_id: int) -> None:
        # landed rows are partitioned by month, so reading back only the touched
        # months prunes the landed history to those folders
        month = F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("none"))
        (typed.withColumn("month", month).write.mode("overwrite").partitionBy("month")
         .parquet(f"{self.landed}/batch={batch_id}"))
        this_batch = self.spark.read.parquet(f"{self.landed}/batch={batch_id}")
        touched = this_batch.where(F.col("date").isNotNull() & F.col("symbol").isNotNull()).select(
            "date", "symbol", "month").distinct()
        months = [r["month"] for r in touched.select("month").distinct().collect()]
        landed = (self.landed_rows().where(F.col("month").isin(months)) if months else this_batch.limit(0))
        rows = landed.drop("batch", "month").dropDuplicates(self.row_key).join(
            touched.drop("month"), ["date", "symbol"], "left_semi")
        # rows without a full key are rejected on their own; they are checked so they reach the quarantine
        unkeyed = (this_batch.where(F.col("date").isNull() | F.col("symbol").isNull()).drop("month")
                   .dropDuplicates(self.row_key))
        touched = touched.drop("month")
        checked = self.check(rows.unionByName(unkeyed), self.listings)
        valid = checked.where(F.size("reasons") == 0)
        new_winners = latest_per_key(valid, ["date", "symbol"], self.order, VALUES)
        changes = touched.join(new_winners.withColumn("_has", F.lit(True)), ["date", "symbol"], "left")
        changes = changes.withColumn("_has", F.coalesce("_has", F.lit(False)))
        changes.write.mode("overwrite").parquet(f"{self.changes}/batch={batch_id}")
        # earlier rows of touched keys were checked again; only this batch's own rejects are new
        own = this_batch.select(*self.row_key).distinct()
        checked.where(F.size("reasons") > 0).join(own, self.row_key, "left_semi").write.mode("overwrite").parquet(
            f"{self.store.root}/{self.name}_rejects/batch={batch_id}")
        self.publish([m for m in months if m != "none"])

    def merged(self, months: list[str]) -> DataFrame:
        """Base bars of ``months``, overridden by the latest change of every touched key."""
        base = dedupe_bars(self.base.select(*BAR_COLUMNS).where(monthly.in_months(months)))
        latest = self.spark.read.parquet(self.changes).where(monthly.in_months(months)).groupBy("date", "symbol").agg(
            F.max_by(F.struct("_has", *VALUES), F.col("batch")).alias("_c"))
        winners = latest.where(F.col("_c._has")).select(
            "date", "symbol", *[F.col(f"_c.{v}").alias(v) for v in VALUES])
        return upsert(base, winners.select(*BAR_COLUMNS), ["date", "symbol"])

    def publish(self, months: list[str]) -> None:
        """Publish the bars with ``months`` as they are now; the first time, the base bars come before them."""
        if self.store.current_run("bars") is None:
            self.store.write_and_publish({"bars": dedupe_bars(self.base.select(*BAR_COLUMNS))})
        if months:
            run_id = new_run_id()
            listed = monthly.month_list(self.spark, self.store.path("bars", self.store.current_run("bars")))
            monthly.stage_months(self.store, listed, months, lambda: self.merged(months), run_id)
            self.store.publish(run_id, ["bars"])

    def current(self) -> DataFrame:
        """The bars as last published."""
        if self.store.current_run("bars") is None:
            self.publish([])
        return self.store.read("bars")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=available_now).start())
    q.awaitTermination()
    return q


def table_stream(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """A stream of the files of one table: those of its folder, or the single file it is."""
    reader = spark.readStream.schema(schema)
    path = f"{root}/{table}.parquet"
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def drop_stream_source(spark: SparkSession, folder: str, pattern: str = "bar_drops*.parquet",
                       max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(tables.BAR_DROPS_SCHEMA).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_drop_stream(spark: SparkSession, source: DataFrame, base_bars: DataFrame, listings: DataFrame,
                    store: Store, checkpoint: str) -> DataFrame:
    """Consume every available drop line, upserting bars after each micro-batch; returns the bars."""
    state = BarUpsertStream(spark, store, "bar_drops", base_bars, listings, ["received_at", "drop_id"],
                            drops.check_lines, ["drop_id", "line_no"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.process(drops.type_lines(batch), batch_id)

    _run(source.select(*tables.BAR_DROPS_SCHEMA.fieldNames()), handle, checkpoint)
    return state.current()


def payload_stream_source(spark: SparkSession, folder: str, pattern: str = "quote_payloads*.parquet",
                          max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(tables.QUOTE_PAYLOADS_SCHEMA).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_payload_stream(spark: SparkSession, source: DataFrame, base_bars: DataFrame, listings: DataFrame,
                       store: Store, checkpoint: str) -> DataFrame:
    """Consume every available payload, recording statuses and upserting bars per micro-batch."""
    state = BarUpsertStream(spark, store, "quote_payloads", base_bars, listings, ["fetched_at", "payload_id"],
                            check_payload_rows, ["payload_id", "date"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        status = payloads.classify(batch).select("payload_id", "symbol", "size", "fetched_at", "status",
                                                 "n_entries")
        status.write.mode("overwrite").parquet(f"{store.root}/payload_status/batch={batch_id}")
        state.process(payloads.flatten(batch), batch_id)

    _run(source.select(*tables.QUOTE_PAYLOADS_SCHEMA.fieldNames()), handle, checkpoint)
    return state.current()
