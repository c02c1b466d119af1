"""Forecast requests answered as they arrive, each distinct request once.

The answers written so far are the state of the stream: a micro-batch answers only the
groups of (symbol, day counts) that no other batch has answered.  Every batch writes to
folders of its own, so one that is replayed after a stop writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators.answers import linear_answers
from barcast.operators.validate import parse_requests
from barcast.sources import tables
from barcast.sources.store import Store, read_if_written

GROUP = ["symbol", "n_days_backward", "n_days_forward"]


def run_request_stream(spark: SparkSession, source: DataFrame, bars: DataFrame, store: Store, checkpoint: str) -> DataFrame:
    """Answer every request that has arrived; returns all answers so far with the number of requests for each.

    Rejected requests are written to ``rejected`` in the store, with their status.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(df: DataFrame, table: str) -> DataFrame:
            path = f"{store.root}/{table}/batch={batch_id}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)

        parsed = write(parse_requests(batch), "requests")
        write(parsed.where("status != 'ok'"), "rejected")
        asked = parsed.where("status = 'ok'").select(*GROUP).distinct()
        answered = read_if_written(spark, f"{store.root}/answers")
        if answered is not None:
            asked = asked.join(answered.where(F.col("batch") != batch_id), GROUP, "left_anti")
        write(linear_answers(asked, bars), "answers")

    stream = source.select(*tables.FORECAST_REQUESTS_SCHEMA.fieldNames()).writeStream.foreachBatch(handle)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    counts = (spark.read.parquet(f"{store.root}/requests").where("status = 'ok'").groupBy(*GROUP)
              .agg(F.countDistinct("request_id").alias("n_requests")))
    return spark.read.parquet(f"{store.root}/answers").join(counts, GROUP).select(*GROUP, "n_requests", "status", "predicted")
