"""Streaming jobs over the landed tables, restartable from their checkpoints.

Each job keeps its checkpoint and state in its own folder of the store, named
after the source folder, so running it again resumes where it stopped: files
already consumed are not read twice and the returned table is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.sources import tables
from barcast.sources.store import Store
from barcast.streaming import bars as sb
from barcast.streaming.requests import run_request_stream


# Version of the landed-row layout; state written under another layout is never mixed in.
STATE_LAYOUT = 5


def _stream_store(spark: SparkSession, root: str, name: str, store: Store | None) -> Store:
    base = Store.for_source(spark, root, store)
    return Store(spark, f"{base.root}/stream-{name}-v{STATE_LAYOUT}")


def stream_bar_drops(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Apply vendor bar lines as their files arrive; returns the bars after the last micro-batch."""
    st = _stream_store(spark, root, "bar-drops", store)
    source = sb.table_stream(spark, root, "bar_drops", tables.BAR_DROPS_SCHEMA)
    return sb.run_drop_stream(spark, source, tables.bars(spark, root), tables.listings(spark, root), st,
                              f"{st.root}/checkpoint")


def stream_quote_payloads(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Parse and upsert landed quote payloads as they arrive; returns the bars after the last micro-batch."""
    st = _stream_store(spark, root, "quote-payloads", store)
    source = sb.table_stream(spark, root, "quote_payloads", tables.QUOTE_PAYLOADS_SCHEMA)
    return sb.run_payload_stream(spark, source, tables.bars(spark, root), tables.listings(spark, root), st,
                                 f"{st.root}/checkpoint")


def stream_linear_forecasts(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Linear forecasts for the day counts of every forecast request, each distinct request answered once."""
    st = _stream_store(spark, root, "forecast-requests", store)
    source = sb.table_stream(spark, root, "forecast_requests", tables.FORECAST_REQUESTS_SCHEMA)
    return run_request_stream(spark, source, tables.bars(spark, root), st, f"{st.root}/checkpoint")
