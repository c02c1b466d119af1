"""Streaming upserts and request serving: restart from a checkpoint and compare with the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barcast.plans import ingest
from barcast.sources import tables
from barcast.sources.store import Store
from barcast.streaming import bars as sb
from conftest import data_dir


def split_table(src: str, dest: str, prefix: str, key: str, parts: int) -> list[str]:
    """Cut one table into files by key, newest keys first, so later rows arrive in earlier files."""
    t = pq.read_table(src).to_pandas()
    keys = sorted(t[key].unique(), reverse=True)
    chunks = [keys[i::parts] for i in range(parts)]
    names = []
    for i, chunk in enumerate(chunks):
        name = os.path.join(dest, f"{prefix}-{i}.parquet")
        names.append(name)
        t[t[key].isin(chunk)].to_parquet(name + ".tmp")
    return names


def publish(names, upto):
    for name in names[:upto]:
        if os.path.exists(name + ".tmp"):
            os.rename(name + ".tmp", name)


def bars_rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_drop_stream_restarts_and_matches_batch(spark, tmp_path, sf):
    root = data_dir(sf)
    src = tmp_path / "drops"
    src.mkdir()
    names = split_table(os.path.join(root, "bar_drops.parquet"), str(src), "bar_drops", "drop_id", 3)
    store = Store(spark, str(tmp_path / "store"))
    base, listings = tables.bars(spark, root), tables.listings(spark, root)
    ckpt = str(tmp_path / "ckpt")
    publish(names, 2)
    sb.run_drop_stream(spark, sb.drop_stream_source(spark, str(src), max_files=1), base, listings, store, ckpt)
    publish(names, 3)
    out = sb.run_drop_stream(spark, sb.drop_stream_source(spark, str(src), max_files=1), base, listings, store, ckpt)
    expected, _ = ingest.apply_drops(base, tables.bar_drops(spark, root), listings)
    assert bars_rows(out) == bars_rows(expected)
    # a restart with nothing new changes nothing
    again = sb.run_drop_stream(spark, sb.drop_stream_source(spark, str(src), max_files=1), base, listings, store,
                               ckpt)
    assert bars_rows(again) == bars_rows(expected)


def test_payload_stream_matches_batch(spark, tmp_path):
    root = data_dir("sf0.001")
    src = tmp_path / "payloads"
    src.mkdir()
    names = split_table(os.path.join(root, "quote_payloads.parquet"), str(src), "quote_payloads", "payload_id", 3)
    publish(names, 3)
    store = Store(spark, str(tmp_path / "store"))
    base, listings = tables.bars(spark, root), tables.listings(spark, root)
    out = sb.run_payload_stream(spark, sb.payload_stream_source(spark, str(src), max_files=1), base, listings,
                                store, str(tmp_path / "ckpt"))
    assert len(store.runs("bars")) == 4  # the base, and a readable version after each file
    expected, _ = ingest.apply_payloads(base, tables.quote_payloads(spark, root), listings)
    assert bars_rows(out) == bars_rows(expected)


def test_late_conflict_reverts_key_to_base(spark, tmp_path):
    import datetime as dt

    import pandas as pd

    src = tmp_path / "drops"
    src.mkdir()
    t = pd.Timestamp("2024-01-05")
    cols = ["drop_id", "line_no", "received_at", "date", "symbol", "open", "high", "low", "close", "volume"]
    # made-up vendor lines for the test: the second file conflicts with the first within drop 1
    first = pd.DataFrame([(1, 1, t, "2024-01-02", "AA", "1", "2", "1", "1.5", "10"),
                          (1, 2, t, "2024-01-03", "AA", "1", "2", "1", "1.6", "10")], columns=cols)
    second = pd.DataFrame([(1, 3, t, "2024-01-02", "AA", "1", "2", "1", "9.9", "10")], columns=cols)
    for df in (first, second):
        df["line_no"] = df["line_no"].astype("int32")
        df["received_at"] = df["received_at"].dt.tz_localize("UTC")
    first.to_parquet(src / "bar_drops-0.parquet", coerce_timestamps="us")
    base = spark.createDataFrame([(dt.date(2024, 1, 2), "AA", 5.0, 5.0, 5.0, 5.0, 50)],
                                 "date date, symbol string, open double, high double, low double, close double, "
                                 "volume bigint").select(
        "date", "symbol", *[F.col(c).cast("decimal(15,6)").alias(c) for c in ["open", "high", "low", "close"]],
        "volume")
    listings = spark.createDataFrame([("AA", "A", "S")], "symbol string, name string, gics string")
    store = Store(spark, str(tmp_path / "store"))
    ckpt = str(tmp_path / "ckpt")
    out1 = sb.run_drop_stream(spark, sb.drop_stream_source(spark, str(src)), base, listings, store, ckpt)
    assert {(r["date"], float(r["close"])) for r in out1.collect()} == {(dt.date(2024, 1, 2), 1.5),
                                                                        (dt.date(2024, 1, 3), 1.6)}
    second.to_parquet(src / "bar_drops-1.parquet", coerce_timestamps="us")
    out2 = sb.run_drop_stream(spark, sb.drop_stream_source(spark, str(src)), base, listings, store, ckpt)
    lines = spark.read.parquet(str(src))
    expected, _ = ingest.apply_drops(base, lines.select(*tables.BAR_DROPS_SCHEMA.fieldNames()), listings)
    assert bars_rows(out2) == bars_rows(expected)
    assert {(r["date"], float(r["close"])) for r in out2.collect()} == {(dt.date(2024, 1, 2), 5.0),
                                                                        (dt.date(2024, 1, 3), 1.6)}


@pytest.mark.parametrize("parts", [1, 3])
def test_registered_streams_read_files_and_folders(spark, tmp_path, store, parts):
    from barcast.plans import streams
    root = tmp_path / "tables"
    root.mkdir()
    for name in ("bars", "listings", "bar_drops", "quote_payloads"):
        table = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        if parts == 1:
            os.symlink(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), root / f"{name}.parquet")
        else:
            table.repartition(parts).write.parquet(str(root / f"{name}.parquet"))
    drops = streams.stream_bar_drops(spark, str(root), store)
    assert bars_rows(drops) == bars_rows(ingest.ingest_bar_drops(spark, str(root), store))
    quotes = streams.stream_quote_payloads(spark, str(root), store)
    assert bars_rows(quotes) == bars_rows(ingest.ingest_quote_payloads(spark, str(root), store))
