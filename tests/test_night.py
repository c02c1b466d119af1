"""Bars kept by month, the fetch ledger, and the nightly cycle against SQL over the tables that its stages read."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barcast.operators.upsert import upsert
from barcast.plans import ingest, night, predlog
from barcast.plans.forecast import NAIVE_FORECAST_PRICES_SQL
from barcast.sources import fetch, monthly, payloads, tables
from barcast.sources.store import Store, new_run_id
from compare import assert_same, duck
from conftest import data_dir


def one_bar(spark, day, symbol, close):
    rows = spark.createDataFrame([(dt.date.fromisoformat(day), symbol, close)], "date date, symbol string, close double")
    return tables.typed(rows.select("date", "symbol", *[F.col("close").alias(c) for c in ("open", "high", "low", "close")], F.lit(1).alias("volume")), "bars")


def test_one_day_writes_one_month(spark, store):
    root = data_dir("odd")
    base = tables.bars(spark, root).dropDuplicates(["date", "symbol"])
    day = base.agg(F.max("date")).first()[0]
    first, second = new_run_id(), new_run_id()
    new = one_bar(spark, str(day), "NEW", 7.0)
    monthly.stage_upsert(store, tables.table_path(root, "bars"), new, first)
    store.publish(first, ["bars"])
    written = os.listdir(f"{store.root}/bars_by_month/run={first}")
    assert [d for d in written if d.startswith("month=")] == [f"month={day:%Y-%m}"]
    columns = base.columns
    assert_same(store.read("bars").collect(), [r.asDict() for r in upsert(base, new, ["date", "symbol"]).collect()], columns)

    # a reader keeps its version while the next one is written on top of it
    reader = store.read("bars")
    more = one_bar(spark, "1999-12-31", "OLD", 3.0).union(one_bar(spark, str(day), "NEW", 8.0))
    monthly.stage_upsert(store, store.path("bars", first), more, second)
    store.publish(second, ["bars"])
    assert reader.where("symbol = 'NEW'").first()["close"] == 7
    after = store.read("bars")
    assert after.count() == base.count() + 2 and after.where("symbol = 'NEW'").first()["close"] == 8


def test_month_ranges(spark):
    days = [dt.date(2025, 11, 30) + dt.timedelta(days=n) for n in range(0, 160, 3)]
    rows = spark.createDataFrame([(d,) for d in days], "date date")
    wanted = ["2025-12", "2026-01", "2026-04"]
    assert {r["date"] for r in rows.where(monthly.in_months(wanted)).collect()} == {d for d in days if f"{d:%Y-%m}" in wanted}


THROTTLED, UNKNOWN = '{"Information": "slow down"}', '{"Error Message": "no such symbol"}'  # made-up answers
OK = '{"Time Series (Daily)": {}}'


def test_throttled_calls_are_repeated_and_landed_once(spark, store):
    plan = spark.createDataFrame([(s, "full") for s in "ABCD"], "symbol string, size string")
    service = [("A", 1, OK), ("A", 2, OK), ("B", 1, THROTTLED), ("B", 2, UNKNOWN), *(("C", n, THROTTLED) for n in range(1, 9)), ("Z", 1, OK)]
    service = spark.createDataFrame([(s, "full", n, b) for s, n, b in service], "symbol string, size string, call_no int, body string")
    calls = []

    def call(asked):
        calls.append(asked.count())
        if len(calls) == 3:
            raise ConnectionError("the service is gone")
        return fetch.answers_in(service)(asked)

    with pytest.raises(ConnectionError):
        fetch.fetch_quotes(plan, call, store, max_calls=4)
    answers = fetch.fetch_quotes(plan, call, store, max_calls=4)
    assert calls == [4, 2, 1, 1, 1]  # whole rounds aren't asked again
    got = sorted((r["symbol"], r["call_no"], r["status"]) for r in answers.collect())
    assert got == [("A", 1, "ok"), ("B", 1, "throttled"), ("B", 2, "unknown"), *(("C", n, "throttled") for n in range(1, 5)), ("D", 1, "missing")]
    last = {r["symbol"]: r["status"] for r in fetch.last_answers(answers).collect()}
    assert last == {"A": "ok", "B": "unknown", "C": "throttled", "D": "missing"}


def test_live_calls(spark, store):
    plan = spark.createDataFrame([("A", "full"), ("B", "compact")], "symbol string, size string")
    answers = fetch.fetch_quotes(plan, fetch.live(lambda symbol, size: OK if size == "full" else THROTTLED), store, max_calls=2)
    assert sorted((r["symbol"], r["size"], r["call_no"], r["status"]) for r in answers.collect()) == [
        ("A", "full", 1, "ok"), ("B", "compact", 1, "throttled"), ("B", "compact", 2, "throttled")]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_night_matches_sql_per_stage(spark, store, tmp_path, sf):
    root = data_dir(sf)
    got = night.nightly_cycle(spark, root, store=store)
    rows = got.collect()

    # each stage's input as files, for the SQL of the stage
    listings = ingest.refresh_listings(spark, root, store)
    plan = {(r["symbol"], r["size"]) for r in ingest.fetch_plan(listings, tables.bars(spark, root)).collect()}
    calls = {}
    for r in payloads.classify(tables.quote_service(spark, root)).orderBy("call_no").collect():
        if (r["symbol"], r["size"]) in plan and calls.get(r["symbol"], r)["status"] in ("throttled", r["status"]):
            if r["symbol"] not in calls or calls[r["symbol"]]["status"] == "throttled":
                calls[r["symbol"]] = r
    ok = [(n, s, r["size"], dt.datetime(2026, 1, 1), r["body"]) for n, (s, r) in enumerate(calls.items()) if r["status"] == "ok"]
    at = str(tmp_path)
    listings.write.parquet(f"{at}/listings.parquet")
    spark.createDataFrame(ok, tables.QUOTE_PAYLOADS_SCHEMA).write.parquet(f"{at}/quote_payloads.parquet")
    tables.bars(spark, root).write.parquet(f"{at}/bars.parquet")
    one_file(at)
    bars = duck(at, ingest.INGEST_QUOTE_PAYLOADS_SQL)

    after = str(tmp_path / "after")
    spark.createDataFrame([tuple(b.values()) for b in bars], tables.BARS_SCHEMA).write.parquet(f"{after}/bars.parquet")
    log = predlog.append_to_log(spark, root, predlog.naive_batch(spark.read.parquet(f"{after}/bars.parquet"), "2026-12-31"), store)
    log.write.parquet(f"{after}/predictions.parquet")
    listings.write.parquet(f"{after}/listings.parquet")
    one_file(after)
    want = duck(after, f"""
        WITH scored AS ({predlog.REALIZED_FORECAST_ACCURACY_SQL}),
        s AS (SELECT symbol, sum(n_realized) AS n_realized, sum(mae * n_realized) / sum(n_realized) AS mae FROM scored GROUP BY symbol),
        b AS (SELECT symbol, count(*) AS n_bars, max(date) AS last_date FROM bars GROUP BY symbol),
        f AS (SELECT symbol, arg_min(price, date) AS next_close FROM ({NAIVE_FORECAST_PRICES_SQL}) WHERE type = 'predicted' GROUP BY symbol),
        p AS (SELECT symbol, count(*) AS n_logged FROM predictions GROUP BY symbol)
        SELECT symbol, coalesce(n_bars, 0) AS n_bars, last_date, next_close, coalesce(n_logged, 0) AS n_logged,
               coalesce(n_realized, 0)::BIGINT AS n_realized, mae
        FROM listings LEFT JOIN b USING (symbol) LEFT JOIN f USING (symbol) LEFT JOIN p USING (symbol) LEFT JOIN s USING (symbol)""")
    for r in want:
        r["fetch_status"] = calls[r["symbol"]]["status"] if r["symbol"] in calls else "missing"
    assert_same(rows, want, got.columns)

    # run again, the night is whole: same report, no forecast logged twice
    again = night.nightly_cycle(spark, root, store=store)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    log = predlog.current_log(spark, root, Store(spark, f"{store.root}/night=2026-12-31"))
    assert log.count() == log.dropDuplicates(predlog.pl.LOG_KEY).count()


def one_file(folder):
    """DuckDB is given single files: name the pattern of each table's part files."""
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        parts = [p for p in os.listdir(path) if p.startswith("part-")] if os.path.isdir(path) and name.endswith(".parquet") else []
        if parts:
            import pyarrow.parquet as pq
            table = pq.read_table(path)
            os.rename(path, f"{path}-parts")
            pq.write_table(table, path)
