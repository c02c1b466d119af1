"""Requests answered as a stream, appends that race, and logged models against the naive forecast."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barcast.operators import returns as ops
from barcast.operators import validate as val
from barcast.operators.answers import linear_path
from barcast.plans import predlog, streams
from barcast.plans.forecast import linear_forecast_prices
from barcast.sources import tables
from conftest import data_dir


def test_linear_path_matches_polyfit():
    rng = np.random.default_rng(2)
    returns = rng.normal(0, 0.02, 180)
    for backward, forward in ((1, 1), (7, 12), (60, 3)):
        starts = range(180 - backward - forward + 1)
        m = np.array([returns[i:i + backward].mean() for i in starts])
        want = [np.polyval(np.polyfit(m, [returns[i + backward + h] for i in starts], 1), returns[-backward:].mean()) for h in range(forward)]
        assert np.allclose(linear_path(returns, backward, forward), want)
    assert linear_path(returns, 80, 2) is None  # 99 windows
    assert np.allclose(linear_path(np.full(150, 0.25), 10, 2), 0.25)


@pytest.fixture()
def arriving(spark, tmp_path):
    """The tables with the requests in files that arrive one by one."""
    root = data_dir("sf0.001")
    os.symlink(f"{root}/bars.parquet", tmp_path / "bars.parquet")
    requests = tables.forecast_requests(spark, root).toPandas()
    (folder := tmp_path / "forecast_requests.parquet").mkdir()

    def arrive(part):
        requests[part::3].to_parquet(folder / f"{part}.parquet", coerce_timestamps="us")
    return str(tmp_path), arrive


def test_requests_are_answered_once(spark, store, arriving):
    root, arrive = arriving
    arrive(0)
    first = {tuple(r)[:3]: r for r in streams.stream_linear_forecasts(spark, root, store).collect()}
    arrive(1)
    arrive(2)
    got = {tuple(r)[:3]: r for r in streams.stream_linear_forecasts(spark, root, store).collect()}
    asked = val.parse_requests(tables.forecast_requests(spark, data_dir("sf0.001")))
    want = {tuple(r)[:3]: r["n"] for r in asked.where("status = 'ok'").groupBy("symbol", "n_days_backward", "n_days_forward").agg(
        F.countDistinct("request_id").alias("n")).collect()}
    assert {k: r["n_requests"] for k, r in got.items()} == want and len(first) < len(got)
    assert all(got[k]["predicted"] == r["predicted"] for k, r in first.items())
    answers = spark.read.parquet(f"{store.root}/stream-forecast-requests-v{streams.STATE_LAYOUT}/answers")
    assert answers.count() == len(got)  # no group twice over all batches
    rejected = spark.read.parquet(f"{store.root}/stream-forecast-requests-v{streams.STATE_LAYOUT}/rejected")
    assert rejected.select("request_id").distinct().count() == asked.where("status != 'ok'").count()

    # for the usual day counts the answer is that of the job for all symbols
    known = {r["symbol"] for r in tables.bars(spark, root).select("symbol").distinct().collect()}
    usual = {}
    for r in linear_forecast_prices(spark, root).collect():
        usual.setdefault(r["symbol"], {})[str(r["date"])] = r["price"]
    checked = 0
    for (symbol, backward, forward), r in got.items():
        assert (r["status"] == "unknown_symbol") == (symbol not in known)
        assert (r["predicted"] is not None) == (r["status"] == "ok")
        if r["predicted"]:
            assert len(r["predicted"]) == forward
            if (backward, forward) == (100, 5):
                assert all(abs(r["predicted"][d] - p) < 0.0051 for d, p in usual[symbol].items())
                checked += 1
    assert checked


def test_two_appends_at_the_same_time(spark, store, monkeypatch):
    root = data_dir("sf0.001")
    incoming = predlog.naive_batch(tables.bars(spark, root), "2026-12-31")
    claim, other = store.claim, []

    def claim_late(*place):
        if not other:  # another writer appends after this one has read the log
            other.append(True)
            predlog.append_to_log(spark, root, incoming, store)
        return claim(*place)

    monkeypatch.setattr(store, "claim", claim_late)
    log = predlog.append_to_log(spark, root, incoming, store)
    new = log.where(F.col("config") == predlog.NAIVE_CONFIG)
    assert new.count() == new.select("symbol").distinct().count() == incoming.count()
    assert log.count() == log.select("id").distinct().count()
    assert len(store.parts(predlog.APPENDS)) == 2


def test_models_against_naive(spark, store):
    root = data_dir("sf0.01")
    got = predlog.served_models_against_naive(spark, root, store)
    rets = ops.defined_returns(tables.bars(spark, root)).select("symbol", "date", "close_r").toPandas().sort_values("date")
    own = dict(tuple(rets.groupby("symbol")))
    naive, days = {}, {}
    for r in tables.predictions(spark, root).collect():
        before = own[r["symbol"]][own[r["symbol"]].date <= r["date"]].close_r if r["symbol"] in own else []
        if r["config"] != predlog.NAIVE_CONFIG and len(before) >= r["n_days_backward"] > 0:
            naive[r["id"]] = before[-r["n_days_backward"]:].mean()
            days[r["symbol"], r["date"], r["n_days_backward"], r["n_days_forward"]] = naive[r["id"]]
    errors = predlog.pl.realized_errors(tables.predictions(spark, root), tables.bars(spark, root), keep_return=True).where("err is not null")
    names = predlog.pl.config_groups(tables.predictions(spark, root)).select("config", "representative")
    rows = errors.join(names, "config").toPandas()
    rows = rows[rows.id.isin(list(naive))]
    rows["off"], rows["naive_off"] = rows.err.abs(), (rows.id.map(naive) - rows.ret).abs()
    keys = ["representative", "n_days_backward", "n_days_forward"]
    want = rows.groupby(keys).agg(n=("off", "size"), n_symbols=("symbol", "nunique"), model_mae=("off", "mean"), naive_mae=("naive_off", "mean"))
    found = pd.DataFrame([r.asDict() for r in got.collect()]).set_index(keys)
    assert len(found) == len(want) > 0
    found = found.loc[want.index]
    assert (found.n == want.n).all() and (found.n_symbols == want.n_symbols).all()
    assert np.allclose(found.model_mae, want.model_mae) and np.allclose(found.naive_mae, want.naive_mae)
    assert (found.beats == (found.model_mae < found.naive_mae)).all()
    logged = predlog.current_log(spark, root, store).where(F.col("config") == predlog.NAIVE_CONFIG).toPandas()
    assert len(logged) == len(days)
    assert all(np.allclose(r.value, days[r.symbol, r.date, r.n_days_backward, r.n_days_forward]) for r in logged.itertuples())
    predlog.served_models_against_naive(spark, root, store)
    assert predlog.current_log(spark, root, store).count() == tables.predictions(spark, root).count() + len(logged)
