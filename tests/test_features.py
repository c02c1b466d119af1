"""Return features, trimming, splits, windows and naive forecasts: SQL statements and small known cases."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from barcast.functions.market import business_day_after, round_cents
from barcast.operators import returns as ops
from barcast.plans import features, forecast
from barcast.sources.store import Store
from compare import assert_same, duck
from conftest import data_dir

SQL_CASES = [
    (features.return_features, features.RETURN_FEATURES_SQL),
    (features.quantile_bounds, features.QUANTILE_BOUNDS_SQL),
    (features.trim_extremes, features.TRIM_EXTREMES_SQL),
    (features.chronological_split, features.CHRONOLOGICAL_SPLIT_SQL),
    (features.latest_inference_window, features.LATEST_INFERENCE_WINDOW_SQL),
    (forecast.next_business_days, forecast.NEXT_BUSINESS_DAYS_SQL),
    (forecast.naive_forecast_prices, forecast.NAIVE_FORECAST_PRICES_SQL),
    (forecast.naive_window_forecast, forecast.NAIVE_WINDOW_FORECAST_SQL),
    (forecast.price_history_series, forecast.PRICE_HISTORY_SERIES_SQL),
    (forecast.return_series, forecast.RETURN_SERIES_SQL),
    (forecast.candlestick_rows, forecast.CANDLESTICK_ROWS_SQL),
    (features.feature_scaler_stats, features.FEATURE_SCALER_STATS_SQL),
    (features.standardized_features, features.STANDARDIZED_FEATURES_SQL),
    (features.batch_assignment, features.BATCH_ASSIGNMENT_SQL),
    (forecast.evaluate_naive_baseline, forecast.EVALUATE_NAIVE_BASELINE_SQL),
]

WINDOW_CASES = [
    (features.sliding_windows, features.SLIDING_WINDOWS_SQL),
    (features.forward_aligned_windows, features.FORWARD_ALIGNED_WINDOWS_SQL),
    (features.generate_training_samples, features.GENERATE_TRAINING_SAMPLES_SQL),
    (features.leak_free_training_samples, features.LEAK_FREE_TRAINING_SAMPLES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf, job, sql):
    root = data_dir(sf)
    df = job(spark, root)
    assert_same(df.collect(), duck(root, sql), df.columns)


@pytest.mark.parametrize("job,sql", WINDOW_CASES, ids=[c[0].__name__ for c in WINDOW_CASES])
def test_windows_match_sql(spark, job, sql):
    root = data_dir("odd")
    df = job(spark, root)
    assert_same(df.collect(), duck(root, sql), df.columns)


def bars_frame(spark, closes, start=dt.date(2023, 11, 29), volume=1000, symbol="S"):
    """Bars on consecutive weekdays with open = high = low = close."""
    rows, d = [], start
    for c in closes:
        while d.weekday() >= 5:
            d += dt.timedelta(days=1)
        c = float(c)
        rows.append((d, symbol, c, c, c, c, volume))
        d += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "date date, symbol string, open double, high double, low double, "
                                       "close double, volume bigint")


def test_small_series_returns_and_targets(spark):
    bars = bars_frame(spark, [100, 102, 101, 105, 104, 108, 107, 110])
    rf = ops.return_features(bars, forward=2).orderBy("date").collect()
    assert len(rf) == 5
    assert rf[0]["date"] == dt.date(2023, 11, 30)
    assert rf[0]["close_r"] == pytest.approx(0.019803, abs=1e-6)
    assert rf[0]["close_r1"] == pytest.approx(-0.009852, abs=1e-6)
    assert rf[0]["close_r2"] == pytest.approx(0.038840, abs=1e-6)


def test_window_alignment_both_ways(spark):
    bars = bars_frame(spark, [100, 102, 101, 105, 104, 108, 107, 110])
    rf = ops.return_features(bars, forward=2)
    start = ops.windows(rf, backward=3, forward=2, align="start").orderBy("start_date").collect()
    end = ops.windows(rf, backward=3, forward=2, align="end").orderBy("start_date").collect()
    assert len(start) == 3
    assert start[0]["y"] == pytest.approx([-0.009852, 0.038840], abs=1e-6)
    assert end[0]["y"] == pytest.approx([-0.009569, 0.037740], abs=1e-6)
    # with the end alignment every target day follows the window
    for w in end:
        assert w["end_date"] >= w["start_date"]


def test_zero_volume_drops_rows(spark):
    rows = [(dt.date(2024, 1, d), "Z", 10.0 + d, 10.0 + d, 10.0 + d, 10.0 + d, v)
            for d, v in zip([1, 2, 3, 4, 5], [5, 0, 0, 4, 8])]
    bars = spark.createDataFrame(rows, "date date, symbol string, open double, high double, low double, "
                                       "close double, volume bigint")
    got = ops.defined_returns(bars).collect()
    assert [r["date"] for r in got] == [dt.date(2024, 1, 5)]


@pytest.mark.parametrize("n,ratios,expected", [(11, (0.8, 0.1, 0.1), (8, 1, 2)),
                                               (1000, (0.8, 0.2, 0.2), (666, 166, 168))])
def test_split_sizes(spark, n, ratios, expected):
    rows = spark.range(n).select(F.lit("S").alias("symbol"), F.date_add(F.lit(dt.date(2000, 1, 3)),
                                                                        F.col("id").cast("int")).alias("date"))
    got = {r["split"]: r["c"] for r in ops.chronological_split(rows, ratios).groupBy("split").agg(
        F.count("*").alias("c")).collect()}
    assert (got.get("train", 0), got.get("validation", 0), got.get("test", 0)) == expected


@pytest.mark.parametrize("day,h,expected", [
    (dt.date(2023, 12, 8), 1, dt.date(2023, 12, 11)),
    (dt.date(2023, 12, 22), 1, dt.date(2023, 12, 25)),
    (dt.date(2023, 12, 9), 1, dt.date(2023, 12, 12)),
    (dt.date(2023, 12, 4), 5, dt.date(2023, 12, 11)),
    (dt.date(2023, 12, 8), 6, dt.date(2023, 12, 18)),
])
def test_business_days(spark, day, h, expected):
    got = spark.range(1).select(business_day_after(F.lit(day), F.lit(h)).alias("d")).first()["d"]
    assert got == expected


def test_cents_round_half_even(spark):
    rows = spark.createDataFrame([(0.125,), (1.015,), (1.245,)], "p double")
    got = [r["c"] for r in rows.select(round_cents(F.col("p")).alias("c")).collect()]
    assert got == [0.12, 1.01, 1.25]


def test_scaler_weights_match_brute_force(spark):
    rows_ = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), "S", "train", math.sin(i), math.cos(i), i * 0.01,
              (i % 7) * 0.1, (i % 3) * 0.2) for i in range(30)]
    rows = spark.createDataFrame(rows_, "date date, symbol string, split string, open_r double, high_r double, "
                                        "low_r double, close_r double, volume_r double")
    stats = {r["feature"]: r for r in ops.scaler_stats(rows, backward=10).collect()}
    import numpy as np
    vals = np.array([r[3:] for r in rows_])
    wins = np.stack([vals[i:i + 10] for i in range(21)])
    for j, f in enumerate(["open_r", "high_r", "low_r", "close_r", "volume_r"]):
        assert stats[f]["n_values"] == 210
        assert stats[f]["mean"] == pytest.approx(wins[:, :, j].mean(), abs=1e-12)
        assert stats[f]["variance"] == pytest.approx(wins[:, :, j].var(), abs=1e-12)


def test_batches_are_deterministic_and_complete(spark):
    root = data_dir("sf0.001")
    a = features.batch_assignment(spark, root).collect()
    b = features.batch_assignment(spark, root).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    total = {}
    for r in a:
        total[(r["symbol"], r["split"])] = total.get((r["symbol"], r["split"]), 0) + r["n_windows"]
        assert 1 <= r["n_windows"] <= 64
    samples = ops.training_samples(features.tables.bars(spark, root)).groupBy("symbol", "split").count()
    assert total == {(r["symbol"], r["split"]): r["count"] for r in samples.collect()}


def test_bounds_from_the_caller(spark):
    root = data_dir("sf0.001")
    rows = features.return_features(spark, root)
    symbol = rows.select("symbol").first()["symbol"]
    bounds = spark.createDataFrame([(symbol, "close_r", -0.01, 0.01)], "symbol string, feature string, lower double, upper double")
    kept = ops.within_bounds(rows, bounds)
    assert kept.count() == rows.where((F.col("symbol") == symbol) & (F.abs("close_r") < 0.01)).count() > 0
    samples = features.leak_free_training_samples(spark, root, bounds)
    assert samples.where(F.exists("x", lambda r: F.abs(r[3]) >= 0.01)).isEmpty()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_feature_updates_match_full_runs(spark, store, tmp_path, sf):
    root = data_dir(sf)
    changes = features.update_return_features(spark, root, store)
    old = {(r["symbol"], r["date"]): tuple(r)[2:] for r in features.return_features(spark, root).collect()}
    new_bars = store.read("bars")
    new = {(r["symbol"], r["date"]): tuple(r)[2:] for r in ops.return_features(new_bars).select(*features.FEATURE_COLUMNS).collect()}

    def differs(key):
        return any(abs(a - b) > 1e-12 for a, b in zip(old[key], new[key]))
    want = {k: "added" for k in new.keys() - old.keys()} | {k: "removed" for k in old.keys() - new.keys()}
    want |= {k: "changed" for k in new.keys() & old.keys() if differs(k)}
    got = {(r["symbol"], r["date"]): r for r in changes.collect()}
    assert {k: r["change"] for k, r in got.items()} == want and want
    assert all(tuple(r)[3:] == (new[k] if k in new else (None,) * 11) for k, r in got.items())

    stored = {(r["symbol"], r["date"]): r for r in store.read(features.FEATURE_TABLE).collect()}
    assert stored.keys() == new.keys()
    first, second = store.runs(features.FEATURE_TABLE)
    folders = [dict(map(tuple, spark.read.parquet(store.path(features.FEATURE_TABLE, run)).collect())) for run in (first, second)]
    rewritten = {m for m, path in folders[1].items() if folders[0].get(m) != path}
    assert rewritten <= {f"{d:%Y-%m}" for _, d in want} and rewritten < set(folders[1])

    # on its own results the job finds nothing to change
    for name in ("listings", "bar_drops"):
        os.symlink(f"{root}/{name}.parquet", tmp_path / f"{name}.parquet")
    new_bars.write.parquet(str(tmp_path / "bars.parquet"))
    assert features.update_return_features(spark, str(tmp_path), Store(spark, str(tmp_path / "store"))).count() == 0


def test_windows_are_sorted_by_split_before_they_are_built(spark):
    closes = [100.0 + i % 7 for i in range(300)]
    samples = ops.training_samples(bars_frame(spark, closes))
    plan = samples.sortWithinPartitions("split")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window [") < plan.index("Sort [")


def test_stored_samples_take_little_more_than_their_rows(spark, store):
    """Each window repeats 99 of its 100 rows, so the files must be far smaller than the values in them."""
    samples = features.generate_training_samples(spark, data_dir("sf0.001"), store)
    files = [f for f in os.scandir(f"{store.path('samples', store.current_run('samples'))}/split=train") if f.name.endswith(".parquet")]
    assert sum(f.stat().st_size for f in files) < samples.where("split = 'train'").count() * 100 * 5 * 8 / 25
