"""Linear forecasters, against NumPy fits over the window arrays."""

import numpy as np

from barcast.operators import returns as ops
from barcast.plans import forecast
from barcast.sources import tables
from conftest import data_dir


def test_linear_forecaster_matches_numpy(spark):
    root = data_dir("sf0.001")
    windows = ops.windows(ops.return_features(tables.bars(spark, root)), align="end").toPandas()
    got = {(r["symbol"], r["h"]): r for r in forecast.evaluate_linear_forecaster(spark, root).collect()}
    prices = {(r["symbol"], r["h"]): r for r in forecast.linear_forecast_prices(spark, root).collect()}
    checked = 0
    for symbol, own in windows.sort_values("end_date").groupby("symbol"):
        m = np.array([np.mean([row[3] for row in x]) for x in own.x])
        y = np.array(own.y.tolist())
        n = len(m)
        train, skipped = n * 8 // 10, n // 10
        for h in range(1, 6):
            assert (symbol, h) in prices
            if not train or train + skipped >= n:
                assert (symbol, h) not in got
                continue
            slope, intercept = np.polyfit(m[:train], y[:train, h - 1], 1) if np.ptp(m[:train]) >= 1e-12 else (0, y[:train, h - 1].mean())
            row = got[symbol, h]
            error = intercept + slope * m[train + skipped:] - y[train + skipped:, h - 1]
            assert np.isclose(row["slope"], slope, rtol=1e-4, atol=1e-8)
            assert np.isclose(row["linear_mae"], np.abs(error).mean(), rtol=1e-5)
            assert row["beats"] == (row["linear_mae"] < row["naive_mae"])
            checked += 1
    assert checked
