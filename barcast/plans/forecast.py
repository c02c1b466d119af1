"""Naive forecasting, evaluation, response building and chart-series jobs over stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.operators import forecast as fc
from barcast.operators import returns as ops
from barcast.plans.features import GENERATE_TRAINING_SAMPLES_SQL, LATEST_INFERENCE_WINDOW_SQL, RETURN_FEATURES_SQL
from barcast.sources import tables


def next_business_days(spark: SparkSession, root: str) -> DataFrame:
    """The next five Monday-to-Friday dates after each symbol's latest bar."""
    return fc.next_business_days(tables.bars(spark, root))


def naive_forecast_prices(spark: SparkSession, root: str) -> DataFrame:
    """The last 100 closes and five naive predicted closes of every symbol, in cents."""
    return fc.naive_forecast_prices(tables.bars(spark, root))


def naive_window_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The naive model's predicted return for each horizon of every 100-row window."""
    return fc.naive_window_forecast(ops.return_features(tables.bars(spark, root)))


def evaluate_naive_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The naive model's MSE and MAE on each symbol's held-out test windows."""
    return fc.evaluate_naive(ops.training_rows(tables.bars(spark, root)))


def evaluate_linear_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """Errors of per-symbol linear forecasters on held-out later windows, next to the naive forecast's."""
    return fc.evaluate_linear(fc.mean_windows(ops.return_features(tables.bars(spark, root))))


def linear_forecast_prices(spark: SparkSession, root: str) -> DataFrame:
    """The next five closes of every symbol by its linear forecaster, fitted on the whole history."""
    bars = tables.bars(spark, root)
    return fc.linear_prices(fc.mean_windows(ops.return_features(bars)), ops.latest_window(bars))


def forecast_response(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol response maps of actual and predicted prices, with the JSON text."""
    return fc.forecast_response(fc.naive_forecast_prices(tables.bars(spark, root)))


def anchored_forecast_series(spark: SparkSession, root: str) -> DataFrame:
    """Actual and predicted chart lines, the predicted one starting at the last actual point."""
    return fc.anchored_series(fc.naive_forecast_prices(tables.bars(spark, root)))


def price_history_series(spark: SparkSession, root: str) -> DataFrame:
    """The last 252 closes of every symbol, numbered in date order."""
    return fc.price_history(tables.bars(spark, root))


def return_series(spark: SparkSession, root: str) -> DataFrame:
    """The last 252 rows of returns per symbol in long form, one series per feature."""
    return fc.return_series(ops.return_features(tables.bars(spark, root)))


def candlestick_rows(spark: SparkSession, root: str) -> DataFrame:
    """The last 100 bars per symbol at consecutive positions, with their direction."""
    return fc.candlesticks(tables.bars(spark, root))


# ---------------------------------------------------------------- SQL statements of the same results

# h-th Monday-to-Friday day after d; a weekend d first moves to the next Monday.
BUSINESS_DAY_SQL = """
  (CASE WHEN isodow({d}) >= 6 THEN {d} + (8 - isodow({d}))::INTEGER ELSE {d} END)
  + ({h} + 2 * floor((CASE WHEN isodow({d}) >= 6 THEN 0 ELSE isodow({d}) - 1 END + {h}) / 5))::INTEGER
"""

NEXT_BUSINESS_DAYS_SQL = f"""
WITH l AS (SELECT symbol, max(date) AS last_date FROM bars WHERE symbol IS NOT NULL GROUP BY symbol),
h AS (SELECT unnest(range(1, 6)) AS h)
SELECT symbol, CAST(h AS INTEGER) AS h, last_date, CAST({BUSINESS_DAY_SQL.format(d="last_date", h="h")} AS DATE) AS date
FROM l, h
"""

NAIVE_FORECAST_PRICES_SQL = f"""
WITH lw AS ({LATEST_INFERENCE_WINDOW_SQL}),
m AS (SELECT symbol, end_date, last_close, list_avg([r[4] FOR r IN x]) AS r, dates, closes FROM lw),
a AS (SELECT symbol, 'actual' AS type, unnest(dates) AS date, unnest(closes) AS price FROM m),
h AS (SELECT unnest(range(1, 6)) AS h),
p AS (
  SELECT symbol, 'predicted' AS type, CAST({BUSINESS_DAY_SQL.format(d="end_date", h="h")} AS DATE) AS date,
         last_close * exp(h * r) AS price
  FROM m, h)
SELECT symbol, type, date, round_even(price * 100, 0) / 100 + 0e0 AS price FROM a
UNION ALL
SELECT symbol, type, date, round_even(price * 100, 0) / 100 + 0e0 AS price FROM p
"""

PRICE_HISTORY_SERIES_SQL = """
WITH c AS (
  SELECT symbol, date, CAST(close AS DOUBLE) AS price,
         row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
  FROM bars WHERE close IS NOT NULL AND symbol IS NOT NULL)
SELECT symbol, date, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER) AS row_no, price
FROM c WHERE rn <= 252
"""

CANDLESTICK_ROWS_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
  FROM bars WHERE symbol IS NOT NULL)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER) AS position, date,
       CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
       CAST(close AS DOUBLE) AS close, volume,
       CASE WHEN close IS NULL OR open IS NULL THEN NULL WHEN close > open THEN 'up' ELSE 'down' END AS direction
FROM c WHERE rn <= 100
"""

RETURN_SERIES_SQL = f"""
WITH rf AS ({RETURN_FEATURES_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM rf)
SELECT symbol, date, s.series, s.value FROM (
  SELECT symbol, date, unnest([
    {{'series': 'open_r', 'value': open_r}}, {{'series': 'high_r', 'value': high_r}},
    {{'series': 'low_r', 'value': low_r}}, {{'series': 'close_r', 'value': close_r}},
    {{'series': 'volume_r', 'value': volume_r}}]) AS s
  FROM k WHERE rn <= 252)
"""

NAIVE_WINDOW_FORECAST_SQL = f"""
WITH rf AS ({RETURN_FEATURES_SQL}),
w AS (
  SELECT symbol, date AS end_date, lag(date, 99) OVER o AS start_date,
         avg(close_r) OVER (o ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS predicted_r
  FROM rf WINDOW o AS (PARTITION BY symbol ORDER BY date)),
h AS (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS h)
SELECT symbol, start_date, end_date, h, predicted_r FROM w, h WHERE start_date IS NOT NULL
"""

EVALUATE_NAIVE_BASELINE_SQL = f"""
WITH g AS ({GENERATE_TRAINING_SAMPLES_SQL}),
t AS (SELECT symbol, list_avg([r[4] FOR r IN x]) AS p, y FROM g WHERE split = 'test'),
e AS (SELECT symbol, p - unnest(y) AS err FROM t)
SELECT symbol, (SELECT count(*) FROM t WHERE t.symbol = e.symbol) AS n_windows,
       avg(err * err) AS mse, avg(abs(err)) AS mae
FROM e GROUP BY symbol
"""
