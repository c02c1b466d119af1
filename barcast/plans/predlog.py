"""Jobs over the prediction log: canonical models, newest forecasts, price paths, realized accuracy,
and appending new forecasts where the first write for a key wins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import predlog as pl
from barcast.operators.forecast import mean_close_r
from barcast.operators.returns import BACKWARD, FORWARD, latest_window
from barcast.operators.validate import parse_requests
from barcast.plans.forecast import BUSINESS_DAY_SQL
from barcast.plans.ingest import VALIDATE_FORECAST_REQUESTS_SQL
from barcast.sources import tables
from barcast.sources.store import Store, new_run_id

LOG_COLUMNS = ["id", "date", "config", "symbol", "n_days_backward", "n_days_forward", "value"]
NAIVE_CONFIG = '{"model": "naive"}'
APPENDS = "prediction_log_appends"


def current_log(spark: SparkSession, root: str, store: Store) -> DataFrame:
    """The stored log plus every batch appended to it through the store."""
    return _log_with(spark, root, store, store.parts(APPENDS))


def _log_with(spark: SparkSession, root: str, store: Store, parts: list[str]) -> DataFrame:
    base = tables.predictions(spark, root).select(*LOG_COLUMNS)
    added = [store.path(APPENDS, run_id) for run_id in parts]
    return base.unionByName(spark.read.schema(base.schema).parquet(*added)) if added else base


def append_to_log(spark: SparkSession, root: str, incoming: DataFrame, store: Store) -> DataFrame:
    """Append incoming rows whose key is new; existing rows are never rewritten.  Returns the whole log.

    Each append claims the next place in the log.  A writer that finds it taken reads what the other one
    wrote and tries again, so two appends at the same time log each key once.
    """
    while True:
        parts, run_id = store.parts(APPENDS), new_run_id()
        store.stage(APPENDS, pl.append_new(_log_with(spark, root, store, parts), incoming), run_id)
        if store.claim(APPENDS, len(parts), run_id):
            return current_log(spark, root, store)


def naive_batch(bars: DataFrame, run_date: str, backward: int = BACKWARD, forward: int = FORWARD) -> DataFrame:
    """Today's naive forecasts: per symbol with ``backward`` usable rows, the mean close return repeated."""
    lw = latest_window(bars, backward)
    return lw.select(F.lit(dt.date.fromisoformat(run_date)).alias("date"), F.lit(NAIVE_CONFIG).alias("config"),
                     "symbol", F.lit(backward).cast("int").alias("n_days_backward"),
                     F.lit(forward).cast("int").alias("n_days_forward"),
                     F.array_repeat(mean_close_r(), forward).alias("value"))


def log_predictions(spark: SparkSession, root: str, run_date: str = "2026-12-31",
                    store: Store | None = None) -> DataFrame:
    """Log today's naive forecast of every symbol; keys already logged are skipped."""
    store = Store.for_source(spark, root, store)
    return append_to_log(spark, root, naive_batch(tables.bars(spark, root), run_date), store)


def canonical_model_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of logged configs that describe the same model, ignoring auto-numbered names."""
    return pl.canonical_model_groups(tables.predictions(spark, root))


def latest_logged_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The newest logged forecast per symbol, canonical model and pair of day counts."""
    return pl.latest_logged(tables.predictions(spark, root))


def logged_forecast_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every logged forecast turned into a dated price path from the close it started from."""
    return pl.logged_prices(tables.predictions(spark, root), tables.bars(spark, root))


def realized_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Every logged forecast scored against the returns that followed it."""
    return pl.realized_accuracy(tables.predictions(spark, root), tables.bars(spark, root))


def answer_requests_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Every valid forecast request with the newest fitting forecast in the log; nulls mean it needs a new one."""
    asked = parse_requests(tables.forecast_requests(spark, root)).where("status = 'ok'")
    utc_day = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    return pl.answer_requests(asked.withColumn("date", utc_day), tables.predictions(spark, root), tables.bars(spark, root))


def logged_model_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Realized error of each canonical model's logged forecasts, per horizon."""
    return pl.model_scorecard(tables.predictions(spark, root), tables.bars(spark, root))


def served_models_against_naive(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Whether each model in the log beats the naive forecast for the same days; the naive forecasts are logged beside it."""
    store = Store.for_source(spark, root, store)
    bars, served = tables.bars(spark, root), tables.predictions(spark, root)
    log = pl.with_naive(served.where(F.col("config") != NAIVE_CONFIG), bars)
    incoming = log.select("date", F.lit(NAIVE_CONFIG).alias("config"), "symbol", "n_days_backward", "n_days_forward",
                          F.array_repeat("naive", F.col("n_days_forward")).alias("value")).distinct()
    append_to_log(spark, root, incoming, store)
    return pl.against_naive(log, pl.config_groups(served), bars)


# ---------------------------------------------------------------- SQL statements of the same results

_ANCHOR = """
u AS (
  SELECT DISTINCT symbol, date, CAST(close AS DOUBLE) AS close FROM bars
  WHERE symbol IS NOT NULL AND close > 0),
ub AS (
  SELECT *, row_number() OVER w AS idx, ln(close / lag(close) OVER w) AS ret
  FROM u WINDOW w AS (PARTITION BY symbol ORDER BY date)),
a AS (
  SELECT p.*, b.date AS anchor_date, b.close AS anchor_close, b.idx AS anchor_idx
  FROM predictions p ASOF JOIN ub b ON p.symbol = b.symbol AND p.date >= b.date)
"""

REALIZED_FORECAST_ACCURACY_SQL = f"""
WITH {_ANCHOR},
h AS (SELECT a.id, a.value, a.symbol, a.anchor_idx, unnest(range(1, a.n_days_forward + 1)) AS h FROM a),
e AS (
  SELECT h.id, h.value[h.h] - ub.ret AS err
  FROM h JOIN ub ON ub.symbol = h.symbol AND ub.idx = h.anchor_idx + h.h
  WHERE h.h <= len(h.value) AND h.value[h.h] IS NOT NULL),
g AS (SELECT id, count(*) AS n, avg(err * err) AS mse, avg(abs(err)) AS mae FROM e GROUP BY id)
SELECT a.id, a.symbol, a.date, a.n_days_forward, CAST(coalesce(g.n, 0) AS INTEGER) AS n_realized, g.mse, g.mae
FROM a LEFT JOIN g USING (id)
"""

LOGGED_FORECAST_PRICES_SQL = f"""
WITH {_ANCHOR},
h AS (SELECT a.*, unnest(range(1, len(a.value) + 1)) AS h FROM a)
SELECT id, symbol, CAST(h AS INTEGER) AS h, CAST({BUSINESS_DAY_SQL.format(d="anchor_date", h="h")} AS DATE) AS date,
  anchor_close * exp(list_reduce(list_prepend(0.0::DOUBLE, value[1:h]), lambda x, y: x + y)) AS price,
  anchor_date, anchor_close
FROM h
"""

ANSWER_REQUESTS_FROM_LOG_SQL = f"""
WITH prices AS (
  SELECT id, map_from_entries(list((strftime(date, '%Y-%m-%d'), round_even(price, 2)) ORDER BY date)) AS predicted
  FROM ({LOGGED_FORECAST_PRICES_SQL}) GROUP BY id),
log AS (
  SELECT symbol AS s, n_days_backward AS b, n_days_forward AS f, date, min(id) AS id FROM predictions GROUP BY ALL),
asked AS (
  SELECT request_id, symbol, n_days_backward, n_days_forward, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM ({VALIDATE_FORECAST_REQUESTS_SQL}) WHERE status = 'ok')
SELECT request_id, symbol, log.id AS prediction_id, log.date AS forecast_date,
  CAST(date_diff('day', log.date, day) AS INTEGER) AS age_days, predicted
FROM asked ASOF LEFT JOIN log ON symbol = s AND n_days_backward = b AND n_days_forward = f AND day >= log.date
LEFT JOIN prices ON prices.id = log.id
"""
