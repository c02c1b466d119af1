"""For every symbol, the others whose daily returns moved most closely with its own.

Symbols are dealt into blocks, and each pair of blocks is one task's work: a few matrix
products give the sums behind all its correlations, missing days left out pair by pair.  A task
passes on only the closest peers of each symbol, so what is sent grows with the symbols, not with the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.returns import defined_returns

PEERS = 10
DAYS = 252
#: Fewest days on which both symbols have a return.
LEAST_DAYS = 100
BLOCK_SYMBOLS = 1000
_FOUND = "symbol string, peer string, n_days long, correlation double"


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(days, correlation) of every row of ``a`` with every row of ``b`` over the days that neither lacks (NaN).

    The correlation is NaN where either row is constant on these days.
    """
    (has_a, x), (has_b, y) = ((~np.isnan(v) * 1.0, np.nan_to_num(v - np.nanmean(v, axis=1, keepdims=True))) for v in (a, b))
    n = has_a @ has_b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x, sum_y = x @ has_b.T, has_a @ y.T
        square_x, square_y = (x * x) @ has_b.T, has_a @ (y * y).T
        spread_x, spread_y = square_x - sum_x ** 2 / n, square_y - sum_y ** 2 / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    return n, np.where((spread_x > 1e-12 * square_x) & (spread_y > 1e-12 * square_y), found, np.nan)


def _closest(rows: pd.DataFrame) -> pd.DataFrame:
    """The closest peers of the symbols of one block among those of another."""
    own, others = (rows[rows.role == role].sort_values("symbol") for role in (0, 1))
    if own.empty or others.empty:
        return pd.DataFrame(columns=["symbol", "peer", "n_days", "correlation"])
    days, found = correlations(*(np.array(side.returns.tolist(), float) for side in (own, others)))
    symbols, peers = own.symbol.to_numpy(), others.symbol.to_numpy()
    found = np.where((days >= LEAST_DAYS) & (symbols[:, None] != peers), found, np.nan)
    best = np.argsort(-found, axis=1, kind="stable")[:, :PEERS]  # NaN comes last; equal ones stay in the order of symbols
    i = np.repeat(np.arange(len(symbols)), best.shape[1])
    top = pd.DataFrame({"symbol": symbols[i], "peer": peers[best.ravel()], "n_days": days[i, best.ravel()].astype(int),
                        "correlation": found[i, best.ravel()]})
    return top.dropna()


def correlated_peers(bars: DataFrame) -> DataFrame:
    """(symbol, rank, peer, n_days, correlation) over the latest ``DAYS`` dates on which any symbol has a return."""
    rets = defined_returns(bars).select("symbol", "date", "close_r")
    year = [r["date"] for r in rets.select("date").distinct().orderBy(F.desc("date")).limit(DAYS).collect()]
    day = F.map_from_entries(F.collect_list(F.struct("date", "close_r")))
    vectors = (rets.where(F.col("date").isin(year)).groupBy("symbol").agg(day.alias("day"))
               .select("symbol", F.array(*(F.coalesce(F.try_element_at("day", F.lit(d)), F.lit(float("nan"))) for d in year)).alias("returns")))
    blocks = -(-max(rets.select("symbol").distinct().count(), 1) // BLOCK_SYMBOLS)
    vectors = vectors.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = vectors.select(F.col("block").alias("a"), every.alias("b"), F.lit(0).alias("role"), "symbol", "returns")
    others = vectors.select(every.alias("a"), F.col("block").alias("b"), F.lit(1).alias("role"), "symbol", "returns")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    return (own.unionByName(others).groupBy("a", "b").applyInPandas(_closest, _FOUND).withColumn("rank", rank)
            .where(F.col("rank") <= PEERS).select("symbol", "rank", "peer", "n_days", "correlation"))
