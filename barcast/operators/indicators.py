"""Technical indicators of the close: moving averages, MACD and relative strength.

Each value depends on the one before it, which no window frame can express, so
every symbol's closes are worked through in date order as one group.  A symbol has
one bar per trading day, so a group is bounded by the calendar.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDICATORS = ["ema_12", "ema_26", "macd", "macd_signal", "rsi_14"]


def _moving_average(values: pd.Series, rows: int) -> pd.Series:
    return values.ewm(span=rows, adjust=False).mean()


def _smoothed(moves: pd.Series, rows: int) -> pd.Series:
    """The mean of the first ``rows`` day-to-day moves, then moved 1/``rows`` of the way to each later one."""
    seeded = moves.copy()
    seeded.iloc[:rows] = float("nan")
    seeded.iloc[rows:rows + 1] = moves.iloc[1:rows + 1].mean()
    return seeded.ewm(alpha=1 / rows, adjust=False).mean()


def _of_symbol(bars: pd.DataFrame) -> pd.DataFrame:
    bars = bars.drop_duplicates("date").sort_values("date")
    close = bars["close"]
    fast, slow = _moving_average(close, 12), _moving_average(close, 26)
    change = close.diff().fillna(0.0)
    gain, loss = _smoothed(change.clip(lower=0), 14), _smoothed(-change.clip(upper=0), 14)
    return bars[["symbol", "date"]].assign(ema_12=fast, ema_26=slow, macd=fast - slow,
                                           macd_signal=_moving_average(fast - slow, 9), rsi_14=100 * gain / (gain + loss))


def technical_indicators(bars: DataFrame) -> DataFrame:
    """One row per bar with a close above zero; repeated copies of a bar count once.

    ``rsi_14`` is null before a symbol's fifteenth such bar and while its close has never moved.
    """
    closes = bars.where("symbol is not null and close > 0").select("symbol", "date", F.col("close").cast("double").alias("close"))
    schema = "symbol string, date date, " + ", ".join(f"{name} double" for name in INDICATORS)
    return closes.groupBy("symbol").applyInPandas(_of_symbol, schema)
