"""Linear forecasts for any pair of day counts, as forecast requests ask for them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.market import business_day_after, round_cents
from barcast.operators.returns import defined_returns

#: Fewest windows that a forecast is fitted on.
LEAST_WINDOWS = 100
_FOUND = "symbol string, n_days_backward int, n_days_forward int, last_date date, prices array<double>"


def linear_path(returns: np.ndarray, backward: int, forward: int) -> np.ndarray | None:
    """The next ``forward`` returns by one least-squares line each, on the mean of the last ``backward`` returns.

    The lines are fitted on all windows with ``forward`` returns after them; None if these are fewer than ``LEAST_WINDOWS``.
    """
    n = len(returns) - backward - forward + 1
    if n < LEAST_WINDOWS:
        return None
    sums = np.concatenate([[0.0], np.cumsum(returns)])
    means = (sums[backward:] - sums[:-backward]) / backward
    m = means[:n]
    centred = m - m.mean()
    flat = np.ptp(m) < 1e-12
    path = []
    for h in range(1, forward + 1):
        y = returns[backward - 1 + h:][:n]
        slope = 0.0 if flat else centred @ y / (centred @ centred)
        path.append(y.mean() + slope * (means[-1] - m.mean()))
    return np.array(path)


def _of_symbol(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("date")
    returns, found = rows.close_r.to_numpy(), []
    for q in asked.itertuples(index=False):
        path = linear_path(returns, q.n_days_backward, q.n_days_forward)
        if path is not None:
            found.append((*q, rows.date.iloc[-1], (rows.close.iloc[-1] * np.exp(np.cumsum(path))).tolist()))
    return pd.DataFrame(found, columns=[*asked.columns, "last_date", "prices"])


def linear_answers(asked: DataFrame, bars: DataFrame) -> DataFrame:
    """Each of the distinct ``asked`` (symbol, n_days_backward, n_days_forward) with ``status`` and ``predicted``, dates to prices in cents.

    A symbol's history and the day counts asked for it meet in one task; both are bounded by the calendar.
    """
    keys = ["symbol", "n_days_backward", "n_days_forward"]
    rows = defined_returns(bars.join(asked, "symbol", "left_semi"))
    found = (asked.select(*keys).groupBy("symbol").cogroup(rows.select("symbol", "date", "close", "close_r").groupBy("symbol"))
             .applyInPandas(_of_symbol, _FOUND))
    dates = F.transform(F.sequence(F.lit(1), F.col("n_days_forward")),
                        lambda h: F.date_format(business_day_after(F.col("last_date"), h), "yyyy-MM-dd"))
    known = bars.select("symbol").distinct().withColumn("known", F.lit(True))
    status = F.when(F.col("known").isNull(), "unknown_symbol").when(F.col("prices").isNull(), "too_short").otherwise("ok")
    return (asked.select(*keys).join(known, "symbol", "left").join(found, keys, "left")
            .select(*keys, status.alias("status"), F.map_from_arrays(dates, F.transform("prices", round_cents)).alias("predicted")))
