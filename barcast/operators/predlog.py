"""The prediction log: canonical model keys, newest forecasts, price paths and realized accuracy.

A logged forecast starts from the symbol's last usable bar on or before its date, found by an
as-of join.  Usable bars are numbered per symbol, so the return that followed a forecast by h rows is
found by number.
"""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from barcast.functions.market import business_day_after, round_cents
from barcast.operators.asof import with_latest
from barcast.operators.returns import by_symbol, defined_returns

LOG_KEY = ["date", "config", "symbol", "n_days_backward", "n_days_forward"]


class _BadConstant(ValueError):
    pass


def _reject_constant(name):
    raise _BadConstant(name)


def _canonical_value(v):
    if isinstance(v, dict):
        return {k: _canonical_value(x) for k, x in v.items() if k != "name"}
    if isinstance(v, list):
        return [_canonical_value(x) for x in v]
    return _canonical_number(v) if isinstance(v, Decimal) else v


def _canonical_number(number: Decimal) -> int | list[str]:
    """Short whole numbers as they are; others as digits and power of ten, so that equal values look alike."""
    sign, digits, power = number.as_tuple()
    text = "".join(map(str, digits))
    bare = text.strip("0")
    power += len(text) - len(text.rstrip("0"))
    if not bare:
        return 0
    if 0 <= power and len(bare) + power <= 30:
        return int(bare) * 10 ** power * (-1 if sign else 1)
    return ["number", f"{'-' if sign else ''}{bare}e{power}"]


def canonical_text(config: str | None) -> str | None:
    """Canonical JSON of a model config: members named "name" dropped at any depth,
    object members sorted, numbers compared by value.  Invalid JSON maps to itself,
    marked so that it never equals a valid config."""
    if config is None:
        return None
    try:
        value = json.loads(config, parse_constant=_reject_constant, parse_int=Decimal, parse_float=Decimal)
    except (ValueError, RecursionError, InvalidOperation):
        return "\u0000invalid\u0000" + config
    return json.dumps(_canonical_value(value), sort_keys=True, separators=(",", ":"))


def _canonical_series(configs: pd.Series) -> pd.Series:
    return configs.map(canonical_text)


def canonical_config(col):
    """Column of canonical config texts, computed in Arrow batches."""
    return pandas_udf(_canonical_series, StringType())(col)


def config_groups(log: DataFrame) -> DataFrame:
    """(config, canonical, representative) for every distinct config text.

    Only distinct config texts cross into Python (Arrow batches), each once.  A window gives
    the representative: a join on the canonical form would filter by it first, for every log row.
    """
    distinct = log.select("config").where(F.col("config").isNotNull()).distinct()
    canon = distinct.withColumn("canonical", canonical_config("config"))
    return canon.withColumn("representative", F.min("config").over(Window.partitionBy("canonical")))


def canonical_model_groups(log: DataFrame) -> DataFrame:
    groups = config_groups(log)
    j = log.join(groups, "config")
    return j.groupBy("representative").agg(
        F.countDistinct("config").alias("n_configs"), F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def with_representative(log: DataFrame) -> DataFrame:
    groups = config_groups(log).select("config", "representative")
    return log.join(groups, "config")


def latest_logged(log: DataFrame) -> DataFrame:
    """Newest row per (symbol, canonical model, B, H): greatest date, then smallest id."""
    j = with_representative(log.where(F.col("symbol").isNotNull()))
    keys = ["symbol", "representative", "n_days_backward", "n_days_forward"]
    g = j.groupBy(*keys).agg(
        F.max_by(F.struct("id", "date", "value"), F.struct(F.col("date"), -F.col("id"))).alias("w"),
        F.count(F.lit(1)).alias("n_logged"))
    return g.select(*keys, "w.id", "w.date", "w.value", "n_logged")


def usable_bars(bars: DataFrame) -> DataFrame:
    """Bars with a close above zero, numbered per symbol, with the return from the previous one."""
    b = bars.where(F.col("symbol").isNotNull() & (F.col("close") > 0)).select(
        "symbol", "date", F.col("close").cast("double").alias("close")).dropDuplicates(["symbol", "date"])
    w = Window.partitionBy("symbol").orderBy("date")
    return b.select("symbol", "date", "close", F.row_number().over(w).alias("idx"),
                    F.log(F.col("close") / F.lag("close").over(w)).alias("ret"))


def anchor(log: DataFrame, usable: DataFrame) -> DataFrame:
    """Log rows with their anchor: the symbol's last usable bar dated on or before the log date."""
    found = with_latest(log, usable.select("symbol", "date", "close", "idx"), ["symbol"], "date")
    return found.select(*log.columns, F.col("found.date").alias("anchor_date"), F.col("found.close").alias("anchor_close"),
                        F.col("found.idx").alias("anchor_idx"))


def logged_prices(log: DataFrame, bars: DataFrame) -> DataFrame:
    """Each logged forecast compounded from its anchor close into a dated price path."""
    a = anchor(log.select("id", "symbol", "date", "value"), usable_bars(bars))
    so_far = F.aggregate(F.slice("value", 1, F.col("h")), F.lit(0.0), lambda total, r: total + r)
    return (a.select("*", F.posexplode("value").alias("i", "r")).withColumn("h", F.col("i") + 1)
            .select("id", "symbol", "h", business_day_after(F.col("anchor_date"), F.col("h")).alias("date"),
                    (F.col("anchor_close") * F.exp(so_far)).alias("price"), "anchor_date", "anchor_close"))


def realized_errors(log: DataFrame, bars: DataFrame, keep_return: bool = False) -> DataFrame:
    """One row per anchored log row and horizon with ``err`` = forecast return minus realized return.

    ``err`` is null where the forecast or the bar is missing; a row without forecasts has a single null.
    With ``keep_return``, the realized return stays as ``ret``.
    """
    usable = usable_bars(bars)
    forecasts = F.slice("value", 1, F.greatest(F.least("n_days_forward", F.size("value")), F.lit(0)))
    a = anchor(log, usable).select(*log.columns, "anchor_idx", F.posexplode_outer(forecasts).alias("i", "p")).drop("value")
    rets = usable.select("symbol", F.col("idx").alias("at"), "ret")
    return (a.withColumn("at", F.col("anchor_idx") + F.col("i") + 1).join(rets, ["symbol", "at"], "left")
            .withColumn("h", F.col("i") + 1).withColumn("err", F.col("p") - F.col("ret"))
            .drop("at", "i", "p", "anchor_idx", *([] if keep_return else ["ret"])))


def realized_accuracy(log: DataFrame, bars: DataFrame) -> DataFrame:
    """Per anchored log row: realized horizons and the MSE and MAE over them (null when none)."""
    keys = ["id", "symbol", "date", "n_days_forward"]
    return realized_errors(log.select(*keys, "value"), bars).groupBy(*keys).agg(
        F.count("err").cast("int").alias("n_realized"), F.avg(F.col("err") * F.col("err")).alias("mse"), F.avg(F.abs("err")).alias("mae"))


def answer_requests(requests: DataFrame, log: DataFrame, bars: DataFrame) -> DataFrame:
    """Each request (request_id, symbol, n_days_backward, n_days_forward, date) with the newest forecast logged until its date.

    Of forecasts logged on one day the smallest id counts.  ``predicted`` maps dates to
    prices in cents.  Requests that no logged forecast fits have nulls.
    """
    asked = ["symbol", "n_days_backward", "n_days_forward"]
    first = F.min_by(F.struct("id", "value"), "id").alias("first")
    log = log.groupBy(*asked, "date").agg(first).select(*asked, "date", "first.*")
    day = F.struct(F.date_format("date", "yyyy-MM-dd").alias("key"), round_cents(F.col("price")).alias("value"))
    prices = logged_prices(log, bars).groupBy("id").agg(F.map_from_entries(F.array_sort(F.collect_list(day))).alias("predicted"))
    found = with_latest(requests, log.drop("value").join(prices, "id", "left"), asked, "date", "left")
    return found.select("request_id", "symbol", F.col("found.id").alias("prediction_id"), F.col("found.date").alias("forecast_date"),
                        F.datediff("date", "found.date").alias("age_days"), "found.predicted")


def model_scorecard(log: DataFrame, bars: DataFrame) -> DataFrame:
    errs = realized_errors(log.where(F.col("symbol").isNotNull()), bars).where("err is not null")
    groups = config_groups(log).select("config", "representative")
    j = errs.join(groups, "config")
    return j.groupBy("representative", "n_days_backward", "n_days_forward", F.col("h").cast("int").alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("symbol").alias("n_symbols"),
        F.avg(F.col("err") * F.col("err")).alias("mse"), F.avg(F.abs("err")).alias("mae"))


def with_naive(log: DataFrame, bars: DataFrame) -> DataFrame:
    """Log rows with ``naive``: the mean close return of the last n_days_backward return rows dated on or before their date.

    Rows with too few such rows are left out.  The means are differences of running sums, so a long history costs no more.
    """
    rows = by_symbol()
    rets = defined_returns(bars).select("symbol", "date", F.row_number().over(rows).alias("idx"), F.sum("close_r").over(rows).alias("total"))
    found = with_latest(log.where("n_days_backward > 0 and symbol is not null"), rets, ["symbol"], "date")
    found = found.select(*log.columns, F.col("found.total").alias("total"), (F.col("found.idx") - F.col("n_days_backward")).alias("before"))
    start = rets.select("symbol", F.col("idx").alias("before"), F.col("total").alias("earlier"))
    return (found.where("before >= 0").join(start, ["symbol", "before"], "left")
            .withColumn("naive", (F.col("total") - F.coalesce("earlier", F.lit(0.0))) / F.col("n_days_backward")).drop("total", "before", "earlier"))


def against_naive(log: DataFrame, groups: DataFrame, bars: DataFrame) -> DataFrame:
    """Mean absolute errors of each canonical model and of the naive forecast over the same realized pairs.

    ``log`` has the column ``naive``; ``groups`` are the ``config_groups`` of the whole log.
    """
    errs = realized_errors(log, bars, keep_return=True).where("err is not null")
    j = errs.join(groups.select("config", "representative"), "config")
    off = j.groupBy("representative", "n_days_backward", "n_days_forward").agg(
        F.count("*").alias("n"), F.countDistinct("symbol").alias("n_symbols"),
        F.avg(F.abs("err")).alias("model_mae"), F.avg(F.abs(F.col("naive") - F.col("ret"))).alias("naive_mae"))
    return off.withColumn("beats", F.col("model_mae") < F.col("naive_mae"))


def append_new(log: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows whose key is not yet logged, with fresh ids above every existing id.

    ``incoming`` is deduplicated on the key (first write wins within the batch
    by smallest value); the id offset is one scalar from the log.
    """
    fresh = incoming.join(log.select(*LOG_KEY), [log[k].eqNullSafe(incoming[k]) for k in LOG_KEY], "left_anti")
    fresh = fresh.dropDuplicates(LOG_KEY)
    top = log.agg(F.max("id")).first()[0] or 0
    return fresh.withColumn("id", F.lit(top + 1) + F.monotonically_increasing_id()).select(
        "id", "date", "config", "symbol", "n_days_backward", "n_days_forward", "value")
