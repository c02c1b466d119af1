"""Per-symbol log returns, trimming, chronological splits and sliding windows.

All operators here run as window functions partitioned by ``symbol`` and ordered
by ``date``.  Row position carries meaning (a "day" is a row, not a calendar
day), so frames are always ROWS frames and date gaps are never filled.  One
symbol holds at most one row per trading day, so a partition is bounded by the
calendar (a few thousand rows) whatever the total table size; chaining the
operators keeps that single hash partitioning, so the whole chain costs one
shuffle of the bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.market import FEATURES, PRICE_COLUMNS, log_return
from barcast.operators.asof import with_latest

BACKWARD = 100
FORWARD = 5
RATIOS = (0.8, 0.1, 0.1)
LOWER_Q = 0.001
UPPER_Q = 0.999


def by_symbol(*extra: str) -> Window:
    return Window.partitionBy("symbol", *extra).orderBy("date")


def target_columns(forward: int = FORWARD) -> list[str]:
    return [f"close_r{s}" for s in range(1, forward + 1)]


def spread_by_symbol(df: DataFrame) -> DataFrame:
    """Hash-partition by symbol into ``spark.sql.shuffle.partitions`` partitions.

    Window outputs here can be far larger than their input (a window of B rows
    per row), so the partition count is fixed up front instead of being shrunk
    to the small input size; every later window over ``symbol`` reuses it.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "symbol")


def defined_returns(bars: DataFrame) -> DataFrame:
    """Bars with the five log returns, keeping only rows where all five are defined.

    A return is null on a symbol's first row, or when either price is null or
    not above zero; such rows are dropped.  Repeated copies of a (symbol, date)
    bar count once.
    """
    w = by_symbol()
    b = spread_by_symbol(bars.select("symbol", "date", *PRICE_COLUMNS))
    b = b.select("symbol", "date", *PRICE_COLUMNS, F.lag("date").over(w).alias("_prev_date"))
    b = b.where(F.col("_prev_date").isNull() | (F.col("_prev_date") != F.col("date"))).drop("_prev_date")
    rets = [log_return(F.col(c), F.lag(c).over(w)).alias(f"{c}_r") for c in PRICE_COLUMNS]
    out = b.select("symbol", "date", F.col("close").cast("double").alias("close"), *rets)
    return out.where(" AND ".join(f"{f} IS NOT NULL" for f in FEATURES))


def adjusted_prices(bars: DataFrame, steps: DataFrame) -> DataFrame:
    """Prices times the product of their symbol's ``steps`` (symbol, date, step) on all later dates, so that splits leave no jumps."""
    later = Window.partitionBy("symbol").orderBy(F.desc("date"))
    # the nearest later step is the latest one when dates count backwards
    ahead = steps.select("symbol", (-F.unix_date("date")).alias("back"), F.sum(F.log("step")).over(later).alias("total"))
    found = with_latest(bars.withColumn("back", -F.unix_date("date") - 1), ahead, ["symbol"], "back", "left")
    factor = F.exp(F.coalesce("found.total", F.lit(0.0)))
    return found.select("date", "symbol", factor.alias("factor"),
                        *((F.col(c).cast("double") * factor).alias(c) for c in ("open", "high", "low", "close")))


def add_targets(rets: DataFrame, forward: int = FORWARD) -> DataFrame:
    """Add close_r1..close_rH (one-day close returns 1..H rows later) and drop rows lacking any."""
    w = by_symbol()
    tcols = target_columns(forward)
    out = rets.select("*", *[F.lead("close_r", s).over(w).alias(c) for s, c in enumerate(tcols, 1)])
    return out.where(" AND ".join(f"{c} IS NOT NULL" for c in tcols))


def return_features(bars: DataFrame, forward: int = FORWARD) -> DataFrame:
    """Daily log returns of OHLCV plus the next ``forward`` close returns as targets."""
    return add_targets(defined_returns(bars), forward)


def feature_changes(old_bars: DataFrame, new_bars: DataFrame, symbols: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """The return features that differ between two versions of the bars of ``symbols`` (symbol).

    ``change`` is added, removed or changed; the other columns hold the new row, null if removed.  A bar also
    affects the row after it and the targets before it, so whole histories are compared, but only those of ``symbols``.
    """
    keys, values = ["symbol", "date"], ["close", *FEATURES, *target_columns()]
    old, new = (return_features(bars.join(symbols, "symbol", "left_semi")) for bars in (old_bars, new_bars))
    both = new.select(*keys, F.struct(*values).alias("new")).join(old.select(*keys, F.struct(*values).alias("old")), keys, "full_outer")
    differs = F.greatest(*(F.abs(F.col(f"new.{v}") - F.col(f"old.{v}")) for v in values)) > tolerance
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed")
    return both.select(*keys, change.alias("change"), *(f"new.{v}" for v in values)).where("change is not null")


def quantile_bounds(features: DataFrame, lower_q: float = LOWER_Q, upper_q: float = UPPER_Q) -> DataFrame:
    """Exact, linearly interpolated lower and upper quantiles of each feature per symbol."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in FEATURES:
        aggs.append(F.percentile(f, F.array(F.lit(lower_q), F.lit(upper_q))).alias(f))
    wide = features.groupBy("symbol").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f)[0].alias("lower"), F.col(f)[1].alias("upper"))
        for f in FEATURES]))
    return wide.select("symbol", "n", stacked.alias("b")).select(
        "symbol", "b.feature", "n", "b.lower", "b.upper")


def trim_extremes(features: DataFrame, lower_q: float = LOWER_Q, upper_q: float = UPPER_Q,
                  columns: list[str] | None = None) -> DataFrame:
    """Keep rows whose listed features lie strictly inside the symbol's quantile bounds.

    Bounds are computed over all of the symbol's rows as whole-partition window
    aggregates, so no join and no second shuffle is needed.
    """
    columns = columns or FEATURES
    w = Window.partitionBy("symbol")
    bounds = [F.percentile(f, F.array(F.lit(lower_q), F.lit(upper_q))).over(w).alias(f"_q_{f}")
              for f in columns]
    cond: Column | None = None
    for f in columns:
        ok = (F.col(f) > F.col(f"_q_{f}")[0]) & (F.col(f) < F.col(f"_q_{f}")[1])
        cond = ok if cond is None else cond & ok
    return features.select("*", *bounds).where(cond).drop(*[f"_q_{f}" for f in columns])


def within_bounds(features: DataFrame, bounds: DataFrame) -> DataFrame:
    """Keep rows whose features all lie strictly inside ``bounds`` (symbol, feature, lower, upper).

    Features without a row in ``bounds`` are not limited; symbols without any row are dropped.
    """
    limits = bounds.groupBy(F.col("symbol").alias("_of")).agg(
        *[F.first(F.when(F.col("feature") == f, F.struct("lower", "upper")), ignorenulls=True).alias(f"_q_{f}") for f in FEATURES])
    rows = features.join(limits, F.col("symbol") == F.col("_of"))
    for f in FEATURES:
        rows = rows.where(F.col(f"_q_{f}").isNull() | ((F.col(f) > F.col(f"_q_{f}.lower")) & (F.col(f) < F.col(f"_q_{f}.upper"))))
    return rows.select(*features.columns)


def normalised_ratios(ratios=RATIOS) -> tuple[float, float, float]:
    total = float(sum(ratios))
    return tuple(float(r) / total for r in ratios)


def chronological_split(rows: DataFrame, ratios=RATIOS) -> DataFrame:
    """Tag each symbol's rows in date order as train, validation or test.

    The first floor(n * r0) rows train, the next floor(n * r1) validate and the
    rest test, with the ratios normalised to sum to one (as doubles).
    """
    r0, r1, _ = normalised_ratios(ratios)
    w = by_symbol()
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    n_train = F.floor(n * F.lit(r0))
    n_val = F.floor(n * F.lit(r1))
    rn = F.row_number().over(w)
    out = rows.select("*", rn.alias("row_no"), n_train.alias("_nt"), n_val.alias("_nv"))
    split = (F.when(F.col("row_no") <= F.col("_nt"), "train")
             .when(F.col("row_no") <= F.col("_nt") + F.col("_nv"), "validation")
             .otherwise("test"))
    return out.withColumn("split", split).drop("_nt", "_nv")


def windows(rows: DataFrame, backward: int = BACKWARD, forward: int = FORWARD,
            align: str = "start", within: list[str] | None = None, x: Column | None = None) -> DataFrame:
    """Stride-1 windows of ``backward`` consecutive rows per symbol and ``within``, none crossing a change of ``within``.

    ``x`` holds the rows in date order as [open_r, high_r, low_r, close_r, volume_r],
    or the value of the aggregate given as ``x`` over these rows.
    ``align="start"`` pairs a window with the targets of its first row, which lie
    inside the window (the pairing the served forecasters were trained with);
    ``align="end"`` pairs it with the targets of its last row, so every target
    follows the window.
    """
    within = within or []
    # ``within`` columns (the split) come first in the sort of the short rows, so the
    # far longer windows leave in their order and can be written by split unsorted.
    w = Window.partitionBy(*within, "symbol").orderBy("date")
    frame = w.rowsBetween(-(backward - 1), 0)
    tcols = target_columns(forward)
    x = (F.collect_list(F.array(*[F.col(f) for f in FEATURES])) if x is None else x).over(frame)
    if align == "start":
        y = F.array(*[F.lag(c, backward - 1).over(w) for c in tcols])
    elif align == "end":
        y = F.array(*[F.col(c) for c in tcols])
    else:
        raise ValueError("align must be 'start' or 'end'")
    start = F.lag("date", backward - 1).over(w)
    out = rows.select("symbol", *within, start.alias("start_date"), F.col("date").alias("end_date"),
                      x.alias("x"), y.alias("y"))
    return out.where("start_date is not null")


def training_rows(bars: DataFrame, forward: int = FORWARD, ratios=RATIOS, trim: bool = True) -> DataFrame:
    """Return features, trimmed (optionally) and tagged with their chronological split."""
    feats = return_features(bars, forward)
    if trim:
        feats = trim_extremes(feats)
    return chronological_split(feats, ratios)


def training_samples(bars: DataFrame, backward: int = BACKWARD, forward: int = FORWARD,
                     ratios=RATIOS, trim: bool = True, align: str = "start") -> DataFrame:
    """Windows of ``backward`` rows inside each (symbol, split); none crosses a split boundary."""
    rows = training_rows(bars, forward, ratios, trim)
    return windows(rows, backward, forward, align, within=["split"])


def leak_free_samples(bars: DataFrame, bounds: DataFrame | None = None, backward: int = BACKWARD, forward: int = FORWARD,
                      ratios=RATIOS) -> DataFrame:
    """Windows per (symbol, split) labelled with the returns after their last day, none of which lie in a later split.

    Rows are split before trimming, and trimmed by ``bounds`` (symbol, feature, lower,
    upper); by default these are the quantiles of the symbol's training rows alone.
    """
    rows = chronological_split(return_features(bars, forward), ratios)
    # the targets of the last rows of a split belong to the next one
    reaches = (F.col("split") != "test") & ~F.lead("split", forward).over(by_symbol()).eqNullSafe(F.col("split"))
    rows = rows.withColumn("_reaches", reaches)
    if bounds is None:
        bounds = quantile_bounds(rows.where(F.col("split") == "train"))
    kept = within_bounds(rows, bounds)
    own = kept.select("symbol", "split", "date", *FEATURES,
                      *[F.when(~F.col("_reaches"), F.col(c)).alias(c) for c in target_columns(forward)])
    return windows(own, backward, forward, align="end", within=["split"]).where(F.col("y")[0].isNotNull())


def window_weights(rows: DataFrame, backward: int = BACKWARD) -> DataFrame:
    """Add ``weight``: how many stride-1 windows of ``backward`` rows in the (symbol, split) hold the row."""
    w = by_symbol("split")
    i = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol", "split"))
    weight = F.least(i, n - backward) - F.greatest(F.lit(0), i - backward + 1) + 1
    return rows.withColumn("weight", F.when(n >= backward, weight).otherwise(0))


def scaler_stats(rows: DataFrame, backward: int = BACKWARD, split: str = "train") -> DataFrame:
    """Mean and population variance of each feature over all values inside the ``split`` windows.

    A row counts once per window that holds it; the weights make this exact
    without materialising the windows.
    """
    r = window_weights(rows.where(F.col("split") == split), backward).where(F.col("weight") > 0)
    ws = Window.partitionBy("symbol")
    tot = F.sum("weight").over(ws)
    means = [(F.sum(F.col("weight") * F.col(f)).over(ws) / tot).alias(f"_m_{f}") for f in FEATURES]
    r = r.select("symbol", "weight", *FEATURES, tot.alias("_tot"), *means)
    aggs = [F.first("_tot").alias("n_values")]
    for f in FEATURES:
        aggs.append(F.first(f"_m_{f}").alias(f"m_{f}"))
        aggs.append((F.sum(F.col("weight") * (F.col(f) - F.col(f"_m_{f}")) ** 2) / F.first("_tot"))
                    .alias(f"v_{f}"))
    wide = r.groupBy("symbol").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"), F.col(f"v_{f}").alias("variance"))
        for f in FEATURES]))
    return wide.select("symbol", F.col("n_values").cast("bigint").alias("n_values"), stacked.alias("s")).select(
        "symbol", "s.feature", "n_values", "s.mean", "s.variance")


def standardise(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Add f_z = (f_r - mean) / max(sqrt(variance), 1e-7) for the five features.

    ``stats`` has one row per (symbol, feature); it is pivoted to one row per
    symbol and joined on symbol (co-partitioned with ``rows``).
    """
    aggs = []
    for f in FEATURES:
        aggs.append(F.max(F.when(F.col("feature") == f, F.col("mean"))).alias(f"_m_{f}"))
        aggs.append(F.max(F.when(F.col("feature") == f, F.col("variance"))).alias(f"_v_{f}"))
    wide = stats.groupBy("symbol").agg(*aggs)
    j = rows.join(wide, "symbol")
    z = [((F.col(f) - F.col(f"_m_{f}")) / F.greatest(F.sqrt(F.col(f"_v_{f}")), F.lit(1e-7)))
         .alias(f.replace("_r", "_z")) for f in FEATURES]
    return j.select(*rows.columns, *z)


def batch_assignment(samples: DataFrame, batch_size: int = 64, seed: int = 42) -> DataFrame:
    """Give each window a batch number in its (symbol, split): a seeded shuffle cut into batches.

    The order is a hash of (seed, symbol, split, start_date), so it is the same on
    every run and partitioning.
    """
    key = F.xxhash64(F.lit(seed), F.col("symbol"), F.col("split"), F.col("start_date"))
    w = Window.partitionBy("symbol", "split").orderBy(key, F.col("start_date"))
    return samples.withColumn("batch", ((F.row_number().over(w) - 1) / batch_size).cast("int"))


def latest_window(bars: DataFrame, backward: int = BACKWARD) -> DataFrame:
    """Each symbol's last ``backward`` rows with all five returns defined, untrimmed, as one window.

    Symbols with fewer rows get none.  The row limit plans as a per-partition
    group limit before the window, so only ``backward`` rows per symbol move on.
    """
    rets = defined_returns(bars)
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    last = rets.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= backward)
    rows = F.array_sort(F.collect_list(F.struct(
        "date", "close", F.array(*[F.col(f) for f in FEATURES]).alias("x"))))
    g = last.groupBy("symbol").agg(rows.alias("rows")).where(F.size("rows") == backward)
    return g.select(
        "symbol",
        F.element_at("rows", -1)["date"].alias("end_date"),
        F.element_at("rows", -1)["close"].alias("last_close"),
        F.col("rows.x").alias("x"),
        F.col("rows.date").alias("dates"),
        F.col("rows.close").alias("closes"),
    )
