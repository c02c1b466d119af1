"""Distribution summaries of returns per (symbol, feature): box numbers, histograms, densities, correlation.

Features are unpivoted to long form (symbol, feature, v) once; every summary is
then a window or grouped aggregate on (symbol, feature), a group bounded by one
symbol's calendar.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.market import FEATURES

BINS = 20
DENSITY_POINTS = 200


def long_features(features: DataFrame) -> DataFrame:
    """(symbol, feature, v) with one row per return row and feature."""
    return features.select("symbol", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in FEATURES])).alias("s")).select(
        "symbol", "s.feature", "s.v")


def box_statistics(features: DataFrame) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR of the box, and the outlier count."""
    lf = long_features(features)
    w = Window.partitionBy("symbol", "feature")
    q = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w)
    t = lf.withColumn("q", q)
    q1, q3 = F.col("q")[0], F.col("q")[2]
    lo_fence, hi_fence = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    g = t.groupBy("symbol", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.first("q").alias("q"),
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo_fence) | (F.col("v") > hi_fence)).alias("n_outliers"))
    return g.select("symbol", "feature", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"), "lower_whisker", "upper_whisker", "n_outliers")


def approx_quantiles(features: DataFrame, probs: list[float], accuracy: int) -> DataFrame:
    """Approximate quantiles per (symbol, feature) with rank error at most n / accuracy.

    ``percentile_approx`` keeps a bounded sketch per group and task, so memory
    does not grow with the history length; every result is a value of the column.
    """
    lf = long_features(features)
    return lf.groupBy("symbol", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", F.array(*[F.lit(p) for p in probs]), accuracy).alias("q"))


def approx_box_statistics(features: DataFrame, accuracy: int = 1000) -> DataFrame:
    g = approx_quantiles(features, [0.25, 0.5, 0.75], accuracy)
    return g.select("symbol", "feature", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"))


def approx_quantile_bounds(features: DataFrame, lower_q: float = 0.001, upper_q: float = 0.999,
                           accuracy: int = 10000) -> DataFrame:
    g = approx_quantiles(features, [lower_q, upper_q], accuracy)
    return g.select("symbol", "feature", "n", F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper"))


def histogram(features: DataFrame, bins: int = BINS) -> DataFrame:
    """Counts in ``bins`` equal-width bins from minimum to maximum; the maximum is in the last bin.

    All bins appear, empty ones with count 0.  A constant series puts every
    value in bin 1 with both edges at the value.
    """
    lf = long_features(features)
    w = Window.partitionBy("symbol", "feature")
    t = lf.withColumn("lo", F.min("v").over(w)).withColumn("hi", F.max("v").over(w))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.floor((F.col("v") - F.col("lo")) / width) + 1).cast("int")))
    counts = t.groupBy("symbol", "feature", "lo", "hi", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = counts.select("symbol", "feature", "lo", "hi").distinct().select(
        "symbol", "feature", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    j = grid.join(counts.select("symbol", "feature", "bin", "count"), ["symbol", "feature", "bin"], "left")
    width = (F.col("hi") - F.col("lo")) / bins
    return j.select("symbol", "feature", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("lower_edge"),
                    (F.col("lo") + F.col("bin") * width).alias("upper_edge"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


DENSITY_SCHEMA = "symbol string, feature string, k int, x double, density double, bandwidth double"


def _density_group(points: int, bins: int, bw_adjust: float):
    def dens(pdf: pd.DataFrame) -> pd.DataFrame:
        v = pdf["v"].to_numpy(float)
        n = len(v)
        s = v.std(ddof=1) if n >= 2 else 0.0
        if n < 2 or not s > 0:
            return pd.DataFrame(columns=["symbol", "feature", "k", "x", "density", "bandwidth"])
        lo, hi = v.min(), v.max()
        bw = bw_adjust * n ** -0.2 * s
        k = np.arange(points)
        x = lo + k * (hi - lo) / (points - 1)
        z = (x[:, None] - v[None, :]) / bw
        d = np.exp(-z * z / 2).sum(axis=1) * ((hi - lo) / bins) / (bw * math.sqrt(2 * math.pi))
        return pd.DataFrame({"symbol": pdf["symbol"].iloc[0], "feature": pdf["feature"].iloc[0],
                             "k": k.astype("int32"), "x": x, "density": d, "bandwidth": bw})

    return dens


def density(features: DataFrame, points: int = DENSITY_POINTS, bins: int = BINS, bw_adjust: float = 3.0) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points, scaled to histogram counts.

    bandwidth = bw_adjust * n^(-1/5) * sample stddev; groups with fewer than two
    values or no spread give no rows.  Every value contributes to every grid
    point, so each (symbol, feature) group, bounded by one symbol's calendar, is
    evaluated as one vectorised points-by-values block in its task rather than
    as points-times-rows Spark rows.
    """
    lf = long_features(features)
    return lf.groupBy("symbol", "feature").applyInPandas(_density_group(points, bins, bw_adjust), DENSITY_SCHEMA)


def correlation(features: DataFrame, x_features=("open_r", "volume_r"), y: str = "close_r") -> DataFrame:
    """Pearson correlation of each x feature with ``y`` per symbol; null when undefined."""
    rows = features.select("symbol", F.explode(F.array(*[
        F.struct(F.lit(f).alias("x_feature"), F.col(f).alias("x")) for f in x_features])).alias("s"), y).select(
        "symbol", "s.x_feature", "s.x", F.col(y).alias("y"))
    g = rows.groupBy("symbol", "x_feature").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("c"),
        F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    r = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("c") / (F.col("sx") * F.col("sy")))))
    return g.select("symbol", "x_feature", "n", r.alias("correlation"))


def exact_quantile(df: DataFrame, keys: list[str], value: str, q: float, accuracy: int = 10000) -> DataFrame:
    """Exact, linearly interpolated ``q``-quantile of ``value`` per ``keys`` for groups of any size.

    A bounded approximate sketch (rank error at most n / accuracy) first brackets
    the two ranks around position (n - 1) * q.  Rows below the bracket are only
    counted, and so are the rows of each distinct value inside it, so a value
    that most rows share costs one row per task.  Running counts over the sorted
    distinct values, about 4n / accuracy + accuracy at most, then give the two
    ranks.  Groups of at most ``accuracy`` rows are bracketed by their whole range.
    """
    eps = 2.0 / accuracy
    v = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    bounds = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", F.array(F.lit(max(0.0, q - eps)), F.lit(min(1.0, q + eps))), accuracy)
        .alias("_b"))
    # groups no larger than the sketch's resolution are bracketed by their whole range
    small = F.col("_n") <= accuracy
    bounds = bounds.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_n",
                           F.when(small, F.col("_min")).otherwise(F.col("_b")[0]).alias("_lo"),
                           F.when(small, F.col("_max")).otherwise(F.col("_b")[1]).alias("_hi"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    j = v.join(bounds, cond).drop(*[f"_k_{k}" for k in keys])
    # rows below the bracket count under null, which sorts first
    counted = (j.where(F.col("_v") <= F.col("_hi"))
               .groupBy(*keys, "_n", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_in")).agg(F.count("*").alias("_c")))
    up_to = F.sum("_c").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_in"))
                             .rowsBetween(Window.unboundedPreceding, 0))
    pos = (F.col("_n") - 1) * F.lit(q)
    lower, upper = (F.min(F.when(F.col("_up_to") > rank, F.col("_in"))) for rank in (F.floor(pos), F.ceil(pos)))
    g = counted.withColumn("_up_to", up_to).groupBy(*keys, "_n").agg(lower.alias("_a"), upper.alias("_b"))
    return g.select(*keys, (F.col("_a") + (F.col("_b") - F.col("_a")) * (pos - F.floor(pos))).alias("quantile"))
