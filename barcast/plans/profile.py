"""Distribution summaries of each symbol's daily returns, and a cross-sector comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import peers
from barcast.operators import profile as pf
from barcast.operators import returns as ops
from barcast.plans.features import RETURN_FEATURES_SQL
from barcast.sources import tables


def _features(spark: SparkSession, root: str) -> DataFrame:
    return ops.return_features(tables.bars(spark, root))


def box_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each symbol's return features."""
    return pf.box_statistics(_features(spark, root))


def approx_box_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles (rank error within 1% of n) from bounded sketches."""
    return pf.approx_box_statistics(_features(spark, root))


def approx_quantile_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 0.1% and 99.9% trimming bounds (rank error within 0.1% of n)."""
    return pf.approx_quantile_bounds(_features(spark, root))


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each feature's returns in 20 equal bins per symbol, empty bins included."""
    return pf.histogram(_features(spark, root))


def return_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of each feature's returns on 200 points, in histogram units."""
    return pf.density(_features(spark, root))


def return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of the open and volume returns with the close return per symbol."""
    return pf.correlation(_features(spark, root))


def sector_return_summary(spark: SparkSession, root: str) -> DataFrame:
    """Close-return count, mean, standard deviation and exact median per listed sector."""
    rf = _features(spark, root).select("symbol", "close_r")
    ls = tables.listings(spark, root).select("symbol", "gics")
    j = rf.join(ls, "symbol")
    g = j.groupBy("gics").agg(
        F.countDistinct("symbol").alias("n_symbols"), F.count(F.lit(1)).alias("n_rows"),
        F.avg("close_r").alias("mean_close_r"), F.stddev_samp("close_r").alias("stddev_close_r"))
    med = pf.exact_quantile(j, ["gics"], "close_r", 0.5).withColumnRenamed("quantile", "median_close_r")
    return g.join(med, g["gics"].eqNullSafe(med["gics"])).select(
        g["gics"], "n_symbols", "n_rows", "mean_close_r", "stddev_close_r", "median_close_r")


def correlated_peers(spark: SparkSession, root: str) -> DataFrame:
    """The ten symbols whose daily returns moved most closely with each symbol's over the latest year."""
    return peers.correlated_peers(tables.bars(spark, root))


# ---------------------------------------------------------------- SQL statements of the same results

_LONG = f"""
WITH rf AS ({RETURN_FEATURES_SQL}),
u AS (
  SELECT symbol, 'open_r' AS feature, open_r AS v FROM rf UNION ALL
  SELECT symbol, 'high_r', high_r FROM rf UNION ALL
  SELECT symbol, 'low_r', low_r FROM rf UNION ALL
  SELECT symbol, 'close_r', close_r FROM rf UNION ALL
  SELECT symbol, 'volume_r', volume_r FROM rf)
"""

BOX_STATISTICS_SQL = _LONG + """,
q AS (SELECT symbol, feature, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM u GROUP BY ALL)
SELECT q.symbol, q.feature, n, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN u USING (symbol, feature) GROUP BY q.symbol, q.feature, n, q1, median, q3
"""

RETURN_HISTOGRAM_SQL = _LONG + """,
s AS (SELECT symbol, feature, min(v) AS lo, max(v) AS hi FROM u GROUP BY ALL),
b AS (
  SELECT u.symbol, u.feature,
    CASE WHEN hi = lo THEN 1 ELSE least(20, CAST(floor((v - lo) / ((hi - lo) / 20)) AS INTEGER) + 1) END AS bin
  FROM u JOIN s USING (symbol, feature)),
c AS (SELECT symbol, feature, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT symbol, feature, lo, hi, CAST(unnest(range(1, 21)) AS INTEGER) AS bin FROM s)
SELECT g.symbol, g.feature, g.bin, lo + (g.bin - 1) * ((hi - lo) / 20) AS lower_edge,
       lo + g.bin * ((hi - lo) / 20) AS upper_edge, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (symbol, feature, bin)
"""

RETURN_DENSITY_SQL = _LONG + """,
s AS (SELECT symbol, feature, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd
      FROM u GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(v) > 0),
p AS (SELECT *, 3 * pow(n, -0.2) * sd AS bw, unnest(range(0, 200)) AS k FROM s)
SELECT p.symbol, p.feature, CAST(k AS INTEGER) AS k, lo + k * (hi - lo) / 199 AS x,
  sum(exp(-pow((lo + k * (hi - lo) / 199 - v) / bw, 2) / 2)) * (hi - lo) / 20 / (bw * sqrt(2 * pi())) AS density,
  bw AS bandwidth
FROM p JOIN u USING (symbol, feature) GROUP BY p.symbol, p.feature, k, lo, hi, bw
"""

RETURN_CORRELATION_SQL = f"""
WITH rf AS ({RETURN_FEATURES_SQL}),
u AS (SELECT symbol, 'open_r' AS x_feature, open_r AS x, close_r AS y FROM rf UNION ALL
      SELECT symbol, 'volume_r', volume_r, close_r FROM rf)
SELECT symbol, x_feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
       THEN greatest(-1.0, least(1.0, covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)))) END AS correlation
FROM u GROUP BY ALL
"""

SECTOR_RETURN_SUMMARY_SQL = f"""
WITH rf AS ({RETURN_FEATURES_SQL})
SELECT l.gics, count(DISTINCT rf.symbol) AS n_symbols, count(*) AS n_rows, avg(close_r) AS mean_close_r,
       stddev_samp(close_r) AS stddev_close_r, quantile_cont(close_r, 0.5) AS median_close_r
FROM rf JOIN listings l ON rf.symbol = l.symbol GROUP BY l.gics
"""
