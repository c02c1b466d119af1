"""Jobs that turn stored bars into returns, trimmed splits, windows and scaler statistics.

Each job is a function of ``(spark, root)``, where ``root`` is the folder holding
the Parquet tables, and returns a DataFrame.  The SQL constants state the same
results in plain SQL over the tables, for checking the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.market import FEATURES, PRICE_COLUMNS
from barcast.operators import indicators
from barcast.operators import returns as ops
from barcast.plans import ingest
from barcast.sources import monthly, tables
from barcast.sources.store import Store, new_run_id

FEATURE_COLUMNS = ["symbol", "date", "close", *FEATURES, *ops.target_columns(5)]


def return_features(spark: SparkSession, root: str) -> DataFrame:
    """Daily log returns of OHLCV per symbol plus the next five close returns as targets."""
    return ops.return_features(tables.bars(spark, root)).select(*FEATURE_COLUMNS)


def quantile_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Exact 0.1% and 99.9% quantiles of each return feature per symbol, the trimming bounds."""
    return ops.quantile_bounds(ops.return_features(tables.bars(spark, root)))


def trim_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose five features all lie strictly inside the symbol's quantile bounds."""
    return ops.trim_extremes(ops.return_features(tables.bars(spark, root))).select(*FEATURE_COLUMNS)


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed rows split 0.8 / 0.1 / 0.1 in date order into train, validation and test."""
    rows = ops.training_rows(tables.bars(spark, root))
    return rows.select("symbol", "date", F.col("row_no").cast("int").alias("row_no"), "split")


def sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every 100-row window of the untrimmed returns, labelled with its first row's targets."""
    return ops.windows(ops.return_features(tables.bars(spark, root)), align="start")


def forward_aligned_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every 100-row window labelled with the five close returns after its last day."""
    return ops.windows(ops.return_features(tables.bars(spark, root)), align="end")


#: A window repeats all but one row of the one before it.  Plain values show that to the compressor; dictionary codes,
#: which are packed by bits, hide it.
WINDOW_FILES = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def generate_training_samples(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Train, validation and test windows of every symbol, written to storage partitioned by split."""
    samples = ops.training_samples(tables.bars(spark, root))
    store = Store.for_source(spark, root, store)
    out = store.write_and_publish({"samples": samples}, partition_by={"samples": ["split"]}, options=WINDOW_FILES)["samples"]
    return out.select("symbol", "split", "start_date", "end_date", "x", "y")


def leak_free_training_samples(spark: SparkSession, root: str, bounds: DataFrame | None = None) -> DataFrame:
    """Windows of every split that nothing from a later period reaches, neither by trimming nor by targets.

    ``bounds`` (symbol, feature, lower, upper) replaces the trimming bounds fitted on the training rows.
    """
    return ops.leak_free_samples(tables.bars(spark, root), bounds)


def feature_scaler_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol mean and population variance of each feature over the values in train windows."""
    return ops.scaler_stats(ops.training_rows(tables.bars(spark, root)))


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Every split row's features standardised with its symbol's fitted scaler."""
    rows = ops.training_rows(tables.bars(spark, root))
    stats = ops.scaler_stats(rows)
    z = ops.standardise(rows.select("symbol", "date", "split", *FEATURES), stats)
    return z.select("symbol", "date", "split", *[f.replace("_r", "_z") for f in FEATURES])


def batch_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Window counts of each seeded shuffle batch of 64 per (symbol, split)."""
    s = ops.training_samples(tables.bars(spark, root)).select("symbol", "split", "start_date")
    b = ops.batch_assignment(s)
    return b.groupBy("symbol", "split", "batch").agg(F.count(F.lit(1)).cast("int").alias("n_windows"))


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages, MACD and relative strength of every symbol and day."""
    return indicators.technical_indicators(tables.bars(spark, root))


FEATURE_TABLE = "return_features"


def update_return_features(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Apply vendor bar lines and bring the stored return features up to date; returns the features that changed.

    Only symbols with a new or corrected bar are computed again, and only months with a change are written.
    """
    store = Store.for_source(spark, root, store)
    old = tables.bars(spark, root)
    new = ingest.ingest_bar_drops(spark, root, store)
    lines = store.read("drop_lines").where(F.size("reasons") == 0).select("symbol", "date").distinct()
    values = F.struct(*PRICE_COLUMNS)
    before = lines.join(old.select("symbol", "date", values.alias("old")), ["symbol", "date"], "left")
    touched = (before.join(new.select("symbol", "date", values.alias("new")), ["symbol", "date"])
               .where(~F.col("old").eqNullSafe(F.col("new"))).select("symbol").distinct())

    first, second = new_run_id(), new_run_id()
    if store.current_run(FEATURE_TABLE) is None:
        features = ops.return_features(old)
        months = [r["month"] for r in features.select(monthly.month_of().alias("month")).distinct().collect()]
        monthly.stage_months(store, [], months, lambda: features, first, FEATURE_TABLE)
        store.publish(first, [FEATURE_TABLE])
    changes = store.stage_and_read("feature_changes", ops.feature_changes(old, new, touched), second)
    months = [r["month"] for r in changes.select(monthly.month_of().alias("month")).distinct().collect()]

    def changed(rows: DataFrame) -> DataFrame:
        kept = rows.join(changes.select("symbol", "date"), ["symbol", "date"], "left_anti")
        return kept.unionByName(changes.where("change != 'removed'").select(*rows.columns))

    monthly.stage_changes(store, FEATURE_TABLE, store.path(FEATURE_TABLE, store.current_run(FEATURE_TABLE)), months, changed, second)
    store.publish(second, [FEATURE_TABLE, "feature_changes"])
    return changes


def latest_inference_window(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's most recent 100 untrimmed return rows as the forecasting input."""
    return ops.latest_window(tables.bars(spark, root))


# ---------------------------------------------------------------- SQL statements of the same results

RETURN_FEATURES_SQL = """
WITH b AS (
  SELECT DISTINCT symbol, date, CAST(open AS DOUBLE) AS o, CAST(high AS DOUBLE) AS hi,
         CAST(low AS DOUBLE) AS lo, CAST(close AS DOUBLE) AS c, CAST(volume AS DOUBLE) AS v
  FROM bars),
r AS (
  SELECT symbol, date, c AS close,
    CASE WHEN o > 0 AND lag(o) OVER w > 0 THEN ln(o / lag(o) OVER w) END AS open_r,
    CASE WHEN hi > 0 AND lag(hi) OVER w > 0 THEN ln(hi / lag(hi) OVER w) END AS high_r,
    CASE WHEN lo > 0 AND lag(lo) OVER w > 0 THEN ln(lo / lag(lo) OVER w) END AS low_r,
    CASE WHEN c > 0 AND lag(c) OVER w > 0 THEN ln(c / lag(c) OVER w) END AS close_r,
    CASE WHEN v > 0 AND lag(v) OVER w > 0 THEN ln(v / lag(v) OVER w) END AS volume_r
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)),
d AS (
  SELECT * FROM r
  WHERE open_r IS NOT NULL AND high_r IS NOT NULL AND low_r IS NOT NULL
    AND close_r IS NOT NULL AND volume_r IS NOT NULL),
t AS (
  SELECT *, lead(close_r, 1) OVER w AS close_r1, lead(close_r, 2) OVER w AS close_r2,
         lead(close_r, 3) OVER w AS close_r3, lead(close_r, 4) OVER w AS close_r4,
         lead(close_r, 5) OVER w AS close_r5
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, close, open_r, high_r, low_r, close_r, volume_r,
       close_r1, close_r2, close_r3, close_r4, close_r5
FROM t WHERE close_r5 IS NOT NULL
"""

QUANTILE_BOUNDS_SQL = f"""
WITH rf AS ({RETURN_FEATURES_SQL}),
u AS (
  SELECT symbol, 'open_r' AS feature, open_r AS v FROM rf UNION ALL
  SELECT symbol, 'high_r', high_r FROM rf UNION ALL
  SELECT symbol, 'low_r', low_r FROM rf UNION ALL
  SELECT symbol, 'close_r', close_r FROM rf UNION ALL
  SELECT symbol, 'volume_r', volume_r FROM rf)
SELECT symbol, feature, count(*) AS n, quantile_cont(v, 0.001) AS lower, quantile_cont(v, 0.999) AS upper
FROM u GROUP BY symbol, feature
"""

TRIM_EXTREMES_SQL = f"""
WITH rf AS ({RETURN_FEATURES_SQL}),
qb AS (
  SELECT symbol,
    quantile_cont(open_r, 0.001) AS o_lo, quantile_cont(open_r, 0.999) AS o_hi,
    quantile_cont(high_r, 0.001) AS h_lo, quantile_cont(high_r, 0.999) AS h_hi,
    quantile_cont(low_r, 0.001) AS l_lo, quantile_cont(low_r, 0.999) AS l_hi,
    quantile_cont(close_r, 0.001) AS c_lo, quantile_cont(close_r, 0.999) AS c_hi,
    quantile_cont(volume_r, 0.001) AS v_lo, quantile_cont(volume_r, 0.999) AS v_hi
  FROM rf GROUP BY symbol)
SELECT rf.* FROM rf JOIN qb USING (symbol)
WHERE open_r > o_lo AND open_r < o_hi AND high_r > h_lo AND high_r < h_hi
  AND low_r > l_lo AND low_r < l_hi AND close_r > c_lo AND close_r < c_hi
  AND volume_r > v_lo AND volume_r < v_hi
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH te AS ({TRIM_EXTREMES_SQL}),
n AS (
  SELECT symbol, date, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER) AS row_no,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM te)
SELECT symbol, date, row_no,
  CASE WHEN row_no <= floor(n * 0.8::DOUBLE) THEN 'train'
       WHEN row_no <= floor(n * 0.8::DOUBLE) + floor(n * 0.1::DOUBLE) THEN 'validation'
       ELSE 'test' END AS split
FROM n
"""

LATEST_INFERENCE_WINDOW_SQL = """
WITH b AS (
  SELECT DISTINCT symbol, date, CAST(open AS DOUBLE) AS o, CAST(high AS DOUBLE) AS hi,
         CAST(low AS DOUBLE) AS lo, CAST(close AS DOUBLE) AS c, CAST(volume AS DOUBLE) AS v
  FROM bars),
r AS (
  SELECT symbol, date, c AS close,
    CASE WHEN o > 0 AND lag(o) OVER w > 0 THEN ln(o / lag(o) OVER w) END AS open_r,
    CASE WHEN hi > 0 AND lag(hi) OVER w > 0 THEN ln(hi / lag(hi) OVER w) END AS high_r,
    CASE WHEN lo > 0 AND lag(lo) OVER w > 0 THEN ln(lo / lag(lo) OVER w) END AS low_r,
    CASE WHEN c > 0 AND lag(c) OVER w > 0 THEN ln(c / lag(c) OVER w) END AS close_r,
    CASE WHEN v > 0 AND lag(v) OVER w > 0 THEN ln(v / lag(v) OVER w) END AS volume_r
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)),
d AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM r
  WHERE open_r IS NOT NULL AND high_r IS NOT NULL AND low_r IS NOT NULL
    AND close_r IS NOT NULL AND volume_r IS NOT NULL),
k AS (SELECT * FROM d WHERE rn <= 100)
SELECT symbol, max(date) AS end_date, arg_max(close, date) AS last_close,
       list([open_r, high_r, low_r, close_r, volume_r] ORDER BY date) AS x,
       list(date ORDER BY date) AS dates, list(close ORDER BY date) AS closes
FROM k GROUP BY symbol HAVING count(*) = 100
"""

_WINDOWS = """
SELECT symbol, start_date, end_date, x, y FROM (
  SELECT symbol, lag(date, 99) OVER w AS start_date, date AS end_date,
         list([open_r, high_r, low_r, close_r, volume_r]) OVER (w ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS x,
         {y} AS y
  FROM rf WINDOW w AS (PARTITION BY symbol ORDER BY date))
WHERE start_date IS NOT NULL
"""

SLIDING_WINDOWS_SQL = f"WITH rf AS ({RETURN_FEATURES_SQL})" + _WINDOWS.format(
    y="[lag(close_r1, 99) OVER w, lag(close_r2, 99) OVER w, lag(close_r3, 99) OVER w, "
      "lag(close_r4, 99) OVER w, lag(close_r5, 99) OVER w]")

FORWARD_ALIGNED_WINDOWS_SQL = f"WITH rf AS ({RETURN_FEATURES_SQL})" + _WINDOWS.format(
    y="[close_r1, close_r2, close_r3, close_r4, close_r5]")

GENERATE_TRAINING_SAMPLES_SQL = f"""
WITH te AS ({TRIM_EXTREMES_SQL}),
n AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS row_no,
         count(*) OVER (PARTITION BY symbol) AS n FROM te),
s AS (
  SELECT *, CASE WHEN row_no <= floor(n * 0.8::DOUBLE) THEN 'train'
                 WHEN row_no <= floor(n * 0.8::DOUBLE) + floor(n * 0.1::DOUBLE) THEN 'validation'
                 ELSE 'test' END AS split FROM n)
SELECT symbol, split, start_date, end_date, x, y FROM (
  SELECT symbol, split, lag(date, 99) OVER w AS start_date, date AS end_date,
         list([open_r, high_r, low_r, close_r, volume_r]) OVER (w ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS x,
         [lag(close_r1, 99) OVER w, lag(close_r2, 99) OVER w, lag(close_r3, 99) OVER w,
          lag(close_r4, 99) OVER w, lag(close_r5, 99) OVER w] AS y
  FROM s WINDOW w AS (PARTITION BY symbol, split ORDER BY date))
WHERE start_date IS NOT NULL
"""

LEAK_FREE_TRAINING_SAMPLES_SQL = f"""
WITH rf AS ({RETURN_FEATURES_SQL}),
n AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS i, count(*) OVER (PARTITION BY symbol) AS n FROM rf),
s AS (
  SELECT *, floor(n * 0.8::DOUBLE) AS a, floor(n * 0.8::DOUBLE) + floor(n * 0.1::DOUBLE) AS b FROM n),
p AS (
  SELECT *, CASE WHEN i <= a THEN 'train' WHEN i <= b THEN 'validation' ELSE 'test' END AS split,
         CASE WHEN i <= a THEN i > a - 5 WHEN i <= b THEN i > b - 5 ELSE false END AS reaches FROM s),
q AS (
  SELECT symbol, {", ".join(f"quantile_cont({f}, [0.001, 0.999]) AS q_{f}" for f in FEATURES)}
  FROM p WHERE split = 'train' GROUP BY symbol),
k AS (
  SELECT p.* FROM p JOIN q USING (symbol)
  WHERE {" AND ".join(f"{f} > q_{f}[1] AND {f} < q_{f}[2]" for f in FEATURES)})
SELECT symbol, split, start_date, end_date, x, y FROM (
  SELECT symbol, split, reaches, lag(date, 99) OVER w AS start_date, date AS end_date,
         list([open_r, high_r, low_r, close_r, volume_r]) OVER (w ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS x,
         [close_r1, close_r2, close_r3, close_r4, close_r5] AS y
  FROM k WINDOW w AS (PARTITION BY symbol, split ORDER BY date))
WHERE start_date IS NOT NULL AND NOT reaches
"""

FEATURE_SCALER_STATS_SQL = f"""
WITH g AS ({GENERATE_TRAINING_SAMPLES_SQL}),
v AS (
  SELECT symbol, unnest(['open_r', 'high_r', 'low_r', 'close_r', 'volume_r']) AS feature,
         unnest([0, 1, 2, 3, 4]) AS j, x FROM g WHERE split = 'train'),
e AS (SELECT symbol, feature, unnest(x)[j + 1] AS value FROM v)
SELECT symbol, feature, count(*) AS n_values, avg(value) AS mean, var_pop(value) AS variance
FROM e GROUP BY ALL
"""

STANDARDIZED_FEATURES_SQL = f"""
WITH st AS ({FEATURE_SCALER_STATS_SQL}),
te AS ({TRIM_EXTREMES_SQL}),
n AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS row_no,
         count(*) OVER (PARTITION BY symbol) AS n FROM te),
s AS (
  SELECT *, CASE WHEN row_no <= floor(n * 0.8::DOUBLE) THEN 'train'
                 WHEN row_no <= floor(n * 0.8::DOUBLE) + floor(n * 0.1::DOUBLE) THEN 'validation'
                 ELSE 'test' END AS split FROM n),
p AS (
  SELECT symbol,
    max(mean) FILTER (WHERE feature = 'open_r') AS mo, max(variance) FILTER (WHERE feature = 'open_r') AS vo,
    max(mean) FILTER (WHERE feature = 'high_r') AS mh, max(variance) FILTER (WHERE feature = 'high_r') AS vh,
    max(mean) FILTER (WHERE feature = 'low_r') AS ml, max(variance) FILTER (WHERE feature = 'low_r') AS vl,
    max(mean) FILTER (WHERE feature = 'close_r') AS mc, max(variance) FILTER (WHERE feature = 'close_r') AS vc,
    max(mean) FILTER (WHERE feature = 'volume_r') AS mv, max(variance) FILTER (WHERE feature = 'volume_r') AS vv
  FROM st GROUP BY symbol)
SELECT s.symbol, s.date, s.split,
  (open_r - mo) / greatest(sqrt(vo), 1e-7) AS open_z, (high_r - mh) / greatest(sqrt(vh), 1e-7) AS high_z,
  (low_r - ml) / greatest(sqrt(vl), 1e-7) AS low_z, (close_r - mc) / greatest(sqrt(vc), 1e-7) AS close_z,
  (volume_r - mv) / greatest(sqrt(vv), 1e-7) AS volume_z
FROM s JOIN p USING (symbol)
"""

BATCH_ASSIGNMENT_SQL = f"""
WITH g AS ({GENERATE_TRAINING_SAMPLES_SQL}),
c AS (SELECT symbol, split, count(*) AS n FROM g GROUP BY ALL),
b AS (SELECT symbol, split, n, unnest(range(0, CAST(ceil(n / 64) AS BIGINT))) AS batch FROM c)
SELECT symbol, split, CAST(batch AS INTEGER) AS batch,
       CAST(least(64, n - 64 * batch) AS INTEGER) AS n_windows FROM b
"""
