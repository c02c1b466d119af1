"""Distribution summaries: SQL statements, the 1..9 and 100 example, exact and approximate quantiles."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.functions.market import FEATURES
from barcast.operators import profile as pf
from barcast.plans import profile
from compare import assert_same, duck
from conftest import data_dir

SQL_CASES = [
    (profile.box_statistics, profile.BOX_STATISTICS_SQL),
    (profile.return_histogram, profile.RETURN_HISTOGRAM_SQL),
    (profile.return_density, profile.RETURN_DENSITY_SQL),
    (profile.return_correlation, profile.RETURN_CORRELATION_SQL),
    (profile.sector_return_summary, profile.SECTOR_RETURN_SUMMARY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf, job, sql):
    root = data_dir(sf)
    df = job(spark, root)
    assert_same(df.collect(), duck(root, sql), df.columns)


@pytest.fixture()
def example(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]
    return spark.createDataFrame([("S", float(v), 0.0, 0.0, 0.0, 0.0) for v in vals],
                                 "symbol string, open_r double, high_r double, low_r double, close_r double, "
                                 "volume_r double")


def test_box_example(example):
    r = pf.box_statistics(example).where(F.col("feature") == "open_r").first()
    assert (r["q1"], r["median"], r["q3"]) == (3.25, 5.5, 7.75)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == (1.0, 9.0, 1)


def test_histogram_example(example):
    h = {r["bin"]: r["count"] for r in pf.histogram(example).where(F.col("feature") == "open_r").collect()}
    assert len(h) == 20 and h[1] == 5 and h[2] == 4 and h[20] == 1 and sum(h.values()) == 10
    const = {r["bin"]: (r["count"], r["lower_edge"], r["upper_edge"])
             for r in pf.histogram(example).where(F.col("feature") == "close_r").collect()}
    assert const[1] == (10, 0.0, 0.0) and all(const[b][0] == 0 for b in range(2, 21))


def test_density_example(example):
    d = pf.density(example).where(F.col("feature") == "open_r").collect()
    assert len(d) == 200
    assert d[0]["bandwidth"] == pytest.approx(57.074617, abs=1e-6)
    # constant features have no density rows
    assert pf.density(example).where(F.col("feature") == "close_r").count() == 0


def test_exact_quantile_brackets(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=5000), 3)  # rounding makes ties
    df = spark.createDataFrame([("g", float(v)) for v in vals] + [("h", 1.0), ("h", 2.0)] + [(None, 5.0)],
                               "k string, v double")
    for q in (0.5, 0.25, 0.999):
        got = {r["k"]: r["quantile"] for r in pf.exact_quantile(df, ["k"], "v", q, accuracy=200).collect()}
        assert got["g"] == pytest.approx(float(np.quantile(vals, q)), abs=1e-12)
        assert got["h"] == pytest.approx(float(np.quantile([1.0, 2.0], q)))
        assert got[None] == 5.0


def test_approx_quantile_rank_error(spark):
    root = data_dir("sf0.001")
    rf = profile._features(spark, root)
    approx = pf.approx_box_statistics(rf).collect()
    long = pf.long_features(rf).groupBy("symbol", "feature").agg(F.sort_array(F.collect_list("v")).alias("vs"))
    values = {(r["symbol"], r["feature"]): r["vs"] for r in long.collect()}
    for r in approx:
        vs = values[(r["symbol"], r["feature"])]
        n = len(vs)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[name]]
            assert ranks, "result must be a value of the column"
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1
        assert r["feature"] in FEATURES


def test_exact_quantile_of_mostly_equal_values(spark):
    values = [0.0] * 30_000 + [i / 7 for i in range(-9_000, 11_000)]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 1.0), ("b", 2.0)], "k string, v double")
    for q in (0.5, 0.8):
        got = {r["k"]: r["quantile"] for r in pf.exact_quantile(df, ["k"], "v", q).collect()}
        assert got == pytest.approx({"a": np.quantile(values, q), "b": 1 + q})
