"""Prediction log: canonical configs, as-of anchoring against SQL, first-write-wins appends."""

import pytest
from pyspark.sql import functions as F

from barcast.operators.predlog import canonical_text, with_representative
from barcast.plans import predlog
from barcast.sources import tables
from compare import assert_same, duck
from conftest import data_dir

SQL_CASES = [
    (predlog.realized_forecast_accuracy, predlog.REALIZED_FORECAST_ACCURACY_SQL),
    (predlog.logged_forecast_prices, predlog.LOGGED_FORECAST_PRICES_SQL),
    (predlog.answer_requests_from_log, predlog.ANSWER_REQUESTS_FROM_LOG_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf, job, sql):
    root = data_dir(sf)
    df = job(spark, root)
    assert_same(df.collect(), duck(root, sql), df.columns)


def test_canonical_text():
    # made-up model configs for the test
    a = '{"config": {"name": "seq_1", "layers": [{"name": "d_3", "units": 5}]}, "v": 1}'
    b = '{"v": 1.0, "config": {"layers": [{"units": 5, "name": "d_9"}], "name": "seq_2"}}'
    c = '{"v": 1, "config": {"layers": [{"units": 6}]}}'
    assert canonical_text(a) == canonical_text(b) != canonical_text(c)
    assert canonical_text('{"x": [1, 2]}') != canonical_text('{"x": [2, 1]}')
    assert canonical_text('{"x": "A"}') != canonical_text('{"x": "a"}')
    assert canonical_text("not json") != canonical_text("not json ")
    assert canonical_text("9007199254740993") != canonical_text("9007199254740992")
    assert canonical_text("[1.50, 100, 1e2]") == canonical_text("[15e-1, 1.0e2, 100]")
    assert canonical_text("9" * 400) != canonical_text("9" * 401)
    canonical_text('"\\ud800"').encode()


def test_groups_cover_every_config(spark):
    root = data_dir("sf0.001")
    groups = predlog.canonical_model_groups(spark, root).collect()
    log = predlog.tables.predictions(spark, root)
    assert sum(r["n_rows"] for r in groups) == log.where(F.col("config").isNotNull()).count()
    assert sum(r["n_configs"] for r in groups) == log.select("config").distinct().count()


def test_latest_logged_picks_newest(spark):
    root = data_dir("odd")
    latest = predlog.latest_logged_forecasts(spark, root).collect()
    assert sum(r["n_logged"] for r in latest) == predlog.tables.predictions(spark, root).where(
        F.col("symbol").isNotNull()).count()


def test_append_first_write_wins(spark, store):
    root = data_dir("sf0.001")
    before = predlog.current_log(spark, root, store).count()
    once = predlog.log_predictions(spark, root, store=store)
    n_once = once.count()
    assert n_once > before
    twice = predlog.log_predictions(spark, root, store=store)
    assert twice.count() == n_once
    ids = twice.select("id").collect()
    assert len({r["id"] for r in ids}) == len(ids)


def test_scorecard_matches_brute_force(spark):
    import pandas as pd

    root = data_dir("sf0.01")
    errs = pd.DataFrame(duck(root, f"""
        WITH {predlog._ANCHOR},
        h AS (SELECT a.*, unnest(range(1, a.n_days_forward + 1)) AS h FROM a WHERE a.symbol IS NOT NULL)
        SELECT h.config, h.n_days_backward, h.n_days_forward, h.h, h.symbol, h.value[h.h] - ub.ret AS err
        FROM h JOIN ub ON ub.symbol = h.symbol AND ub.idx = h.anchor_idx + h.h
        WHERE h.h <= len(h.value) AND h.value[h.h] IS NOT NULL"""))
    configs = pd.DataFrame({"config": duck(root, "SELECT DISTINCT config FROM predictions")})
    configs = pd.DataFrame([r["config"] for r in configs["config"]], columns=["config"])
    configs["canonical"] = configs["config"].map(canonical_text)
    configs["representative"] = configs.groupby("canonical")["config"].transform("min")
    j = errs.merge(configs[["config", "representative"]], on="config")
    j["se"], j["ae"] = j["err"] ** 2, j["err"].abs()
    exp = j.groupby(["representative", "n_days_backward", "n_days_forward", "h"]).agg(
        n=("err", "size"), n_symbols=("symbol", "nunique"), mse=("se", "mean"), mae=("ae", "mean")).reset_index()
    got = predlog.logged_model_scorecard(spark, root).collect()
    assert_same(got, exp.to_dict("records"), ["representative", "n_days_backward", "n_days_forward", "h", "n",
                                              "n_symbols", "mse", "mae"])


def test_each_config_text_is_read_once(spark):
    """A join on the groups brings only the distinct texts to Python, not those of every log row."""
    log = tables.predictions(spark, data_dir("sf0.001"))
    plan = with_representative(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("Aggregate [config") > plan.index("ArrowEvalPython")
