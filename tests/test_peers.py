"""Correlated peers against NumPy, pair by pair."""

import math

import numpy as np
import pytest

from barcast.operators import peers as op
from barcast.operators import returns as ops
from barcast.plans import profile
from barcast.sources import tables
from conftest import data_dir


@pytest.mark.parametrize("block", [1000, 4])
def test_peers_match_numpy(spark, monkeypatch, block):
    monkeypatch.setattr(op, "BLOCK_SYMBOLS", block)
    root = data_dir("sf0.01")
    rets = ops.defined_returns(tables.bars(spark, root)).select("symbol", "date", "close_r").toPandas()
    year = sorted(set(rets.date))[-252:]
    wide = rets[rets.date.isin(year)].pivot(index="date", columns="symbol", values="close_r")
    want = {}
    for a in wide:
        found = []
        for b in wide:
            both = wide[[a, b]].dropna() if a != b else []
            if len(both) >= 100 and both[a].nunique() > 1 and both[b].nunique() > 1:
                found.append((-np.corrcoef(both[a], both[b])[0, 1], b, len(both)))
        want |= {(a, rank): (peer, n, -c) for rank, (c, peer, n) in enumerate(sorted(found)[:10], 1)}
    got = {(r["symbol"], r["rank"]): (r["peer"], r["n_days"], r["correlation"]) for r in profile.correlated_peers(spark, root).collect()}
    assert got.keys() == want.keys() and want
    for key, (peer, n, c) in want.items():
        assert got[key][:2] == (peer, n) and math.isclose(got[key][2], c, rel_tol=1e-8, abs_tol=1e-12)


def test_constant_and_missing_days():
    nan = float("nan")
    a = np.array([[1, 2, 3, nan], [5, 5, 5, 9]], float)
    b = np.array([[2, 4, 6, 1], [1, nan, 0, 0]], float)
    days, found = op.correlations(a, b)
    assert days.tolist() == [[3, 2], [4, 3]]
    assert np.allclose(found, [[1, -1], [np.corrcoef(a[1], b[0])[0, 1], np.corrcoef([5, 5, 9], [1, 0, 0])[0, 1]]])
    assert np.isnan(op.correlations(a[1:, :3], b[:, :3])[1]).all()
