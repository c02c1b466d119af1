"""Adjusted prices against a plain computation over the payload texts."""

import datetime as dt
import json
import math

import pytest

from barcast.operators.returns import adjusted_prices
from barcast.plans import ingest
from barcast.sources import payloads, tables
from conftest import data_dir


def steps_of(rows):
    """The newest payload's step per symbol and date."""
    found = {}
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["payload_id"])):
        try:
            body = json.loads(r["body"] or "")
        except ValueError:
            continue
        if not isinstance(body, dict) or "Information" in body or "Error Message" in body:
            continue
        before = None
        for day, values in sorted((k.strip(), v) for k, v in (body.get("Time Series (Daily)") or {}).items()):
            close, adjusted = float(values["4. close"]), float(values["5. adjusted close"])
            if close > 0 and adjusted > 0:
                if before:
                    found[r["symbol"], dt.date.fromisoformat(day)] = before / (adjusted / close)
                before = adjusted / close
    return found


def test_matches_plain_computation(spark, store):
    root = data_dir("sf0.01")
    steps = steps_of(tables.quote_payloads(spark, root).collect())
    bars = {(r["symbol"], r["date"]): r for r in ingest.ingest_quote_payloads(spark, root, store).collect()}
    got = ingest.adjusted_price_history(spark, root, store).collect()
    assert len(got) == len(bars) and any(r["factor"] != 1 for r in got)
    for r in got:
        factor = math.prod(s for (symbol, day), s in steps.items() if symbol == r["symbol"] and day > r["date"])
        assert r["factor"] == pytest.approx(factor, rel=1e-9)
        close = bars[r["symbol"], r["date"]]["close"]
        assert r["close"] == (close if close is None else pytest.approx(float(close) * factor, rel=1e-9))


def test_split_halves_earlier_prices(spark):
    day = [dt.date(2026, 5, n) for n in (4, 5, 6, 7)]
    bars = spark.createDataFrame([("A", d, 10.0 if d < day[2] else 5.0) for d in day] + [("B", day[0], 3.0)], "symbol string, date date, close double")
    bars = bars.selectExpr("*", "close as open", "close as high", "cast(null as double) as low")
    # made-up payload: two shares for one on the third day, which has no bar in the second test symbol
    series = {f"{d} ": {"4. close": "10" if d < day[2] else "5", "5. adjusted close": "5"} for d in day}
    body = json.dumps({"Time Series (Daily)": series})
    payload = spark.createDataFrame([(1, "A", "full", dt.datetime(2026, 5, 8), body)], tables.QUOTE_PAYLOADS_SCHEMA)
    got = {(r["symbol"], r["date"]): (r["close"], r["low"]) for r in adjusted_prices(bars, payloads.adjustment_steps(payload)).collect()}
    assert {k: round(v[0], 9) for k, v in got.items()} == {**{("A", d): 5.0 for d in day}, ("B", day[0]): 3.0}
    assert {v[1] for v in got.values()} == {None}
