"""Technical indicators and bar versions, against plain loops over small cases made up for the tests."""

import datetime as dt
import math

from barcast.operators.indicators import INDICATORS, technical_indicators
from barcast.operators.versions import bar_versions

START = dt.date(2024, 1, 1)


def indicators_by_loop(closes):
    def average(values, share):
        out = values[:1]
        for v in values[1:]:
            out.append(share * v + (1 - share) * out[-1])
        return out

    fast, slow = average(closes, 2 / 13), average(closes, 2 / 27)
    macd = [a - b for a, b in zip(fast, slow)]
    rsi, gain, loss = [], None, None
    moves = [0.0] + [b - a for a, b in zip(closes, closes[1:])]
    for t, move in enumerate(moves, 1):
        if t == 15:
            gain, loss = (sum(max(sign * m, 0) for m in moves[1:15]) / 14 for sign in (1, -1))
        elif t > 15:
            gain, loss = (13 * gain + max(move, 0)) / 14, (13 * loss + max(-move, 0)) / 14
        rsi.append(100 * gain / (gain + loss) if t >= 15 and gain + loss else None)
    return list(zip(fast, slow, macd, average(macd, 0.2), rsi))


def test_indicators_match_a_loop(spark):
    closes = {"A": [100 + 10 * math.sin(i) + i / 7 for i in range(60)], "FLAT": [5.0] * 20, "NEW": [3.0, 4.0]}
    rows = [(s, START + dt.timedelta(i), c) for s, own in closes.items() for i, c in enumerate(own)]
    odd = [("A", START + dt.timedelta(99), None), ("A", START + dt.timedelta(98), 0.0), (None, START, 1.0), rows[3]]
    got = technical_indicators(spark.createDataFrame(rows[::-1] + odd, "symbol string, date date, close double")).collect()
    assert len(got) == len(rows)
    for symbol, own in closes.items():
        mine = sorted((r for r in got if r["symbol"] == symbol), key=lambda r: r["date"])
        for row, expected in zip(mine, indicators_by_loop(own), strict=True):
            for name, value in zip(INDICATORS, expected):
                assert (row[name] is None) if value is None else math.isclose(row[name], value, rel_tol=1e-9, abs_tol=1e-9)


def test_indicators_of_no_bars(spark):
    assert technical_indicators(spark.createDataFrame([], "symbol string, date date, close double")).count() == 0


def test_versions_open_at_every_change(spark):
    at = [dt.datetime(2024, 1, 2, h) for h in range(6)]
    closes = [1, 1, 2, 1, None, None]  # the first value returns after a change
    rows = [(i, t, "A", START, 1, 1, 1, c, 10) for i, (t, c) in enumerate(zip(at, closes))]
    rows += [(9, at[0], "a", START, 1, 1, 1, 7, 10), (8, at[0], "a", START, 1, 1, 1, 8, 10)]  # equal times: by payload
    prices = ", ".join(f"{c} decimal(15,6)" for c in ("open", "high", "low", "close"))
    fetched = spark.createDataFrame([], f"payload_id long, fetched_at timestamp, symbol string, date date, {prices}, volume long")
    flat = spark.createDataFrame(rows[::-1], "payload_id long, fetched_at timestamp, symbol string, date date, "
                                 "open int, high int, low int, close int, volume long")
    got = bar_versions(fetched.unionByName(flat)).orderBy("symbol", "version").collect()
    assert [(r["symbol"], r["version"], r["close"] and int(r["close"]), r["payload_id"], r["valid_from"], r["valid_to"], r["n_fetches"])
            for r in got] == [
        ("A", 1, 1, 0, at[0], at[2], 2), ("A", 2, 2, 2, at[2], at[3], 1), ("A", 3, 1, 3, at[3], at[4], 1),
        ("A", 4, None, 4, at[4], None, 2), ("a", 1, 8, 8, at[0], at[0], 1), ("a", 2, 7, 9, at[0], None, 1)]
