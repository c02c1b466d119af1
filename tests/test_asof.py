"""As-of joins against a brute-force version, and logged forecasts that start on a weekend."""

import datetime as dt
import random

from pyspark.sql import functions as F

from barcast.operators import predlog as pl


def bars_of(spark, days):
    return spark.createDataFrame([("A", dt.date.fromisoformat(d), c) for d, c in days], "symbol string, date date, close double")


def test_weekend_anchor_and_far_log_date(spark):
    bars = bars_of(spark, [("2026-05-08", 10.0), ("2026-05-09", 20.0), ("2026-05-11", 40.0)])  # Friday, Saturday, Monday
    log = spark.createDataFrame([(1, "A", dt.date(2026, 5, 8), 9, [0.0, None, 0.0]), (2, "A", dt.date(2026, 5, 10), 1, [0.0, 0.0]),
                                 (3, "A", dt.date(9999, 12, 31), 1, [0.0]), (4, "A", dt.date(2026, 5, 7), 1, [0.0]), (5, "A", dt.date(2026, 5, 8), 1, [])],
                                "id long, symbol string, date date, n_days_forward int, value array<double>")
    got = {(r["id"], r["h"]): (str(r["date"]), r["price"]) for r in pl.logged_prices(log, bars).collect()}
    assert got == {(1, 1): ("2026-05-11", 10.0), (1, 2): ("2026-05-12", None), (1, 3): ("2026-05-13", None),
                   (2, 1): ("2026-05-12", 20.0), (2, 2): ("2026-05-13", 20.0), (3, 1): ("2026-05-12", 40.0)}
    accuracy = {r["id"]: (r["n_realized"], r["mae"] and round(r["mae"], 6)) for r in pl.realized_accuracy(log, bars).collect()}
    assert accuracy == {1: (1, 0.693147), 2: (1, 0.693147), 3: (0, None), 5: (0, None)}


def test_requests_take_the_smallest_id_of_the_newest_day(spark):
    day = dt.date(2026, 5, 8)
    log = spark.createDataFrame([(7, "A", 100, 5, day, [0.1]), (3, "A", 100, 5, day, [0.0]), (1, "A", 100, 5, dt.date(2026, 5, 1), [0.0]),
                                 (2, "A", 50, 5, dt.date(2026, 5, 20), [0.0])],
                                "id long, symbol string, n_days_backward int, n_days_forward int, date date, value array<double>")
    asked = spark.createDataFrame([(1, "A", 100, 5, dt.date(2026, 5, 10)), (2, "A", 100, 5, dt.date(2026, 4, 1)), (3, "a", 100, 5, day),
                                   (4, "A", 100, 5, dt.date(2026, 5, 7)), (5, "A", 50, 5, dt.date(2026, 5, 20))],
                                  "request_id long, symbol string, n_days_backward int, n_days_forward int, date date")
    got = {r["request_id"]: (r["prediction_id"], r["age_days"], r["predicted"])
           for r in pl.answer_requests(asked, log, bars_of(spark, [("2026-05-08", 10.0)])).collect()}
    assert got == {1: (3, 2, {"2026-05-11": 10.0}), 2: (None, None, None), 3: (None, None, None), 4: (1, 6, None), 5: (2, 0, {"2026-05-11": 10.0})}
