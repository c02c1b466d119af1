"""Listings, payloads, vendor drops and rule checks: SQL statements, small known cases, idempotence."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barcast.functions.text import clean_ws
from barcast.plans import ingest
from barcast.sources import drops, payloads, tables
from compare import assert_same, duck
from conftest import data_dir

SQL_CASES = [
    (ingest.plan_quote_fetches, ingest.PLAN_QUOTE_FETCHES_SQL),
    (ingest.orphan_bars, ingest.ORPHAN_BARS_SQL),
    (ingest.distinct_symbols, ingest.DISTINCT_SYMBOLS_SQL),
    (ingest.validate_bars, ingest.VALIDATE_BARS_SQL),
    (ingest.validate_listings, ingest.VALIDATE_LISTINGS_SQL),
    (ingest.validate_predictions, ingest.VALIDATE_PREDICTIONS_SQL),
    (ingest.clean_listing_text, ingest.CLEAN_LISTING_TEXT_SQL),
    (ingest.classify_payloads, ingest.CLASSIFY_PAYLOADS_SQL),
    (ingest.ingest_quote_payloads, ingest.INGEST_QUOTE_PAYLOADS_SQL),
    (ingest.ingest_bar_drops, ingest.INGEST_BAR_DROPS_SQL),
    (ingest.listing_freshness, ingest.LISTING_FRESHNESS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf, job, sql):
    root = data_dir(sf)
    df = job(spark, root)
    assert_same(df.collect(), duck(root, sql), df.columns)


def test_request_parsing_matches_sql(spark, store):
    root = data_dir("odd")
    df = ingest.validate_forecast_requests(spark, root, store)
    assert_same(df.collect(), duck(root, ingest.VALIDATE_FORECAST_REQUESTS_SQL), df.columns)


def test_clean_whitespace(spark):
    df = spark.createDataFrame([("  A\t B\tC  D \n",), ("x  y",), (None,)], "s string")
    got = [r["c"] for r in df.select(clean_ws(F.col("s")).alias("c")).collect()]
    assert got == ["A B\tC D", "x y", None]


# A made-up membership page for the test.
PAGE = """<table><tbody>
<tr><th>Symbol</th><th>Name</th><th>Sector</th></tr>
<tr><td><a>AA</a></td><td>A  &amp; B</td><td>Energy</td><td>ignored</td></tr>
<tr><td>BB</td><td><a>Beta</a> (Class A)</td><td>Tech</td></tr>
<tr><td>CC</td><td> </td></tr>
</tbody></table>"""


def page_frame(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, html string")


def test_refresh_keeps_departed_and_takes_latest(spark):
    stored = spark.createDataFrame([("AA", "Old A", "X"), ("BB", "Old B", "Y")], "symbol string, name string, gics string")
    page = "<tbody><tr><th>h</th></tr><tr><td>BB</td><td>New B</td><td>Z</td></tr>" \
           "<tr><td>CC</td><td>C Co</td><td>W</td></tr></tbody>"
    mp = page_frame(spark, [(1, "u", dt.datetime(2024, 1, 1), page)])
    got = sorted(tuple(r) for r in ingest.refreshed_listings(stored, mp).collect())
    assert got == [("AA", "Old A", "X"), ("BB", "New B", "Z"), ("CC", "C Co", "W")]


# Made-up quote responses for the test.
OK_BODY = json.dumps({"Time Series (Daily)": {" 2023-12-08 ": {
    "1. open": "10.0", "2. high": "11.0", "3. low": "9.5", "4. close": "10.5", "5. adjusted close": "5.25",
    "6. volume": "100.0"}, "bad-key": {"1. open": "1"}}})


def payload_frame(spark, rows):
    return spark.createDataFrame(rows, "payload_id bigint, symbol string, size string, fetched_at timestamp, body string")


def test_classify_and_flatten(spark):
    t = dt.datetime(2024, 1, 1)
    qp = payload_frame(spark, [(1, "AA", "full", t, OK_BODY), (2, "AA", "full", t, '{"Information": "rate limit"}'),
                               (3, "ZZ", "full", t, '{"Error Message": "unknown symbol"}'),
                               (4, "AA", "full", t, '{"Time Series (Daily)": {'), (5, "AA", "full", t, None),
                               (6, "AA", "full", t, '{"Meta Data": {}}')])
    got = {r["payload_id"]: (r["status"], r["n_entries"]) for r in payloads.classify(qp).collect()}
    assert got == {1: ("ok", 2), 2: ("throttled", 0), 3: ("unknown", 0), 4: ("malformed", 0), 5: ("missing", 0),
                   6: ("malformed", 0)}
    flat = payloads.flatten(qp).collect()
    assert len(flat) == 1
    assert flat[0]["date"] == dt.date(2023, 12, 8) and float(flat[0]["close"]) == 10.5
    assert flat[0]["volume"] == 100


def test_payload_ingest_is_idempotent_and_later_wins(spark):
    bars = spark.createDataFrame([(dt.date(2023, 12, 8), "AA", 1.0, 1.0, 1.0, 1.0, 5)],
                                 "date date, symbol string, open double, high double, low double, close double, volume bigint")
    bars = bars.select("date", "symbol", *[F.col(c).cast("decimal(15,6)").alias(c) for c in ["open", "high", "low", "close"]],
                       "volume")
    listings = spark.createDataFrame([("AA", "A", "S")], "symbol string, name string, gics string")
    later = OK_BODY.replace('"10.5"', '"12.5"')
    qp = payload_frame(spark, [(2, "AA", "compact", dt.datetime(2024, 1, 2), later),
                               (1, "AA", "full", dt.datetime(2024, 1, 1), OK_BODY),
                               (3, "QQ", "full", dt.datetime(2024, 1, 3), OK_BODY)])
    once, checked = ingest.apply_payloads(bars, qp, listings)
    rows = once.collect()
    assert len(rows) == 1 and float(rows[0]["close"]) == 12.5
    assert {tuple(r["reasons"]) for r in checked.where(F.col("symbol") == "QQ").collect()} == {("unknown_symbol",)}
    twice, _ = ingest.apply_payloads(once, qp, listings)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, rows))
    empty, _ = ingest.apply_payloads(bars, qp.limit(0), listings)
    assert sorted(map(tuple, empty.collect())) == sorted(map(tuple, bars.collect()))


def drop_lines(spark, rows):
    return spark.createDataFrame(rows, tables.BAR_DROPS_SCHEMA)


def test_drop_rules(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    # made-up vendor lines for the test
    lines = drop_lines(spark, [
        (1, 1, t1, " 2024-01-02 ", " AA ", "1", "2", "0.5", "1.5", "100.0"),
        (1, 1, t1, " 2024-01-02 ", " AA ", "1", "2", "0.5", "1.5", "100.0"),   # repeated copy
        (1, 2, t1, "2024-01-03", "AA", "1", "2", "0.5", "1.5", "10"),
        (1, 3, t1, "2024-01-03", "AA", "1", "2", "0.5", "1.6", "10"),           # conflicts with line 2
        (1, 4, t1, "2024-13-01", "AA", "1", "2", "0.5", "1.5", "10"),
        (1, 5, t1, "2024-01-04", "aa", "n/a", "", "-1", "1.5", "10"),
        (2, 1, t2, "2024-01-02", "AA", "3", "3", "3", "3", "30"),
    ])
    listings = spark.createDataFrame([("AA", "A", "S")], "symbol string, name string, gics string")
    checked = {(r["drop_id"], r["line_no"]): r["reasons"]
              for r in drops.check_lines(drops.type_lines(lines), listings).collect()}
    assert checked[(1, 1)] == [] and checked[(2, 1)] == []
    assert checked[(1, 2)] == ["conflicting_duplicate"] and checked[(1, 3)] == ["conflicting_duplicate"]
    assert checked[(1, 4)] == ["bad_date"]
    assert checked[(1, 5)] == ["negative_value", "unknown_symbol"]
    empty_bars = spark.createDataFrame([], tables.BARS_SCHEMA)
    new, _ = ingest.apply_drops(empty_bars, lines, listings)
    got = new.collect()
    assert len(got) == 1 and float(got[0]["close"]) == 3.0 and got[0]["volume"] == 30


def test_bar_csv_reading(spark, tmp_path):
    path = tmp_path / "drop_id=7"
    path.mkdir()
    # a made-up vendor file for the test
    (path / "part.csv").write_text("date,symbol,open,high,low,close,volume\n"
                                   " 2024-01-02 , AA ,1.5,2,1,1.75,123.0\n2024-01-03,BB,x,2,1,1.5,\n")
    got = sorted(drops.read_bar_csv(spark, str(tmp_path)).collect(), key=lambda r: r["symbol"])
    assert got[0]["date"] == dt.date(2024, 1, 2) and got[0]["symbol"] == "AA" and got[0]["volume"] == 123
    assert got[1]["open"] is None and got[1]["volume"] is None and got[0]["drop_id"] == 7


def test_fetch_plan(spark):
    ls = spark.createDataFrame([("AA",), ("CC",)], "symbol string")
    bars = spark.createDataFrame([("AA",), ("aa",)], "symbol string")
    assert sorted(map(tuple, ingest.fetch_plan(ls, bars).collect())) == [("AA", "compact"), ("CC", "full")]


def test_cascade_delete_is_idempotent(spark, store):
    root = data_dir("sf0.001")
    out = ingest.cascade_delete_listings(spark, root, store)
    removed = ingest.removed_symbols(tables.listings(spark, root), tables.member_pages(spark, root))
    gone = {r["symbol"] for r in removed.collect()}
    assert not gone & {r["symbol"] for r in out.select("symbol").distinct().collect()}
    listings_after = store.read("listings")
    again = ingest.removed_symbols(listings_after, tables.member_pages(spark, root)).count()
    assert again == 0


def test_daily_refresh_rerun_changes_nothing(spark, tmp_path):
    from barcast.sources.store import Store
    root = data_dir("odd")
    first_store = Store(spark, str(tmp_path / "s1"))
    report = ingest.daily_refresh(spark, root, first_store)
    assert report.count() > 0
    # the refreshed tables become the stored ones, next to the same pages and payloads
    again_root = str(tmp_path / "again")
    first_store.read("listings").write.parquet(f"{again_root}/listings.parquet")
    first_store.read("bars").write.parquet(f"{again_root}/bars.parquet")
    for name in ["member_pages", "quote_payloads"]:
        tables.read_table(spark, root, name).write.parquet(f"{again_root}/{name}.parquet")
    second_store = Store(spark, str(tmp_path / "s2"))
    rep2 = ingest.daily_refresh(spark, again_root, second_store)
    assert sorted(map(tuple, second_store.read("listings").collect())) == sorted(
        map(tuple, first_store.read("listings").collect()))
    assert sorted(map(tuple, second_store.read("bars").collect())) == sorted(
        map(tuple, first_store.read("bars").collect()))
    assert all(r["bars_before"] == r["bars_after"] for r in rep2.collect())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_strict_load_applies_whole_batches_only(spark, store, sf):
    root = data_dir(sf)
    got = {(r["date"], r["symbol"]): r for r in ingest.load_bar_drops_strictly(spark, root, store).collect()}
    lines = drops.check_lines(drops.type_lines(tables.bar_drops(spark, root)), tables.listings(spark, root)).collect()
    batches = {}
    for line in lines:
        batches.setdefault((line["drop_id"], line["symbol"]), []).append(line)
    want = {(r["date"], r["symbol"]): r for r in tables.bars(spark, root).collect()}
    whole = [b for b in batches.values() if not any(line["reasons"] for line in b)]
    for batch in sorted(whole, key=lambda b: (max(line["received_at"] for line in b), b[0]["drop_id"])):
        want |= {(line["date"], line["symbol"]): line for line in batch}
    values = ["open", "high", "low", "close", "volume"]
    assert {k: [r[v] for v in values] for k, r in got.items()} == {k: [r[v] for v in values] for k, r in want.items()}
    assert store.read("refused_batches").count() == len(batches) - len(whole) > 0
    before = store.current_run("bars")
    with pytest.raises(ingest.RefusedBatches):
        ingest.load_bar_drops_strictly(spark, root, store, fail_on_refused=True)
    assert store.current_run("bars") == before
