"""Refresh jobs: membership pages to listings, landed payloads and vendor drops to bars, and checks.

Jobs that change a table stage a new snapshot (and a quarantine table of
rejected rows with their reasons) in the store and publish them together once
every write has completed; they return the new table as read back from the
store.  Re-running a job on its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.text import clean_ws
from barcast.operators import forecast as fc
from barcast.operators import validate as val
from barcast.operators.returns import adjusted_prices
from barcast.operators.upsert import dedupe_bars, latest_per_key, upsert
from barcast.operators.versions import bar_versions
from barcast.sources import drops, fetch, monthly, pages, payloads, tables
from barcast.sources.store import Store, new_run_id

BAR_COLUMNS = ["date", "symbol", "open", "high", "low", "close", "volume"]
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


# ---------------------------------------------------------------- listings


def extract_page_members(spark: SparkSession, root: str) -> DataFrame:
    """Symbol, name and sector rows of each membership page's first table body."""
    return pages.extract_members(tables.member_pages(spark, root))


def refreshed_listings(listings: DataFrame, member_pages: DataFrame) -> DataFrame:
    """Stored listings upserted with the latest page members; symbols that left stay."""
    latest = pages.latest_members(member_pages)
    return upsert(listings.select("symbol", "name", "gics"), latest, ["symbol"])


def refresh_listings(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Parse all membership pages and upsert their members into a new listings snapshot."""
    mp = tables.member_pages(spark, root)
    new = refreshed_listings(tables.listings(spark, root), mp)
    rejects = pages.extract_members(mp).where(F.col("status") != "ok")
    store = Store.for_source(spark, root, store)
    out = store.write_and_publish({"listings": new, "listings_rejects": rejects})
    return out["listings"]


def membership_changes(spark: SparkSession, root: str) -> DataFrame:
    """Symbols that joined, left or were renamed between successive fetches of each page."""
    return pages.membership_changes(tables.member_pages(spark, root))


def clean_listing_text(spark: SparkSession, root: str) -> DataFrame:
    """Stored listings with whitespace normalised the way page text is cleaned."""
    ls = tables.listings(spark, root)
    return ls.select("symbol", clean_ws(F.col("symbol")).alias("clean_symbol"),
                     clean_ws(F.col("name")).alias("name"), clean_ws(F.col("gics")).alias("gics"))


def distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The distinct listed symbols."""
    return tables.listings(spark, root).where(F.col("symbol").isNotNull()).select("symbol").distinct()


def removed_symbols(listings: DataFrame, member_pages: DataFrame) -> DataFrame:
    """Listed symbols that no membership page lists any more."""
    members = pages.page_members(member_pages).select("symbol").distinct()
    return listings.select("symbol").distinct().join(members, "symbol", "left_anti")


def cascade_delete_listings(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Remove unlisted companies and all their bars; predictions are left alone."""
    ls = tables.listings(spark, root)
    removed = removed_symbols(ls, tables.member_pages(spark, root))
    new_listings = ls.join(removed, "symbol", "left_anti")
    new_bars = tables.bars(spark, root).join(removed, "symbol", "left_anti").select(*BAR_COLUMNS)
    store = Store.for_source(spark, root, store)
    out = store.write_and_publish({"listings": new_listings, "bars": new_bars})
    return out["bars"]


# ---------------------------------------------------------------- planning and checks


def fetch_plan(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """``full`` for a listed symbol without any stored bar, else ``compact``."""
    have = bars.select("symbol").where(F.col("symbol").isNotNull()).distinct().withColumn("_has", F.lit(True))
    ls = listings.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return ls.join(have, "symbol", "left").select(
        "symbol", F.when(F.col("_has"), "compact").otherwise("full").alias("size"))


def plan_quote_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Whether each listed symbol's next fetch asks for the full history or the compact window."""
    return fetch_plan(tables.listings(spark, root), tables.bars(spark, root))


def fetch_quote_payloads(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Every answer of the quote service to the calls for the listed symbols, throttled ones included."""
    store = Store.for_source(spark, root, store)
    ledger = Store(spark, f"{store.root}/fetch-{new_run_id()}")
    plan = fetch_plan(tables.listings(spark, root), tables.bars(spark, root))
    return fetch.fetch_quotes(plan, fetch.answers_in(tables.quote_service(spark, root)), ledger)


def orphan_bars(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol without a listing: bar count and first and last dates."""
    per = (tables.bars(spark, root).where(F.col("symbol").isNotNull()).groupBy("symbol")
           .agg(F.count(F.lit(1)).alias("n_bars"), F.min("date").alias("first_date"),
                F.max("date").alias("last_date")))
    listed = tables.listings(spark, root).select("symbol").distinct()
    return per.join(listed, "symbol", "left_anti")


STALE_AFTER_DAYS = 7


def listing_freshness(spark: SparkSession, root: str, stale_after_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Per listed symbol: bar count, last bar date and calendar days behind the newest bar of any symbol.

    ``status`` is ``no_bars``, ``stale`` (more than ``stale_after_days`` behind) or
    ``fresh``; it shows which symbols the quote refresh stopped updating.
    Bars are aggregated per symbol first (map-side partial aggregates), so only
    one row per symbol meets the listings.
    """
    per = (tables.bars(spark, root).where(F.col("symbol").isNotNull()).groupBy("symbol")
           .agg(F.count(F.lit(1)).alias("n_bars"), F.max("date").alias("last_bar_date")))
    newest = per.agg(F.max("last_bar_date")).first()[0]
    listed = tables.listings(spark, root).select("symbol").where(F.col("symbol").isNotNull()).distinct()
    j = listed.join(per, "symbol", "left")
    behind = F.datediff(F.lit(newest), F.col("last_bar_date")) if newest is not None else F.lit(None)
    status = (F.when(F.col("last_bar_date").isNull(), "no_bars")
              .when(behind > stale_after_days, "stale").otherwise("fresh"))
    return j.select("symbol", F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"), "last_bar_date",
                    behind.cast("int").alias("days_behind"), status.alias("status"))


def validate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars rows that break the table's rules, each with all of its broken rules."""
    return val.validate_bars(tables.bars(spark, root), tables.listings(spark, root))


def validate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings rows that break key or length rules."""
    return val.validate_listings(tables.listings(spark, root))


def validate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Prediction log rows that break its rules."""
    return val.validate_predictions(tables.predictions(spark, root))


def validate_forecast_requests(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Raw requests parsed into day counts with defaults; rejected ones are quarantined."""
    store = Store.for_source(spark, root, store)
    run_id = new_run_id()
    parsed = store.stage_and_read("requests", val.parse_requests(tables.forecast_requests(spark, root)), run_id)
    store.stage("requests_rejects", parsed.where(F.col("status") != "ok"), run_id)
    store.publish(run_id, ["requests", "requests_rejects"])
    return parsed


# ---------------------------------------------------------------- quote payloads


def classify_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Status and daily entry count of every landed quote payload."""
    c = payloads.classify(tables.quote_payloads(spark, root))
    return c.select("payload_id", "symbol", "size", "status", "n_entries")


def flatten_quote_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily bar rows of every successful payload, tagged with payload and fetch time."""
    return payloads.flatten(tables.quote_payloads(spark, root))


def bar_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each fetched bar, with the time it was current."""
    return bar_versions(flatten_quote_payloads(spark, root))


def adjusted_price_history(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Every symbol's prices after the payload refresh, without the jumps of splits and dividends."""
    return adjusted_prices(ingest_quote_payloads(spark, root, store), payloads.adjustment_steps(tables.quote_payloads(spark, root)))


def check_payload_rows(flat: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``reasons`` to flattened payload rows: unknown or too long symbol, negative value."""
    known = listings.select(F.col("symbol").alias("_known")).where(
        F.col("_known").isNotNull()).distinct()
    j = flat.join(known, flat["symbol"] == known["_known"], "left")
    reasons = val.reasons_array([
        ("unknown_symbol", F.col("_known").isNull()),
        ("symbol_too_long", F.coalesce(F.length("symbol") > 10, F.lit(False))),
        ("negative_value", drops.negative(*VALUE_COLUMNS)),
    ])
    return j.withColumn("reasons", reasons).drop("_known")


def winners(checked: DataFrame, order: list[str]) -> DataFrame:
    """The valid checked row of the greatest ``order`` per (date, symbol)."""
    valid = checked.where(F.size("reasons") == 0)
    return latest_per_key(valid, ["date", "symbol"], order, VALUE_COLUMNS).select(*BAR_COLUMNS)


PAYLOAD_ORDER = ["fetched_at", "payload_id"]
DROP_ORDER = ["received_at", "drop_id"]


def apply_payloads(bars: DataFrame, quote_payloads: DataFrame, listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bars, checked rows) after upserting valid payload rows, the latest fetch winning per date and symbol.

    Throttled, unknown, malformed and missing payloads flatten to nothing and so change nothing.
    """
    checked = check_payload_rows(payloads.flatten(quote_payloads), listings)
    return upsert(dedupe_bars(bars.select(*BAR_COLUMNS)), winners(checked, PAYLOAD_ORDER), ["date", "symbol"]), checked


def ingest_quote_payloads(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Upsert every landed payload's valid bars into a new bars snapshot; rejects are quarantined.

    The checked payload rows are written once and both the bars snapshot and
    the quarantine are derived from that copy, so payloads are parsed once.
    """
    store = Store.for_source(spark, root, store)
    run_id = new_run_id()
    checked = store.stage_and_read(
        "payload_rows", check_payload_rows(payloads.flatten(tables.quote_payloads(spark, root)),
                                           tables.listings(spark, root)), run_id)
    monthly.stage_upsert(store, tables.table_path(root, "bars"), winners(checked, PAYLOAD_ORDER), run_id)
    store.stage("bars_rejects", checked.where(F.size("reasons") > 0), run_id)
    store.publish(run_id, ["payload_rows", "bars", "bars_rejects"])
    return store.read("bars", run_id)


def forecast_after_refresh(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Ingest landed payloads into a new bars snapshot, then forecast every symbol from it."""
    refreshed = ingest_quote_payloads(spark, root, store)
    return fc.naive_forecast_prices(refreshed)


def daily_refresh(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Refresh listings from pages, then upsert landed payloads into bars; report per symbol.

    Both snapshots (and the payload-row quarantine) are staged before either is
    published, listings first in the plan.
    """
    ls, bars, qp = tables.listings(spark, root), tables.bars(spark, root), tables.quote_payloads(spark, root)
    mp = tables.member_pages(spark, root)
    new_listings = refreshed_listings(ls, mp)
    store = Store.for_source(spark, root, store)
    run_id = new_run_id()
    store.stage("listings", new_listings, run_id)
    new_listings = store.read("listings", run_id)
    checked = store.stage_and_read("payload_rows", check_payload_rows(payloads.flatten(qp), new_listings), run_id)
    monthly.stage_upsert(store, tables.table_path(root, "bars"), winners(checked, PAYLOAD_ORDER), run_id)
    store.stage("bars_rejects", checked.where(F.size("reasons") > 0), run_id)
    store.stage("listings_rejects", pages.extract_members(mp).where(F.col("status") != "ok"), run_id)
    store.publish(run_id, ["listings", "payload_rows", "bars", "bars_rejects", "listings_rejects"])
    after = store.read("bars", run_id)

    plan = fetch_plan(new_listings, bars).withColumn("listed", F.lit(True))
    cls = payloads.classify(qp)
    last = cls.groupBy("symbol").agg(F.max_by("status", F.struct("fetched_at", "payload_id")).alias("last_status"))
    before_n = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars_before"))
    after_n = after.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars_after"))
    applied = (checked.where(F.size("reasons") == 0).groupBy("symbol")
               .agg(F.countDistinct("date").alias("rows_applied")))
    universe = plan.select("symbol").unionByName(cls.select("symbol")).where(F.col("symbol").isNotNull()).distinct()
    rep = (universe.join(plan, "symbol", "left").join(last, "symbol", "left")
           .join(before_n, "symbol", "left").join(after_n, "symbol", "left").join(applied, "symbol", "left"))
    return rep.select(
        "symbol", F.coalesce("listed", F.lit(False)).alias("listed"), F.col("size").alias("planned_size"),
        "last_status", F.coalesce("bars_before", F.lit(0)).cast("bigint").alias("bars_before"),
        F.coalesce("bars_after", F.lit(0)).cast("bigint").alias("bars_after"),
        F.coalesce("rows_applied", F.lit(0)).cast("bigint").alias("rows_applied"))


# ---------------------------------------------------------------- vendor bar drops


def apply_drops(bars: DataFrame, bar_drops: DataFrame, listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bars, checked lines) after upserting valid vendor lines, the latest drop winning per date and symbol."""
    checked = drops.check_lines(drops.type_lines(bar_drops), listings)
    return upsert(dedupe_bars(bars.select(*BAR_COLUMNS)), winners(checked, DROP_ORDER), ["date", "symbol"]), checked


def ingest_bar_drops(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Type, validate and upsert vendor bar lines into a new bars snapshot; rejects are quarantined."""
    store = Store.for_source(spark, root, store)
    run_id = new_run_id()
    checked = store.stage_and_read(
        "drop_lines", drops.check_lines(drops.type_lines(tables.bar_drops(spark, root)),
                                        tables.listings(spark, root)), run_id)
    monthly.stage_upsert(store, tables.table_path(root, "bars"), winners(checked, DROP_ORDER), run_id)
    store.stage("bar_drops_rejects", checked.where(F.size("reasons") > 0), run_id)
    store.publish(run_id, ["drop_lines", "bars", "bar_drops_rejects"])
    return store.read("bars", run_id)


class RefusedBatches(ValueError):
    """A strict load was told to fail on refused batches, and there were some."""


def load_bar_drops_strictly(spark: SparkSession, root: str, store: Store | None = None,
                            fail_on_refused: bool = False) -> DataFrame:
    """Load vendor bars all or nothing: one bad line refuses all lines of its drop and symbol.

    Refused batches are published as ``refused_batches`` with their reasons.  With
    ``fail_on_refused`` they raise ``RefusedBatches`` instead, and nothing is published.
    """
    store = Store.for_source(spark, root, store)
    run_id = new_run_id()
    lines = store.stage_and_read(
        "drop_lines", drops.check_lines(drops.type_lines(tables.bar_drops(spark, root)), tables.listings(spark, root)), run_id)
    batches = lines.groupBy("drop_id", "symbol").agg(
        F.max("received_at").alias("batch_received"), F.count("*").alias("n_lines"),
        F.count_if(F.size("reasons") > 0).alias("n_rejected"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"))
    refused = store.stage_and_read("refused_batches", batches.where("n_rejected > 0"), run_id)
    if fail_on_refused and not refused.isEmpty():
        raise RefusedBatches(f"{refused.count()} batches of vendor bars have rejected lines")
    whole = batches.where("n_rejected = 0").select("drop_id", "symbol", "batch_received")
    accepted = lines.join(whole, ["drop_id", "symbol"])
    monthly.stage_upsert(store, tables.table_path(root, "bars"), winners(accepted, ["batch_received", "drop_id"]), run_id)
    store.publish(run_id, ["drop_lines", "refused_batches", "bars"])
    return store.read("bars", run_id)


def validate_bar_drops(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected vendor line with all of its reasons."""
    checked = drops.check_lines(drops.type_lines(tables.bar_drops(spark, root)), tables.listings(spark, root))
    return checked.where(F.size("reasons") > 0).select("drop_id", "line_no", "date", "symbol", "reasons")


# ---------------------------------------------------------------- SQL statements of the same results

PLAN_QUOTE_FETCHES_SQL = """
SELECT DISTINCT l.symbol,
  CASE WHEN EXISTS (SELECT 1 FROM bars b WHERE b.symbol = l.symbol) THEN 'compact' ELSE 'full' END AS size
FROM listings l WHERE l.symbol IS NOT NULL
"""

ORPHAN_BARS_SQL = """
SELECT symbol, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date
FROM bars b WHERE symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.symbol = b.symbol)
GROUP BY symbol
"""

DISTINCT_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM listings WHERE symbol IS NOT NULL"

VALIDATE_BARS_SQL = """
WITH k AS (SELECT date, symbol, count(*) AS n FROM bars WHERE date IS NOT NULL AND symbol IS NOT NULL
           GROUP BY ALL),
v AS (
  SELECT b.date, b.symbol, list_sort(list_filter([
    CASE WHEN b.date IS NULL OR b.symbol IS NULL THEN 'null_key' END,
    CASE WHEN length(b.symbol) > 10 THEN 'symbol_too_long' END,
    CASE WHEN b.open < 0 OR b.high < 0 OR b.low < 0 OR b.close < 0 OR b.volume < 0 THEN 'negative_value' END,
    CASE WHEN k.n > 1 THEN 'duplicate_key' END,
    CASE WHEN b.symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.symbol = b.symbol)
         THEN 'unknown_symbol' END], lambda x: x IS NOT NULL)) AS violations
  FROM bars b LEFT JOIN k ON b.date = k.date AND b.symbol = k.symbol)
SELECT * FROM v WHERE len(violations) > 0
"""

VALIDATE_LISTINGS_SQL = """
WITH k AS (SELECT symbol, count(*) AS n FROM listings WHERE symbol IS NOT NULL GROUP BY symbol),
v AS (
  SELECT l.symbol, l.name, list_sort(list_filter([
    CASE WHEN l.symbol IS NULL THEN 'null_key' END,
    CASE WHEN k.n > 1 THEN 'duplicate_key' END,
    CASE WHEN length(l.symbol) > 10 THEN 'symbol_too_long' END,
    CASE WHEN length(l.name) > 100 THEN 'name_too_long' END,
    CASE WHEN length(l.gics) > 50 THEN 'gics_too_long' END], lambda x: x IS NOT NULL)) AS violations
  FROM listings l LEFT JOIN k ON l.symbol = k.symbol)
SELECT * FROM v WHERE len(violations) > 0
"""

VALIDATE_PREDICTIONS_SQL = """
WITH i AS (SELECT id, count(*) AS n FROM predictions WHERE id IS NOT NULL GROUP BY id),
k AS (SELECT date, config, symbol, n_days_backward, n_days_forward, count(*) AS n FROM predictions
      WHERE date IS NOT NULL AND config IS NOT NULL AND symbol IS NOT NULL
        AND n_days_backward IS NOT NULL AND n_days_forward IS NOT NULL GROUP BY ALL),
v AS (
  SELECT p.id, list_sort(list_filter([
    CASE WHEN p.id IS NULL OR p.date IS NULL OR p.config IS NULL OR p.value IS NULL THEN 'null_field' END,
    CASE WHEN i.n > 1 THEN 'duplicate_id' END,
    CASE WHEN length(p.symbol) > 10 THEN 'symbol_too_long' END,
    CASE WHEN p.n_days_backward <= 0 THEN 'bad_backward' END,
    CASE WHEN p.n_days_forward <= 0 THEN 'bad_forward' END,
    CASE WHEN k.n > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL)) AS violations
  FROM predictions p LEFT JOIN i ON p.id = i.id
  LEFT JOIN k ON p.date = k.date AND p.config = k.config AND p.symbol = k.symbol
    AND p.n_days_backward = k.n_days_backward AND p.n_days_forward = k.n_days_forward)
SELECT * FROM v WHERE len(violations) > 0
"""

# Unicode whitespace (Python's str.isspace) spelled out for an engine whose \\s is ASCII only.
_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

VALIDATE_FORECAST_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM forecast_requests),
s AS (
  SELECT request_id, received_at, symbol,
    regexp_replace(backward, '^{_WS}+|{_WS}+$', '', 'g') AS b,
    regexp_replace(forward, '^{_WS}+|{_WS}+$', '', 'g') AS f,
    backward, forward FROM r),
p AS (
  SELECT request_id, received_at, symbol,
    CASE WHEN backward IS NULL THEN 100
         WHEN regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS INTEGER) > 0 THEN TRY_CAST(b AS INTEGER) END
      AS n_days_backward,
    CASE WHEN forward IS NULL THEN 5
         WHEN regexp_full_match(f, '[+-]?[0-9]+') AND TRY_CAST(f AS INTEGER) > 0 THEN TRY_CAST(f AS INTEGER) END
      AS n_days_forward
  FROM s)
SELECT *, CASE WHEN symbol IS NULL OR symbol = '' THEN 'no_symbol'
               WHEN n_days_backward IS NULL THEN 'bad_backward'
               WHEN n_days_forward IS NULL THEN 'bad_forward' ELSE 'ok' END AS status
FROM p
"""

CLEAN_LISTING_TEXT_SQL = f"""
SELECT symbol,
  regexp_replace(regexp_replace(symbol, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}{{2,}}', ' ', 'g') AS clean_symbol,
  regexp_replace(regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}{{2,}}', ' ', 'g') AS name,
  regexp_replace(regexp_replace(gics, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}{{2,}}', ' ', 'g') AS gics
FROM listings
"""

CLASSIFY_PAYLOADS_SQL = """
SELECT payload_id, symbol, size,
  CASE WHEN body IS NULL THEN 'missing'
       WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
       WHEN list_contains(json_keys(body), 'Information') THEN 'throttled'
       WHEN list_contains(json_keys(body), 'Error Message') THEN 'unknown'
       WHEN json_type(body, '$."Time Series (Daily)"') IS DISTINCT FROM 'OBJECT' THEN 'malformed'
       ELSE 'ok' END AS status,
  CAST(CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND NOT list_contains(json_keys(body), 'Information')
        AND NOT list_contains(json_keys(body), 'Error Message')
        AND json_type(body, '$."Time Series (Daily)"') = 'OBJECT'
       THEN len(json_keys(body, '$."Time Series (Daily)"')) ELSE 0 END AS INTEGER) AS n_entries
FROM quote_payloads
"""

_STRIP = "regexp_replace({x}, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
_NUM = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _dec(x: str) -> str:
    s = _STRIP.replace("{x}", x)
    return f"CASE WHEN regexp_full_match({s}, {_NUM}) THEN TRY_CAST({s} AS DECIMAL(15,6)) END"


def _whole(x: str) -> str:
    s = _STRIP.replace("{x}", x)
    return f"CASE WHEN regexp_full_match({s}, {_NUM}) THEN CAST(trunc(TRY_CAST({s} AS DECIMAL(38,10))) AS BIGINT) END"


def _day(x: str) -> str:
    s = _STRIP.replace("{x}", x)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({s} AS DATE) END"


_UPSERT = """
v AS (
  SELECT * FROM typed t
  WHERE EXISTS (SELECT 1 FROM listings l WHERE l.symbol = t.symbol) AND length(t.symbol) <= 10
    AND coalesce(open >= 0, true) AND coalesce(high >= 0, true) AND coalesce(low >= 0, true)
    AND coalesce(close >= 0, true) AND coalesce(volume >= 0, true) {extra}),
w AS (
  SELECT date, symbol, arg_max({{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}}, {order}) AS p
  FROM v GROUP BY date, symbol),
b AS (SELECT DISTINCT ON (date, symbol) * FROM bars)
SELECT date, symbol, open, high, low, close, volume FROM b
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.date = b.date AND w.symbol = b.symbol)
UNION ALL
SELECT date, symbol, p.o AS open, p.h AS high, p.l AS low, p.c AS close, p.v AS volume FROM w
"""

INGEST_QUOTE_PAYLOADS_SQL = f"""
WITH p AS (
  SELECT payload_id, symbol, fetched_at, json_extract(body, '$."Time Series (Daily)"') AS ts FROM quote_payloads
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND NOT list_contains(json_keys(body), 'Information') AND NOT list_contains(json_keys(body), 'Error Message')
    AND json_type(body, '$."Time Series (Daily)"') = 'OBJECT'),
k AS (SELECT payload_id, symbol, fetched_at, ts, unnest(json_keys(ts)) AS key FROM p),
r AS (
  SELECT payload_id, symbol, fetched_at, key, {_day('key')} AS date,
         json_extract_string(ts, '$."' || key || '"."1. open"') AS o,
         json_extract_string(ts, '$."' || key || '"."2. high"') AS h,
         json_extract_string(ts, '$."' || key || '"."3. low"') AS lo,
         json_extract_string(ts, '$."' || key || '"."4. close"') AS c,
         json_extract_string(ts, '$."' || key || '"."6. volume"') AS vol
  FROM k),
f AS (SELECT *, row_number() OVER (PARTITION BY payload_id, date ORDER BY key) AS rn FROM r WHERE date IS NOT NULL),
typed AS (
  SELECT payload_id, symbol, fetched_at, date, {_dec('o')} AS open, {_dec('h')} AS high, {_dec('lo')} AS low,
         {_dec('c')} AS close, {_whole('vol')} AS volume
  FROM f WHERE rn = 1),
{_UPSERT.format(extra="", order="(fetched_at, payload_id)")}
"""

INGEST_BAR_DROPS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (drop_id, line_no) * FROM bar_drops),
t AS (
  SELECT drop_id, line_no, received_at, {_day('date')} AS date, {_STRIP.replace("{x}", "symbol")} AS symbol,
         {_dec('open')} AS open, {_dec('high')} AS high, {_dec('low')} AS low, {_dec('close')} AS close,
         {_whole('volume')} AS volume
  FROM l),
c AS (
  SELECT drop_id, date, symbol, count(DISTINCT {{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}}) AS k
  FROM t WHERE date IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL),
typed AS (
  SELECT t.* FROM t LEFT JOIN c USING (drop_id, date, symbol)
  WHERE t.date IS NOT NULL AND coalesce(c.k, 1) = 1),
{_UPSERT.format(extra="", order="(received_at, drop_id)")}
"""

LISTING_FRESHNESS_SQL = """
WITH per AS (SELECT symbol, count(*) AS n_bars, max(date) AS last_bar_date FROM bars
             WHERE symbol IS NOT NULL GROUP BY symbol),
l AS (SELECT DISTINCT symbol FROM listings WHERE symbol IS NOT NULL),
top AS (SELECT max(last_bar_date) AS newest FROM per)
SELECT l.symbol, coalesce(per.n_bars, 0) AS n_bars, per.last_bar_date,
  CAST(date_diff('day', per.last_bar_date, top.newest) AS INTEGER) AS days_behind,
  CASE WHEN per.last_bar_date IS NULL THEN 'no_bars'
       WHEN date_diff('day', per.last_bar_date, top.newest) > 7 THEN 'stale' ELSE 'fresh' END AS status
FROM l LEFT JOIN per USING (symbol), top
"""
