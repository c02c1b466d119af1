"""The nightly cycle: listings, quotes, bars, forecasts and their score, each stage on what the earlier ones wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import forecast as fc
from barcast.operators import predlog as pl
from barcast.plans import ingest
from barcast.plans.predlog import append_to_log, current_log, naive_batch
from barcast.sources import fetch, monthly, pages, payloads, tables
from barcast.sources.store import Store, new_run_id


class Night:
    """One nightly run over the tables in ``root``.

    A stage reads each table as the night has it: the snapshot that an earlier stage
    published, or else the table in ``root``.  A stage whose tables are published is done, so a
    night that was stopped continues with its first unfinished stage, and one that is run
    again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, run_date: str, store: Store | None = None):
        base = Store.for_source(spark, root, store)
        self.spark, self.root, self.run_date = spark, root, run_date
        self.store = Store(spark, f"{base.root}/night={run_date}")

    def done(self, table: str) -> bool:
        return self.store.current_run(table) is not None

    def path(self, table: str) -> str:
        run_id = self.store.current_run(table)
        return self.store.path(table, run_id) if run_id else tables.table_path(self.root, table)

    def table(self, name: str) -> DataFrame:
        return self.store.read(name) if self.done(name) else tables.read_table(self.spark, self.root, name)

    def refresh_listings(self) -> None:
        """Listings with the members of all membership pages."""
        if not self.done("listings"):
            members = self.table("member_pages")
            rejects = pages.extract_members(members).where("status != 'ok'")
            self.store.write_and_publish({"listings": ingest.refreshed_listings(self.table("listings"), members), "listings_rejects": rejects})

    def fetch_quotes(self, call: fetch.Caller) -> DataFrame:
        """The answers to tonight's calls; those that are landed already are not asked for again."""
        plan = ingest.fetch_plan(self.table("listings"), tables.bars(self.spark, self.root))
        return fetch.fetch_quotes(plan, call, self.store)

    def update_bars(self, answers: DataFrame) -> None:
        """Bars with those of the fetched quotes; bars that break a rule are published as ``bars_rejects``."""
        if not self.done("bars"):
            run_id = new_run_id()
            ok = fetch.last_answers(answers).where("status = 'ok'").withColumn("payload_id", F.col("call_no").cast("long"))
            rows = ingest.check_payload_rows(payloads.flatten(ok), self.table("listings"))
            rows = self.store.stage_and_read("payload_rows", rows, run_id)
            monthly.stage_upsert(self.store, self.path("bars"), ingest.winners(rows, ingest.PAYLOAD_ORDER), run_id)
            self.store.stage("bars_rejects", rows.where(F.size("reasons") > 0), run_id)
            self.store.publish(run_id, ["payload_rows", "bars", "bars_rejects"])

    def log_forecasts(self) -> DataFrame:
        """The whole log with tonight's forecasts.  Those logged before are skipped, so this needs no mark of its own."""
        if self.done("forecasts_logged"):
            return current_log(self.spark, self.root, self.store)
        log = append_to_log(self.spark, self.root, naive_batch(self.table("bars"), self.run_date), self.store)
        self.store.write_and_publish({"forecasts_logged": log.groupBy("date").count()})
        return log

    def report(self, answers: DataFrame, log: DataFrame) -> DataFrame:
        """Per listed symbol: how the night went, and how its logged forecasts did so far."""
        if not self.done("report"):
            bars = self.table("bars")
            stored = bars.groupBy("symbol").agg(F.count("*").alias("n_bars"), F.max("date").alias("last_date"))
            ahead = (fc.naive_forecast_prices(bars).where("type = 'predicted'")
                     .groupBy("symbol").agg(F.min_by("price", "date").alias("next_close")))
            logged = log.groupBy("symbol").agg(F.count("*").alias("n_logged"))
            errors = pl.realized_errors(log.select("symbol", "date", "n_days_forward", "value"), bars)
            score = errors.groupBy("symbol").agg(F.count("err").alias("n_realized"), F.avg(F.abs("err")).alias("mae"))
            rows = self.table("listings").select("symbol").join(
                fetch.last_answers(answers).select("symbol", F.col("status").alias("fetch_status")), "symbol", "left")
            for part in (stored, ahead, logged, score):
                rows = rows.join(part, "symbol", "left")
            counts = {c: F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_bars", "n_logged", "n_realized")}
            columns = ["symbol", "fetch_status", "n_bars", "last_date", "next_close", "n_logged", "n_realized", "mae"]
            self.store.write_and_publish({"report": rows.select(*(counts.get(c, F.col(c)) for c in columns))})
        return self.store.read("report")


def nightly_cycle(spark: SparkSession, root: str, run_date: str = "2026-12-31", store: Store | None = None,
                  call: fetch.Caller | None = None) -> DataFrame:
    """Refresh listings, fetch and store quotes, forecast from the new bars, log the forecasts and score the log.

    ``call`` asks the quote service; by default the answers are those in the table ``quote_service``.
    """
    night = Night(spark, root, run_date, store)
    night.refresh_listings()
    answers = night.fetch_quotes(call or fetch.answers_in(tables.quote_service(spark, root)))
    night.update_bars(answers)
    return night.report(answers, night.log_forecasts())
