"""Fetching quotes for a plan of (symbol, size) rows from a service that may throttle its callers.

Calls go out in rounds: the first asks for every planned symbol, each later one for those
whose last call was throttled, up to a limit.  A caller is a function that takes the calls of a
round as a DataFrame (symbol, size, call_no) and returns them with the ``body`` of each answer;
``live`` makes one from a function that does a single call, and ``answers_in`` one from a table.

The answers of every round are landed in a store before the next round begins, and these rounds are the ledger of what
was asked.  Spark may run a task twice, but keeps the output of one attempt, so no
answer lands twice; and a fetch that was stopped continues after its last whole round.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.sources import payloads
from barcast.sources.store import Store

Caller = Callable[[DataFrame], DataFrame]
#: A symbol that is still throttled at this call is given up.
MAX_CALLS = 10
ANSWERS = "quote_answers"


def live(fetch: Callable[[str, str], str | None], concurrency: int = 8) -> Caller:
    """Calls ``fetch(symbol, size)`` for each row, at most ``concurrency`` at a time."""
    def run(batches):
        for calls in batches:
            for row in calls.itertuples(index=False):
                # one body at a time: a full history can be large
                yield pd.DataFrame([(*row, fetch(row.symbol, row.size_asked))], columns=[*calls.columns, "body"])

    def call(calls: DataFrame) -> DataFrame:
        asked = calls.select("symbol", F.col("size").alias("size_asked"), "call_no").repartition(concurrency, "symbol")
        return asked.mapInPandas(run, "symbol string, size_asked string, call_no int, body string").withColumnRenamed("size_asked", "size")
    return call


def answers_in(service: DataFrame) -> Caller:
    """Looks answers up in ``service`` (symbol, size, call_no, body); a call that it lacks has no body."""
    return lambda calls: calls.join(service.select("symbol", "size", "call_no", "body"), ["symbol", "size", "call_no"], "left")


def fetch_quotes(plan: DataFrame, call: Caller, ledger: Store, max_calls: int = MAX_CALLS, wait_seconds: float = 0) -> DataFrame:
    """All answers to the calls for ``plan``: symbol, size, call_no, fetched_at, status, n_entries, body.

    ``wait_seconds`` is the pause before throttled symbols are asked again.
    """
    landed = set(ledger.runs(ANSWERS))
    pending = plan.select("symbol", "size")
    for call_no in range(1, max_calls + 1):
        run_id = f"call-{call_no:04}"
        if run_id not in landed:
            if call_no > 1:
                time.sleep(wait_seconds)
            answers = payloads.classify(call(pending.withColumn("call_no", F.lit(call_no))))
            ledger.stage(ANSWERS, answers.select("symbol", "size", "call_no", F.current_timestamp().alias("fetched_at"),
                                                 "status", "n_entries", "body"), run_id)
            ledger.publish(run_id, [ANSWERS])
        pending = ledger.read(ANSWERS, run_id).where("status = 'throttled'").select("symbol", "size")
        if pending.isEmpty():
            break
    return ledger.read_all(ANSWERS)


def last_answers(answers: DataFrame) -> DataFrame:
    """The answer to each symbol's last call."""
    last = F.max_by(F.struct("size", "call_no", "fetched_at", "status", "body"), "call_no").alias("last")
    return answers.groupBy("symbol").agg(last).select("symbol", "last.*")
