"""Judge urls by allow and block rules on host and path: the longest rule that fits decides.

Hosts are written backwards (``www.example.com`` becomes ``com.example.www.``), so a
host and all of its subdomains are one interval of the sorted order, and rules on
nested hosts are nested intervals.  Urls and rules are dealt into buckets of that
order and sorted together; one sweep over a bucket keeps a stack of the hosts whose
intervals are open and tests the url's path against the rules on the stack.

The borders between buckets come from a bounded sample of the urls and only affect
balance.  A border holds a host and a hash of the url, so a host with a third of all
urls spreads over many buckets, and a rule goes to every bucket that its interval
touches.  A null url, or one without ``://``, has an empty host and path.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.shared import UPPER

#: Buckets for each shuffle partition, and sampled urls for each bucket.
BUCKETS_PER_PARTITION = 4
SAMPLES_PER_BUCKET = 20
#: Borders keep this many characters of a host; any text can be a border.
BORDER_CHARS = 256


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of ``url``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, UPPER.lower())
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of ``host`` from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _borders(urls: DataFrame, buckets: int) -> list[tuple[str, int]]:
    """Up to ``buckets - 1`` borders between equal shares of a bounded sample of the urls."""
    rows = urls.count()
    wanted = buckets * SAMPLES_PER_BUCKET
    part = urls.select(F.substring("key", 1, BORDER_CHARS).alias("key"), "salt")
    if rows > wanted:
        part = part.where(F.abs(F.xxhash64("salt") % rows) < wanted)
    sample = sorted((r["key"], r["salt"]) for r in part.limit(2 * wanted).collect())
    return [sample[len(sample) * i // buckets] for i in range(1, buckets)] if sample else []


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verdicts of the urls in rows sorted by bucket, key and kind (rules before urls)."""
    bucket, stack = None, []  # stack: (host key, path -> (host, verdict), path lengths from long to short)
    for rows in batches:
        judged = []
        for at, key, is_url, host, path, verdict in zip(*(rows.column(c).to_pylist() for c in (
                "bucket", "key", "is_url", "host", "path", "verdict"))):
            if at != bucket:
                bucket, stack = at, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if is_url:
                judged.append(_longest(stack, path))
                continue
            if not stack or stack[-1][0] != key:
                stack.append((key, {}, []))
            _, paths, lengths = stack[-1]
            paths[path] = max(paths.get(path, (host, "")), (host, verdict))  # of repeated rules, blocking wins
            if len(path) not in lengths:
                lengths.append(len(path))
                lengths.sort(reverse=True)
        urls = rows.filter(rows.column("is_url"))
        rule, verdict = ([j[i] for j in judged] for i in (2, 3))
        yield pa.RecordBatch.from_arrays(
            [urls.column("id"), urls.column("host"), urls.column("path"), pa.array(rule, pa.string()),
             pa.array(verdict, pa.string())], ["id", "host", "path", "rule", "verdict"])


def _longest(stack: list, path: str) -> tuple:
    """(length, host length, rule, verdict) of the longest rule on the stack that fits ``path``."""
    best = (0, 0, None, None)
    for _, paths, lengths in stack:
        fits = next((n for n in lengths if path[:n] in paths), None)
        if fits is not None:
            host, verdict = paths[path[:fits]]
            best = max(best, (len(host) + fits, len(host), host + path[:fits], verdict), key=lambda x: x[:2])
    return best


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: ``id_col``, host, path, rule (null if none fits) and verdict.

    ``rules`` has host, path and verdict (``allow`` or ``block``); rows with a null
    in any of them are no rules.  A rule fits its host and all subdomains if the
    url's path starts with the rule's.  The longest host and path together win, then
    the longer host.  Urls that no rule fits get ``default``.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url_col))
    urls = (pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"),
                         F.xxhash64(id_col, url_col).alias("salt"))
            .withColumn("key", host_key(F.col("host"))))
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = _borders(urls, buckets)
    lowest = -(1 << 63)

    @F.pandas_udf("int")
    def bucket_of(key: pd.Series, salt: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(borders, at) for at in zip(key, salt)], dtype="int32")

    no_rule = F.lit(None).cast("string")
    placed = urls.select(bucket_of("key", "salt").alias("bucket"), "key", F.lit(True).alias("is_url"), "id", "host",
                         "path", no_rule.alias("verdict"))
    known = rules.dropna(subset=["host", "path", "verdict"]).withColumn("key", host_key(F.col("host")))
    past = F.concat(F.expr("left(key, char_length(key) - 1)"), F.lit("/"))  # "/" follows "." in the order
    spread = known.select(F.explode(F.sequence(bucket_of("key", F.lit(lowest)), bucket_of(past, F.lit(lowest)))),
                          "key", F.lit(False), F.lit(None).cast(pages.schema[id_col].dataType), "host", "path",
                          "verdict")
    swept = (placed.union(spread).repartition("bucket").sortWithinPartitions("bucket", "key", "is_url")
             .mapInArrow(_sweep, placed.select("id", "host", "path", no_rule.alias("rule"), "verdict").schema))
    return swept.select(F.col("id").alias(id_col), "host", "path", "rule",
                        F.coalesce("verdict", F.lit(default)).alias("verdict"))
