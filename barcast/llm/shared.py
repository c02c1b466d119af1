"""Helpers that the corpus operators share: table reading, lineage cuts, size-checked broadcasts, words."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.sources.store import checkpoint_dir, cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A word: a run of anything but a space or one of the five ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: A side of a join is broadcast only when its rows, written as JSON, take no more than this.
BROADCAST_BYTES = 8 << 20
#: Python tasks send their rows on in batches of about this size.
SENT_BYTES = 1 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def landed(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder, so no later step computes them again."""
    return cut_lineage(df)


def new_folder(spark: SparkSession) -> str:
    """A path of its own in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/rows-{uuid.uuid4().hex}"


def written(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Like ``landed``, as Parquet in the same folder or the given one: compressed, and later steps read only the columns they use."""
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """``df`` (already landed), marked for broadcast if it measures under the limit; else it joins by shuffle."""
    measured = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("b")).first()["b"] or 0
    return F.broadcast(df) if measured <= BROADCAST_BYTES else df


def gathered(task: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """``task``, a function for mapInArrow, with the small batches that it makes sent on together."""
    @wraps(task)
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in task(batches):
            held.append(batch)
            size += batch.nbytes
            if size >= SENT_BYTES:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
    return send


def remove(spark: SparkSession, path: str) -> None:
    """Delete the files at ``path``, which the caller wrote itself."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop, True)


def marked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(mark, id, text): the id and the text's bytes, with a hash of both to find what was learnt about a row.

    Only rows that repeat both have the same mark.
    """
    key = F.col(id_col).cast("long")
    return docs.select(F.xxhash64(key, F.col(text_col)).alias("mark"), key.alias("id"), F.col(text_col).cast("binary").alias("text"))


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other character left alone; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``dropped`` (id).  Rows without an id always stay."""
    gone = small_side(landed(dropped.select(F.col("id").alias("dropped_id"))))
    return docs.join(gone, docs[id_col] == gone["dropped_id"], "left_anti")
