"""Cut every passage of ``LONG`` bytes that stands in a second place, in the same document or another.

The passages are found with a family of suffix arrays that grows with the corpus.  An array
does not hold every suffix, but those that start at anchors: in each stretch of ``LONG``
bytes, the ``GRAM`` bytes with the smallest hash.  Equal stretches have equal
anchors, so a repeated passage never goes unseen, whatever surrounds it.  Suffixes are ordered
by the hash of their first ``GRAM`` bytes.  A new batch of documents gets its own array,
which is merged with the sorted arrays of earlier batches to find what they share.  Two
arrays of equal size then become one, so the family has few arrays however many batches come.

An anchor that stands in two places marks candidates.  All stretches of one anchor are
compared together, by one hash.  Where that finds differences, one example of each content is cut
into ever smaller blocks of stretches, down to single ones, and only blocks that agree in the bytes common to their
stretches go on.  So only the ends of a repeated passage are looked at byte by byte.  Hashes have
64 bits and are compared in pairs.

All rows and whole texts count, as UTF-8 bytes.  A null text is empty.  Rows that repeat both
id and text are two places.  Cut bytes can leave half a character, so the rest is binary.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.shared import gathered, landed, marked, new_folder, remove, small_side, written

LONG = 400
GRAM = 100
#: The query adds its documents to the family in this many batches.
BATCHES = 3
#: Stretches whose anchors agree but whose contents don't are compared in blocks of these sizes.
BLOCKS = (16, 4, 1)
#: Texts are hashed in pieces of this many bytes, to bound memory.
PIECE = 1 << 20
_ODD = 0x9E3779B97F4A7C15  # any odd number has an inverse among 64-bit numbers
_PLACE = np.uint64((1 << 21) - 1)  # low bits that hold a place within a piece


@cache
def _constants() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and the powers of ``_ODD`` and of its inverse."""
    values = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64)
    powers = [np.full(PIECE + LONG, base, np.uint64) for base in (_ODD, pow(_ODD, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return values, *powers


def _sums(text: np.ndarray) -> np.ndarray:
    values, powers, _ = _constants()
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(values[text] * powers[:len(text)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """The hash of ``size`` bytes from every place on; equal bytes have equal hashes wherever they stand."""
    return (sums[size:] - sums[:-size]) * _constants()[2][:len(sums) - size]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[:len(values) - width + have], values[width - have:]) if have < width else values


def find_anchors(text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Per piece of ``text``: the first and last stretch of each anchor, its place, its hash and that of all its stretches together."""
    for start in range(0, len(text) - LONG + 1, PIECE):
        sums = _sums(text[start:start + PIECE + LONG - 1])
        grams = _hashes(sums, GRAM)
        order = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        order = order & ~_PLACE | _PLACE - np.arange(len(grams), dtype=np.uint64)  # of equal hashes, the last
        at = (_PLACE - (_sliding_min(order, LONG - GRAM + 1) & _PLACE)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        last = np.append(first[1:], len(at)) - 1
        anchor = at[first]
        together = (sums[last + LONG] - sums[first]) * _constants()[2][first]
        shape = ((last - first) * LONG + anchor - first).astype(np.uint64)
        yield start + first, start + last, start + anchor, grams[anchor], together * np.uint64(_ODD) + shape


def _batch(types: dict[str, pa.DataType], columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


_PLACES = {name: pa.int64() for name in ("mark", "first", "last", "anchor", "core", "together")}
_EXCERPTS = {"mark": pa.int64(), "start": pa.int64(), "anchor": pa.int64(), "bytes": pa.binary()}
_CUT = {"id": pa.int64(), "n_bytes": pa.int64(), "cut": pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())])), "rest": pa.binary()}


@gathered
def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for mark, text in zip(rows.column(0), rows.column(1)):
            for first, last, anchor, gram, together in find_anchors(np.frombuffer(text.as_py() or b"", np.uint8)):
                yield _batch(_PLACES, [pa.repeat(mark, len(first)), first, last, anchor, gram.view(np.int64), together.view(np.int64)])


class SuffixFamily:
    """Sorted arrays of anchors, each in its own table, whose sizes in batches double."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_folder(spark)
        self.arrays: list[tuple[int, str]] = []
        self.met: list[str] = []

    def _write(self, grams: DataFrame) -> str:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        grams.sortWithinPartitions("gram").write.option("compression", "zstd").parquet(path)
        return path

    def add(self, anchors: DataFrame) -> None:
        """Take in a batch of anchors (gram), and note those that stand in two places by now."""
        new = self._write(anchors.groupBy("gram").agg((F.count("*") > 1).alias("again")))
        grams = self.spark.read.parquet(new)
        met = grams.where("again").select("gram")
        for _, old in self.arrays:
            met = met.union(grams.select("gram").join(self.spark.read.parquet(old).select("gram"), "gram"))
        self.met.append(self._write(met))
        self.arrays.append((1, new))
        while len(self.arrays) > 1 and self.arrays[-1][0] == self.arrays[-2][0]:
            (size, a), (_, b) = self.arrays[-2:]
            both = self._write(self.spark.read.parquet(a, b).select("gram").distinct())
            self.arrays[-2:] = [(2 * size, both)]
            remove(self.spark, a)
            remove(self.spark, b)

    def shared(self) -> DataFrame:
        """(gram) of all anchors that stand in two places."""
        return self.spark.read.parquet(*self.met).distinct()


@gathered
def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all stretches of each given anchor."""
    for rows in batches:
        for mark, text, places in zip(rows.column(0).to_pylist(), rows.column(1), rows.column(2)):
            text, places = text.as_py(), places.as_py()
            yield _batch(_EXCERPTS, [[mark] * len(places), [p["first"] for p in places], [p["anchor"] for p in places],
                                     [text[p["first"]:p["last"] + LONG] for p in places]])


def _blocks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that cuts the given spans of each excerpt into blocks of ``size`` stretches, counted from the anchor.

    The core of a block is what all its stretches have in common, also those outside the
    span, so that blocks can meet that are cut short on different sides.
    """
    @gathered
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale, odd = _constants()[2], np.uint64(_ODD)
        for rows in batches:
            for mark, start, anchor, text, spans in zip(*(rows.column(i) for i in range(5))):
                sums, start, anchor = _sums(np.frombuffer(text.as_py(), np.uint8)), start.as_py(), anchor.as_py()
                block, first, last = [], [], []
                for span in spans.as_py():
                    at = np.arange(anchor - -(-(anchor - span["first"]) // size) * size, span["last"] + 1, size)
                    block.append(at)
                    first.append(np.maximum(at, span["first"]))
                    last.append(np.minimum(at + size - 1, span["last"]))
                block, first, last = (np.concatenate(x) - start for x in (block, first, last))
                core = (sums[block + LONG] - sums[block + size - 1]) * scale[block + size - 1]
                together = (sums[last + LONG] - sums[first]) * scale[first]
                core = core * odd + (anchor - start - block).astype(np.uint64)
                together = together * odd + ((first - block) * LONG + last - first).astype(np.uint64)
                yield _batch(_PLACES, [pa.repeat(mark, len(first)), first + start, last + start, np.full(len(first), start),
                                       core.view(np.int64), together.view(np.int64)])
    return task


def _schema(types: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'binary' if t == pa.binary() else 'long'}" for name, t in types.items())


def _settle(places: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Places whose whole content stands elsewhere, and one example of each content where only the core does."""
    place = F.struct("mark", "first", "last", "anchor")
    contents = written(places.groupBy("core", "together").agg(F.count("*").alias("places"), F.max(place).alias("place")), folder)
    repeated = places.join(contents.where("places > 1"), ["core", "together"], "left_semi").select("mark", "first", "last")
    differ = written(contents.groupBy("core").agg(F.count("*").alias("contents")).where("contents > 1"), folder)
    return repeated, contents.join(differ, "core", "left_semi").select("place.*")


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = BATCHES) -> DataFrame:
    """(mark, spans): the bytes of each document that belong to repeated stretches, in spans that may overlap."""
    spark, rows = docs.sparkSession, marked(docs, id_col, text_col).select("mark", "text")
    folder = new_folder(spark)
    anchors = written(rows.mapInArrow(_anchors, _schema(_PLACES)), folder)
    family = SuffixFamily(spark)
    for n in range(batches):
        family.add(anchors.where(F.pmod("mark", F.lit(batches)) == n).select(F.col("core").alias("gram")))
    shared = written(family.shared().select(F.col("gram").alias("core")), folder)  # a written table lets Spark split frequent anchors
    met = written(anchors.join(shared, "core", "left_semi"), folder)
    repeated, examples = _settle(met, folder)

    asked = landed(examples.groupBy("mark").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("places")))
    holders = rows.join(small_side(asked.select("mark")), "mark", "left_semi")
    excerpts = written(holders.join(asked, "mark").select("mark", "text", "places").mapInArrow(_excerpts, _schema(_EXCERPTS)), folder)
    within = excerpts.withColumn("spans", F.array(F.struct(F.col("start").alias("first"), (F.col("start") + F.length("bytes") - LONG).alias("last"))))
    for size in BLOCKS:
        blocks = written(within.mapInArrow(_blocks(size), _schema(_PLACES)), folder)
        more, examples = _settle(blocks, folder)
        repeated = repeated.union(more)
        spans = examples.groupBy("mark", F.col("anchor").alias("start")).agg(F.collect_list(F.struct("first", "last")).alias("spans"))
        within = excerpts.join(spans, ["mark", "start"]).select(*excerpts.columns, "spans")
    span = F.struct("first", (F.col("last") + LONG).alias("past"))
    found = written(repeated.groupBy("mark").agg(F.array_sort(F.collect_set(span)).alias("spans")))
    remove(spark, folder)
    remove(spark, family.folder)
    return found


@gathered
def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for key, text, spans in zip(*(rows.column(i) for i in range(3))):
            text, kept, at, cut = text.as_py() or b"", [], 0, []
            for span in spans.as_py() or []:
                if cut and span["first"] <= at:
                    at = cut[-1]["past"] = max(at, span["past"])
                else:
                    kept.append(text[at:span["first"]])
                    at = span["past"]
                    cut.append(dict(span))
            yield _batch(_CUT, [[key.as_py()], [len(text)], [cut], [b"".join([*kept, text[at:]])]])


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, cut, rest) of every row of ``docs``: the spans of its repeated bytes, and its other bytes."""
    rows = marked(docs, id_col, text_col).join(small_side(find_repeats(docs, id_col, text_col)), "mark", "left")
    return rows.select("id", "text", "spans").mapInArrow(_cut, "id long, n_bytes long, cut array<struct<first:long,past:long>>, rest binary")
