"""Near-duplicate documents by SimHash: documents whose 64-bit fingerprints differ in two bits or fewer are linked.

Fingerprints are compared with the binary Golay code of 23 bits, in which every
word lies within three bits of exactly one of 4096 code words.  A 23-bit segment is
keyed by the code words nearest to itself and to its 23 neighbours, which makes one
or six keys, and two segments that differ in at most two bits always share a key,
since a word halfway between them is a neighbour of both.  A fingerprint is cut into
segments of 22, 21 and 21 bits.  Two differing bits leave one segment untouched, so
each segment in turn is taken as it is, together with the keys of the next one.

Fingerprints that share a key with another are candidates.  They are verified by the
same halfway rule on the whole fingerprint: two fingerprints differ in at most two
bits exactly when a word one bit or less away from both exists.  Each such word has at
most 65 fingerprints around it, so no group grows with the data, and no pairs within
a group of copies are listed.  Equal fingerprints are handled once.

A null or empty text has no words and the fingerprint zero, which links like any
other.  Fewer words than the shingle length make one shingle.  Component ids ignore
null ids unless a component has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.components import smallest_reachable
from barcast.llm.shared import landed, without_ids

SHINGLE = 3
#: Shingle hashes are summed bit by bit in blocks of this many.
BLOCK = 1 << 16
#: Generator polynomial of the 23-bit Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # (lowest bit, number of bits)


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of the whole text: a bit is 1 if set in over half of the hashes of the shingles."""
    words = (text or b"").lower().split()  # lower() changes A to Z only; split() cuts at space and tab to \\r only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    total = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at:min(at + BLOCK, n)].tolist(), ends[min(shingle, len(words)) - 1:][at:at + BLOCK].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans), np.uint64)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * total > n).tolist())


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial: 0 for code words."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY << (bit - 11), 0)
    return words


def _nearest_errors() -> np.ndarray:
    """For each of the 2048 remainders, the error of at most three bits that causes it."""
    bits = [0, *(1 << i for i in range(23))]
    errors = np.unique([a | b | c for a in bits for b in bits for c in bits])
    table = np.zeros(2048, np.int64)
    table[_remainders(errors)] = errors
    return table


def golay_keys(segments: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    """24 code word numbers for each segment (many of them equal): of the word itself and of its neighbours."""
    around = segments[:, None] ^ np.array([0, *(1 << i for i in range(23))], np.int64)
    return (around ^ nearest[_remainders(around)]) >> 11


def fingerprint_keys(prints: np.ndarray) -> list[np.ndarray]:
    """The distinct search keys of each fingerprint (signed 64-bit)."""
    nearest = _nearest_errors()
    parts = [(prints.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << n) - 1) for low, n in SEGMENTS]
    keys = [golay_keys(parts[(i + 1) % 3], nearest) | (parts[i][:, None] << 12) | (i << 36) for i in range(3)]
    return [np.unique(k) for k in np.concatenate(keys, axis=1)]


def _search_keys(prints: pd.Series) -> pd.Series:
    return pd.Series(fingerprint_keys(prints.to_numpy(np.int64)), dtype=object)


def with_fingerprints(docs: DataFrame, text_col: str, carry: list[str], shingle: int = SHINGLE) -> DataFrame:
    """(row, print): the ``carry`` columns as a struct, and the fingerprint as a signed long."""
    rows = docs.select(F.struct(*carry).alias("row"), F.col(text_col).cast("binary").alias("text"))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(values)], ["row", "print"])

    return rows.mapInArrow(prints, rows.select("row", F.lit(0).cast("long").alias("print")).schema)


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints in ``prints`` (print) within ``max_bits`` bits.

    ``max_bits`` is 0 or 2.  The links join the same fingerprints as all close pairs
    would, without listing every pair.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2: close fingerprints are found by a word halfway between them")
    if max_bits == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    keyed = prints.select("print", F.explode(F.pandas_udf(_search_keys, "array<long>")("print")).alias("key"))
    shared = (keyed.groupBy("key").agg(F.min("print").alias("low"), F.max("print").alias("high"))
              .where("low < high").select("key"))
    candidates = keyed.join(shared, "key").select("print").distinct()
    halfway = F.array(F.lit(0).cast("long"), *(F.lit((1 << i) - (1 << 64 if i == 63 else 0)) for i in range(64)))
    around = candidates.select("print", F.explode(F.transform(halfway, lambda bit: bit.bitwiseXOR(F.col("print")))).alias("word"))
    met = around.groupBy("word").agg(F.collect_set("print").alias("prints")).where("size(prints) > 1")
    return (met.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b"))
            .where("a < b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    max_bits: int = 2) -> DataFrame:
    """(id, print, component_id) of every row: its fingerprint and the smallest id reachable over links."""
    marked = landed(with_fingerprints(docs, text_col, [id_col], shingle)
                    .select(F.col(f"row.{id_col}").alias("id"), "print"))
    prints = marked.groupBy("print").agg(F.min("id").alias("first_id"))
    links = landed(fingerprint_links(prints.select("print"), max_bits))
    linked = smallest_reachable(links)  # (node, root)
    rooted = prints.join(linked, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.select("print", "root").join(named, "root").select("print", "component_id")
    return marked.join(labels, "print").select("id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                         max_bits: int = 2) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each component.

    An id names one document: its rows stay or go together.  Rows without an id stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    return without_ids(docs, found.where("id != component_id").select("id").distinct(), id_col)
