"""Find documents with equal text and keep one of each, comparing whole texts byte by byte.

Every distinct text has one owner: a compressed radix (Patricia) trie that holds
the full bytes of the texts of one length and content hash.  The node where a text
ends stores the id to keep and the number of copies.  Owners get their texts sorted
by length and hash.  The sort is Spark's own and spills to disk, and a trie is
written out and dropped as soon as the next length and hash begin, so memory holds
one subtree of the whole collection at a time.

Copies are combined before the shuffle: each task first puts its own rows through
such tries and sends every distinct text once per batch.  A text that makes up a
third of all rows therefore costs each task a few rows.  Documents then find their
owner's verdict by length and SHA-256.

Texts are equal when identical after lower-casing A to Z.  A null text counts as
empty, and empty texts equal each other.  A null id is kept only in a group that has
no other.  Rows that repeat both id and text are one document and share its verdict.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.shared import without_ids

#: Distinct texts that a task writes out at once.
SENT_TOGETHER = 1000
_OWNED = "n_bytes long, content_hash long, text binary, best long, copies long"


class PatriciaTrie:
    """Byte strings with the largest id and the number of copies of each."""

    def __init__(self):
        self.root = [b"", {}, None]  # edge label, children by first byte, [text, best id, copies]

    def add(self, text: bytes, best: int | None, copies: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = [text[at:], {}, None]
                node[1][text[at]] = child
            elif not text.startswith(child[0], at):
                label, same = child[0], 1
                while same < len(label) and at + same < len(text) and label[same] == text[at + same]:
                    same += 1
                upper = [label[:same], {label[same]: child}, None]
                child[0] = label[same:]
                node[1][text[at]] = upper
                child = upper
            node, at = child, at + len(child[0])
        if node[2] is None:
            node[2] = [text, best, copies]
        else:
            end = node[2]
            end[1] = best if end[1] is None else end[1] if best is None else max(end[1], best)
            end[2] += copies

    def ends(self) -> Iterator[list]:
        open_nodes = [self.root]
        while open_nodes:
            node = open_nodes.pop()
            if node[2] is not None:
                yield node[2]
            open_nodes.extend(node[1].values())


def _batch(rows: Sequence[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct texts of each batch of (id, text), with the best id and the number of copies."""
    for rows in batches:
        tries: dict[tuple[int, int], PatriciaTrie] = {}
        for key, text in zip(rows.column(0).to_pylist(), rows.column(1)):
            text = (text.as_py() or b"").lower()
            owner = len(text), xxhash.xxh64_intdigest(text) - (1 << 63)
            tries.setdefault(owner, PatriciaTrie()).add(text, key, 1)
        for part in batched(((*owner, *end) for owner, trie in tries.items() for end in trie.ends()), SENT_TOGETHER):
            yield _batch(part, ["n_bytes", "content_hash", "text", "best", "copies"],
                         [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()])


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text, from rows sorted by length and content hash."""
    names = ["n_bytes", "text_sha256", "keep_id", "group_size"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
    owner, trie = None, PatriciaTrie()

    def close() -> list[tuple]:
        return [(owner[0], hashlib.sha256(text).hexdigest(), best, copies) for text, best, copies in trie.ends()]

    for rows in batches:
        done = []
        for n_bytes, content_hash, text, best, copies in zip(*(c.to_pylist() for c in rows.columns)):
            if (n_bytes, content_hash) != owner:
                if owner is not None:
                    done += close()
                owner, trie = (n_bytes, content_hash), PatriciaTrie()
            trie.add(text, best, copies)
        yield _batch(done, names, types)
    if owner is not None:
        yield _batch(close(), names, types)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The input rows, with the length and SHA-256 of the lower-cased text in place of the text."""
    for rows in batches:
        hashes = [hashlib.sha256((t.as_py() or b"").lower()).hexdigest() for t in rows.column(1)]
        n_bytes = pc.fill_null(pc.binary_length(rows.column(1)), 0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([rows.column(0), n_bytes, pa.array(hashes, pa.string())], ["id", "n_bytes", "text_sha256"])


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: n_bytes, text_sha256, keep_id (the largest id) and group_size."""
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    return (texts.mapInArrow(_combine, _OWNED)
            .repartition("n_bytes", "content_hash").sortWithinPartitions("n_bytes", "content_hash")
            .mapInArrow(_own, "n_bytes long, text_sha256 string, keep_id long, group_size long"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every row of ``docs``."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary"))
    return (rows.mapInArrow(_digests, "id long, n_bytes long, text_sha256 string")
            .join(equal_texts(docs, id_col, text_col), ["n_bytes", "text_sha256"])
            .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents whose text another one keeps.

    An id names one document: its rows stay or go together.  Rows without an id stay.
    """
    found = exact_duplicates(docs, id_col, text_col)
    return without_ids(docs, found.where("not kept and id is not null").select("id").distinct(), id_col)
