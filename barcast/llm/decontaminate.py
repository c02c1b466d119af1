"""Find benchmark passages inside documents, allowing for a share of edited characters.

A passage of m characters with at most e edits shares at least ``m - q + 1 - q * e``
of its q-grams with the place where it stands (the q-gram lemma).  Each document is
searched in three steps, the later ones only where the earlier ones leave something:

1. Mark the document's q-grams that occur in any passage, and find windows of passage
   length with enough marks.
2. In these windows, count for each passage the shared q-grams by diagonal (place in the
   document minus place in the passage).  Edits shift the diagonal by at most e, so counts
   are kept for overlapping bands of 2 (e + 1) diagonals, and a band needs the lemma's count.
3. Align the passage with the text of the band and keep it if e edits or fewer remain.

Letters are compared in lower case, and any white space counts as a space.  The
passages are a stated set that does not grow with the documents: they are indexed in
blocks of bounded size, and every block is searched over all documents.  Null or empty
texts hold nothing.  Passages with fewer than q characters are too short for the lemma and for
edits: they are found where they stand as they are, between characters that aren't part of a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
EDIT_SHARE = 0.06
#: Characters of passages that are indexed together.
BLOCK_CHARS = 4_000_000


def characters(text: str) -> np.ndarray:
    """The code points of ``text``, lower-cased one by one, control characters and hard spaces as spaces."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    chars = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((chars < 32) | (chars == 0xA0), np.uint32(32), chars)


def plain(text: str) -> str:
    """``text`` as ``characters`` has it."""
    return characters(text).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two hashes, for each place that both reach."""
    mixed = left[:len(right)] * np.uint32(0x9E3779B1) + right
    return mixed ^ (mixed >> np.uint32(15))


def qgrams(chars: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``Q`` characters from each place on."""
    if len(chars) < Q:
        return chars[:0]
    two = _joined(chars, chars[1:])
    four = _joined(two, two[2:])
    return _joined(_joined(four, four[4:]), four[8:])


def align(passage: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """(edits, end) of the cheapest place in ``text`` for the whole ``passage``."""
    as_it_is = text.tobytes().find(passage.tobytes())
    if as_it_is >= 0 and as_it_is % 4 == 0:
        return 0, as_it_is // 4 + len(passage)
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, char in enumerate(passage, 1):
        best = np.empty_like(row)
        best[0] = i
        best[1:] = np.minimum(row[:-1] + (text != char), row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.min()), int(row.argmin())


class PassageIndex:
    """The q-grams of a block of passages."""

    def __init__(self, passages: list[tuple[int, str]], edit_share: float):
        short = [(key, plain(text or "").strip()) for key, text in passages if len(text or "") < Q]
        self.short = [(key, re.compile(rf"(?<!\w){re.escape(text)}(?!\w)")) for key, text in short if text]
        passages = [(key, characters(text)) for key, text in passages if len(text or "") >= Q]
        self.keys = [key for key, _ in passages]
        self.chars = [chars for _, chars in passages]
        lengths = np.array([len(c) for c in self.chars], np.int64)
        self.edits = np.minimum((lengths * edit_share).astype(np.int64), (lengths - Q) // Q)
        self.needed = lengths - Q + 1 - Q * self.edits
        grams = [qgrams(c) for c in self.chars]
        flat = np.concatenate([*grams, np.zeros(0, np.uint32)])
        order = np.argsort(flat, kind="stable")
        self.grams = flat[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])[order].astype(np.int64)
        bits = min(27, max(16, int(len(flat) * 64).bit_length()))
        self.shift = np.uint32(32 - bits)
        self.known = np.zeros(1 << bits, bool)
        self.known[self.grams >> self.shift] = True
        # passages of similar length share a window length and the smallest count any of them needs
        self.windows = []
        steps = np.floor(np.log(lengths) / np.log(1.35))
        for own in (steps == step for step in np.unique(steps)):
            self.windows.append((int((lengths + self.edits)[own].max()), int(self.needed[own].min())))

    def _places(self, grams: np.ndarray) -> np.ndarray:
        """Places of known q-grams inside windows that hold enough of them."""
        known = self.known[grams >> self.shift]
        least = min((n for _, n in self.windows), default=1)
        if np.count_nonzero(known) < least:
            return np.zeros(0, np.int64)
        sums = np.zeros(len(grams) + 1, np.int32)
        np.cumsum(known, out=sums[1:])
        cover = np.zeros(len(grams) + 1, np.int32)
        for width, needed in self.windows:
            width = min(width, len(grams))
            full = sums[width:] - sums[:-width] >= needed
            cover[:len(full)] += full
            cover[width:] -= full
        return np.flatnonzero(known & (np.cumsum(cover)[:-1] > 0))

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(passage key, start, end, edits) of each passage in ``text``, once per band of diagonals it fills."""
        found = self._find_long(text)
        if self.short and text:
            low = plain(text)
            found += [(key, *place.span(), 0) for key, pattern in self.short for place in pattern.finditer(low)]
        return found

    def _find_long(self, text: str | None) -> list[tuple[int, int, int, int]]:
        if len(text or "") < Q or not self.keys:
            return []
        chars = characters(text)
        grams = qgrams(chars)
        places = self._places(grams)
        first = np.searchsorted(self.grams, grams[places], "left")
        count = np.searchsorted(self.grams, grams[places], "right") - first
        total = int(count.sum())
        if not total:
            return []
        at = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(total)
        item = self.item[at]
        diagonal = np.repeat(places, count) - self.place[at]
        width = self.edits[item] + 1
        band = np.floor_divide(diagonal, width)
        span = len(chars) + int(max(map(len, self.chars))) + 2
        keys = np.concatenate([item * (2 * span) + band + span, item * (2 * span) + band - 1 + span])
        full, counts = np.unique(keys, return_counts=True)
        found = {}
        for key in full[counts >= self.needed[full // (2 * span)]].tolist():
            i, low = key // (2 * span), (key % (2 * span) - span)
            edits, passage = int(self.edits[i]), self.chars[i]
            start = max(0, low * (edits + 1) - 2 * edits)
            part = chars[start:(low + 2) * (edits + 1) + len(passage) + edits]
            cost, end = align(passage, part)
            if cost <= edits:
                spot = i, start + end
                found[spot] = (self.keys[i], max(0, start + end - len(passage)), start + end, cost)
        return [found[spot] for spot in sorted(found)]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for key, text in benchmark.select(id_col, text_col).dropna().toLocalIterator():
        block.append((key, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", edit_share: float = EDIT_SHARE,
                  carry: list[str] | None = None) -> DataFrame:
    """One row per document with passages: ``row`` (the ``carry`` columns, the id by default) and ``found``, an array
    of (item_id, start, end, edits) with places counted in code points of the document."""
    rows = docs.select(F.struct(*(carry or [id_col])).alias("row"), F.col(text_col).alias("text"))
    spot = "array<struct<item_id:bigint,start:bigint,end:bigint,edits:bigint>>"
    schema = rows.select("row", F.lit(None).cast(spot).alias("found")).schema
    spot_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_id", "start", "end", "edits")]))
    results = None
    for block in _blocks(benchmark, item_col, item_text_col):
        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(block, edit_share)
            for b in batches:
                found = [[dict(zip(("item_id", "start", "end", "edits"), spot)) for spot in index.find(text.as_py())]
                         for text in b.column(1)]
                hit = pa.array([bool(f) for f in found], pa.bool_())
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, spot_type)], ["row", "found"]).filter(hit)

        part = rows.mapInArrow(search, schema)
        results = part if results is None else results.union(part)
    return docs.sparkSession.createDataFrame([], schema) if results is None else results


def _clean_test(block: list[tuple[int, str]], edit_share: float):
    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PassageIndex(block, edit_share)
        for texts in batches:
            yield pa.array([not index.find(text.as_py()) for text in texts], pa.bool_())

    return is_clean


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", edit_share: float = EDIT_SHARE) -> DataFrame:
    """``docs`` without the documents that hold a passage."""
    for block in _blocks(benchmark, item_col, item_text_col):
        docs = docs.where(F.arrow_udf(_clean_test(block, edit_share), "boolean")(text_col))
    return docs
