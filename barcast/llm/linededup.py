"""Remove lines that nearly repeat an earlier line of any document, by an exact set-similarity join.

A line is the set of its lower-cased words.  Two lines match when their sets have a
Jaccard similarity of at least ``SIMILARITY``; a line goes if an earlier one (by
document id, then line number) matches it, and equal sets match at any length.

Words are ordered by rarity.  Two matching lines must share a word among the first
``n - ceil(SIMILARITY * n) + 1`` of each, so lines meet by these rare words only.  What
meets is small: the size of the set, the place of the word in it, and a signature of
128 parity bits.  Two sets whose signatures differ in d bits differ in at least d words,
so length, position and signature rule out nearly all pairs that do not match.  Only the
lines of the remaining pairs bring their words, to compute the similarity itself.

A line looks for one match, nearest earlier line first, and names a few candidates at a
time.  If none of them matches and there are more, it looks again and names more.  A rare
word that very many lines share is split into blocks of bounded size: its lines first look
in their own block, and those still without a match in all others.

Rarity comes from counts of all words of all documents in a fixed number of hashed
counters.  Sharing a counter changes the order, not the result, because every line uses
the same order.  A word whose counter stands at one is in a single line, so nothing can
meet by it and it is left out.

Null and empty texts have no lines; blank lines always stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.shared import small_side, written

SIMILARITY = 0.8
#: Hashed counters of words, a byte each where they are sent to the tasks.
COUNTERS = 1 << 22
#: Counters that are added up together.
PART = 1 << 16
#: Characters of text that a task turns into sets at once.
SLICE_CHARS = 1 << 22
#: Lines that it turns into sets at once, at most 2 ** 24.
SLICE_LINES = 1 << 20
#: Words of more bytes are hashed one by one.
LONG_WORD = 256
#: Odd numbers that spread the bits of a hash.
MIXERS = np.array([0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)
#: Rows that a task compares together at least, if it has as many.
COMPARED_ROWS = 1 << 17
#: Lines of one rare word that one task compares with each other.
BLOCK_LINES = 20_000
#: Candidates that a line names in its first look; each further look allows so many times more.
FIRST_LOOK, FURTHER = 3, 32

LINES = "id long, line int, set_key long, n int, bits_a long, bits_b long, words binary"


def _ends(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))


def _packed(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """The next ``sizes`` values for each row, as bytes, which Spark passes on much faster than lists."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, _ends(sizes * values.itemsize).buffers()[1], pa.py_buffer(values)])


def _unpacked(column: pa.BinaryArray, kind: type) -> np.ndarray:
    """The values of all rows of a column that ``_packed`` made, one after the other."""
    if not len(column):
        return np.zeros(0, kind)
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]].view(kind)


def hashed_words(words: pa.LargeStringArray) -> np.ndarray:
    """A 64-bit hash of every word, taken in eight bytes at a time for all words together."""
    _, ends, data = words.buffers()
    ends = np.frombuffer(ends, np.int64)[words.offset:words.offset + len(words) + 1]
    text = np.concatenate([np.frombuffer(data or b"", np.uint8)[:ends[-1]], np.zeros(8, np.uint8)])
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))  # those from every byte on
    starts, sizes = ends[:-1], np.diff(ends)
    hashes, at = sizes.astype(np.uint64), 0
    left = np.flatnonzero(sizes <= LONG_WORD)
    while len(left := left[sizes[left] > at]):
        beyond = np.maximum(at + 8 - sizes[left], 0).astype(np.uint64) * np.uint64(8)
        value = hashes[left] * MIXERS[0] ^ eights[starts[left] + at] << beyond
        for mixer in MIXERS:
            value = (value ^ value >> np.uint64(32)) * mixer
        hashes[left] = value ^ value >> np.uint64(32)
        at += 8
    for i in np.flatnonzero(sizes > LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(text[starts[i]:ends[i + 1]])
    return hashes


def _word_sets(ids: list[int | None], texts: list[str]) -> Iterator[pa.RecordBatch]:
    """The lines with words of some lower-cased texts, as ``LINES``."""
    cut = pc.split_pattern(pa.array(texts, pa.large_string()), "\n")
    per_text = pc.list_value_length(cut).to_numpy()
    of = np.repeat(np.arange(len(texts)), per_text)
    number = np.arange(len(of)) - (np.cumsum(per_text) - per_text)[of]
    for start in range(0, len(of), SLICE_LINES):
        split = pc.utf8_split_whitespace(cut.flatten().slice(start, SLICE_LINES))
        words = split.flatten()
        row = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
        real = pc.binary_length(words).to_numpy() > 0  # white space at either end of a line gives an empty word
        own, row = hashed_words(words)[real], row[real]
        if not len(own):
            continue
        order = np.argsort(row.astype(np.uint64) << np.uint64(40) | own >> np.uint64(24))  # equal words of a line side by side
        own = own[order]  # the rows were in order before
        new = np.ones(len(row), bool)
        new[1:] = (own[1:] != own[:-1]) | (row[1:] != row[:-1])
        own, row = own[new], row[new]
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        sizes = np.diff(starts, append=len(row))
        bit = np.uint64(1) << (own & np.uint64(63))
        high = (own & np.uint64(64)) != 0
        parity = [np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), starts).view(np.int64) for half in (high, ~high)]
        at = start + row[starts]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()).take(pa.array(of[at])), pa.array(number[at].astype(np.int32)),
             pa.array(np.add.reduceat(own, starts).view(np.int64)), pa.array(sizes.astype(np.int32)), *map(pa.array, parity),
             _packed((own >> np.uint64(32)).astype(np.uint32), sizes)],
            ["id", "line", "set_key", "n", "bits_a", "bits_b", "words"])


def line_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line with words, as ``LINES``: its place, a key and the size of its word set, parity bits, word hashes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for b in batches:
            for key, text in zip(b.column(0).to_pylist(), b.column(1)):
                if text := (text.as_py() or "").lower():
                    ids.append(key)
                    texts.append(text)
                    size += len(text)
                if size >= SLICE_CHARS:
                    yield from _word_sets(ids, texts)
                    ids, texts, size = [], [], 0
        if texts:
            yield from _word_sets(ids, texts)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, LINES)


def _task_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for b in batches:
        counts += np.bincount(_unpacked(b.column(0), np.uint32) % COUNTERS, minlength=COUNTERS)
    for part, own in enumerate(counts.reshape(-1, PART)):
        if len(used := np.flatnonzero(own)):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([used.astype(np.uint16).tobytes()]), pa.array([own[used].tobytes()])],
                                             ["part", "used", "n"])


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for b in batches:
        for part, used, n in zip(*(c.to_pylist() for c in b.columns)):
            sums.setdefault(part, np.zeros(PART, np.int64))[np.frombuffer(used, np.uint16)] += np.frombuffer(n, np.int64)
    for part, counts in sums.items():
        level = np.round(4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([level.tobytes()])], ["part", "level"])


def rarity(lines: DataFrame) -> np.ndarray:
    """How common the words of each of ``COUNTERS`` hashed counters are: 0 for one line, then four steps per doubling."""
    counted = lines.select("words").mapInArrow(_task_counts, "part int, used binary, n binary")
    levels = np.zeros((COUNTERS // PART, PART), np.uint8)
    for part, level in counted.repartition("part").mapInArrow(_levels, "part int, level binary").collect():  # a byte per counter
        levels[part] = np.frombuffer(level, np.uint8)
    return levels.ravel()


def _rare_words(levels: np.ndarray, similarity: float, block_lines: int):
    """Replaces the words of a line by its rare ones, rarest first, without the ``skipped`` first that no other line has.

    A line is ``crowded`` if one of them may be in more than ``block_lines`` lines.
    """
    many = 4 * np.log2(block_lines) - 1
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = _unpacked(b.column("words"), np.uint32).astype(np.int64)
            n = b.column("n").to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(n)), n)
            ordered = np.sort(row << 40 | levels[words % COUNTERS].astype(np.int64) << 32 | words)
            rare = n - np.ceil(similarity * n - 1e-9).astype(np.int64) + 1
            first = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) < np.repeat(rare, n)
            kept = first & (ordered >> 32 & 0xFF > 0)
            sizes = np.bincount(row[kept], minlength=len(n))
            lists = pa.ListArray.from_arrays(_ends(sizes), pa.array((ordered[kept] & 0xFFFFFFFF).astype(np.uint32).view(np.int32)))
            crowded = np.bincount(row[kept & (ordered >> 32 & 0xFF > many)], minlength=len(n)) > 0
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array((rare - sizes).astype(np.int32)), pa.array(crowded), lists],
                                             [*b.schema.names[:-1], "skipped", "crowded", "rare"])

    return cut


def _candidates(similarity: float, most: int):
    """Up to ``most`` earlier sets that may match each set that looks, among rows sorted by the group in which they meet."""
    def compare(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        t = pa.Table.from_batches(held)
        group = t.column("met").to_numpy()
        same = group[1:] == group[:-1]
        kept = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False)) if len(group) else group
        t = t.take(pa.array(kept))
        ids = t.column("id")
        place = [pc.fill_null(ids, 0), ids.is_valid(), t.column("met")]  # sets without an id come first
        order = np.lexsort([t.column("set_key").to_numpy(), t.column("line").to_numpy(), *(c.to_numpy() for c in place)])
        group, key, n, at, a, b, looks = (t.column(c).to_numpy()[order] for c in ("met", "set_key", "n", "at", "bits_a", "bits_b", "looks"))
        a, b = a.view(np.uint64), b.view(np.uint64)
        found, pairs = np.zeros(len(group), np.int32), []
        looking = np.flatnonzero(looks)
        back = 0
        while len(looking):  # compare each row with the one so many places back, while that is of the same group
            back += 1
            looking = looking[looking >= back]
            looking = looking[group[looking] == group[looking - back]]
            i, j = looking, looking - back
            both = n[i] + n[j]
            needed = similarity * both / (1 + similarity) - 1e-9
            shared = np.minimum(n[i] - at[i], n[j] - at[j])  # at most, if this is the first word that both have
            fits = np.flatnonzero(shared >= needed)
            i, j, room = i[fits], j[fits], (both - 2 * needed)[fits]
            differing = np.bitwise_count(a[i] ^ a[j]).astype(np.int64) + np.bitwise_count(b[i] ^ b[j])  # unsigned: else it counts absolute values
            fits = (differing <= room) & (key[i] != key[j])
            i, j = i[fits], j[fits]
            found[i] += 1
            pairs.append((key[i], key[j], found[i] == most))
            looking = looking[found[looking] < most]
        later, earlier, more = map(np.concatenate, zip(*pairs)) if pairs else (key[:0], key[:0], np.zeros(0, bool))
        return pa.RecordBatch.from_arrays([*map(pa.array, (later, earlier, more))], ["set_key", "earlier", "more"])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0  # whole groups, but for the last one, which may go on in the next batch
        for b in batches:
            if not b.num_rows:
                continue
            group = b.column("met").to_numpy()
            start = int(np.searchsorted(group, group[-1]))
            if rows >= COMPARED_ROWS and (start or held[-1].column("met")[-1].as_py() != group[0]):
                yield compare([*held, b.slice(0, start)])
                held, rows, b = [], 0, b.slice(start)
            held.append(b)
            rows += b.num_rows
        if held:
            yield compare(held)

    return sweep


def _similar(similarity: float):
    """The sets (set_key) whose words are as similar to the earlier set's words as asked."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            both = []
            for column in (b.column("words"), b.column("earlier_words")):
                row = np.repeat(np.arange(b.num_rows), pc.binary_length(column).to_numpy() // 4)
                both.append(row << 32 | _unpacked(column, np.uint32))
            words = np.sort(np.concatenate(both))
            shared = np.bincount(words[1:][words[1:] == words[:-1]] >> 32, minlength=b.num_rows)
            union = np.bincount(words >> 32, minlength=b.num_rows) - shared
            yield b.select(["set_key"]).filter(pa.array(shared >= similarity * union - 1e-9))

    return check


def _verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The sets (set_key) that are as similar to an earlier one as asked, among candidate pairs."""
    named = small_side(written(pairs.select("set_key").union(pairs.select("earlier")).distinct()))
    words = written(lines.select("set_key", "words").join(named, "set_key").dropDuplicates(["set_key"]))
    both = (pairs.select("set_key", "earlier").distinct().join(words, "set_key")
            .join(words.toDF("earlier", "earlier_words"), "earlier"))
    return both.select("set_key", "words", "earlier_words").mapInArrow(_similar(similarity), "set_key long").distinct()


def matched_sets(sets: DataFrame, lines: DataFrame, similarity: float, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The sets (set_key) that match an earlier one."""
    words = (sets.select("*", F.posexplode("rare").alias("place", "word"))
             .withColumn("at", F.col("skipped") + F.col("place")).drop("rare", "skipped", "place"))
    split = small_side(written(words.where("crowded").groupBy("word").agg(F.ceil(F.count("*") / block_lines).cast("int").alias("blocks"))
                               .where("blocks > 1")))
    words = (words.drop("crowded").join(split, "word", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod("set_key", F.col("blocks")).cast("int")))
    rows, most, matched = words.withColumn("looks", F.lit(True)), FIRST_LOOK, None
    while True:
        met = (F.shiftleft(F.col("word").cast("long"), 32) + F.col("block")).alias("met")  # Spark sorts by one number much faster
        pairs = written(rows.select(met, "id", "line", "set_key", "n", "at", "bits_a", "bits_b", "looks")
                        .repartition("met").sortWithinPartitions("met")
                        .mapInArrow(_candidates(similarity, most), "set_key long, earlier long, more boolean"))
        now = written(_verified(pairs, lines, similarity))
        unsure = pairs.where("more").select("set_key")
        if matched is None:  # so far, lines looked in their own blocks only
            unsure = unsure.union(words.where("blocks > 1").select("set_key"))
        matched = now if matched is None else matched.union(now)
        unsure = written(unsure.distinct().join(matched, "set_key", "left_anti"))
        if unsure.isEmpty():
            return matched.distinct()
        most *= FURTHER
        again = words.join(small_side(unsure), "set_key")
        asked = small_side(written(again.select("word").distinct()))
        looks = again.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("looks", F.lit(True))
        others = words.join(asked, "word").join(small_side(unsure), "set_key", "left_anti").withColumn("looks", F.lit(False))
        rows = looks.unionByName(others)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                   block_lines: int = BLOCK_LINES) -> DataFrame:
    """(id, line) of every line that an earlier line matches, lines counted from 0."""
    lines = written(line_sets(docs, id_col, text_col))
    rare = lines.mapInArrow(_rare_words(rarity(lines), similarity, block_lines), LINES.replace("words binary", "skipped int, crowded boolean, rare array<int>"))
    facts = ["n", "bits_a", "bits_b", "skipped", "crowded", "rare"]
    sets = written(rare.groupBy("set_key").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("copies"),
                                               F.any_value(F.struct(*facts)).alias("set"))
                   .select("set_key", "first.*", "copies", "set.*"))
    matched = matched_sets(sets.drop("copies"), lines, similarity, block_lines).withColumn("matched", F.lit(True))
    firsts = (sets.select("set_key", F.struct("id", "line").alias("first"), "copies").join(matched, "set_key", "left")
              .where("matched OR copies > 1").drop("copies"))
    return (lines.select("id", "line", "set_key").join(firsts, "set_key")
            .where(F.col("matched") | (F.struct("id", "line") != F.col("first"))).select("id", "line"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        similarity: float = SIMILARITY) -> DataFrame:
    """(id, text, n_lines, removed) of every document: the lines that stay, and the numbers of those that went."""
    gone = (repeated_lines(docs, id_col, text_col, similarity)
            .groupBy(F.col("id").alias("of")).agg(F.array_sort(F.collect_set("line")).alias("removed")))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), removed)
    lines = F.split(F.coalesce(text_col, F.lit("")), "\n")
    return (docs.select(F.col(id_col).alias("id"), lines.alias("lines"))
            .join(gone, F.col("id").cast("long").eqNullSafe(F.col("of")), "left")
            .select(F.col("id").alias(id_col), F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n").alias(text_col), F.size("lines").alias("n_lines"), removed.alias("removed")))
