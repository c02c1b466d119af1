"""Find passages in which a document repeats itself word for word with a fixed period, and cut the repeats.

A run is a stretch of words that repeats with its smallest period q, holds at least two
periods and ``MIN_WORDS`` words, and can't be made longer on either side.

Periods are searched by octaves.  For those from P to 2P a document is laid out in
overlapping tiles around every P-th word.  A run of such a period has that word
inside the part that repeats, and two Z-functions, one to each side of the word, say how far
every period of the octave reaches within the tile.  Tiles know nothing of each other, so
long runs come out in pieces; Spark gathers the pieces by document and period and joins
those that touch.  A tile is solved only where six-word sequences recur closely enough
for a run to exist, which plain text hardly ever does.

Words are separated by ASCII white space.  A null text has no words.  Rows that repeat both
id and text get the same result each; rows that share an id but not the text are told apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.shared import landed, marked, small_side

#: Fewest words in a run.
MIN_WORDS = 12
#: A run repeats at least this many words in a row; tiles of the smallest octave are this far apart.
SHARED = MIN_WORDS // 2
_PIECES = "mark long, period long, first long, past long"
_RUNS = "array<struct<start:long,period:long,length:long>>"


def z_values(s: list[int]) -> list[int]:
    """For every place in ``s``, how many items from there on equal those at the start of ``s``."""
    z, left, right = [len(s)] + [0] * (len(s) - 1), 0, 0
    for i in range(1, len(s)):
        same = min(right - i, z[i - left]) if i < right else 0
        while i + same < len(s) and s[same] == s[i + same]:
            same += 1
        z[i] = same
        if i + same > right:
            left, right = i, i + same
    return z


@cache
def largest_parts(q: int) -> tuple[int, ...]:
    """``q`` divided by each of its prime factors."""
    parts, rest, f = [], q, 2
    while rest > 1:
        f = f if f * f <= rest else rest
        if rest % f == 0:
            parts.append(q // f)
            while rest % f == 0:
                rest //= f
        f += 1
    return tuple(parts)


def next_sight(codes: np.ndarray) -> np.ndarray:
    """How far ahead the ``SHARED`` words at each place come again; a huge number if they don't."""
    n = len(codes) - SHARED + 1
    grams = np.zeros(n, np.uint64)
    for i in range(SHARED):  # equal sequences get equal numbers; a chance match only makes a tile be solved in vain
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n].astype(np.uint64)
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    ahead = np.full(n, np.iinfo(np.int64).max)
    ahead[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return ahead


def solve_tile(codes: np.ndarray, ahead: np.ndarray, at: int, step: int) -> Iterator[tuple[int, int, int]]:
    """(period, first, past) of the words around ``at`` that equal the ones a period later, as far as the tile shows."""
    n = len(codes)
    low, high = max(0, at - step), min(n, at + 4 * step)
    shortest = 1 if step == SHARED else step
    if (d := ahead[low] if low < len(ahead) else n) <= step and (codes[low:high - d] == codes[low + d:high]).all():
        if d >= shortest:  # the whole tile repeats with period d, so longer periods in it aren't the smallest
            yield int(d), low, high - int(d)
        return
    longest = min(2 * step - 1, n - 1 - at)
    after = z_values(codes[at:high].tolist())
    before = codes[low:at][::-1].tolist()
    back = z_values([*before, -1, *codes[low:at + longest][::-1].tolist()])

    def reach(q: int) -> tuple[int, int]:
        return at - min(back[len(before) + 1 + longest - q], len(before)), at + after[q]

    for q in range(shortest, longest + 1):
        if after[q]:
            first, past = reach(q)
            open_ended = first == low > 0 or past + q == high < n
            if open_ended or past - first >= max(q, MIN_WORDS - q):
                # what also repeats with a part of the period is found with that part
                shorter = ((*reach(d), d) for d in largest_parts(q))
                if not any(s <= first and p + d >= past + q for s, p, d in shorter):
                    yield q, first, past


def solve_tiles(words: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """What the tiles of all octaves find in one document."""
    n = len(words)
    if n < MIN_WORDS:
        return
    codes = np.fromiter(map({}.setdefault, words, count()), np.int64, n)
    ahead = next_sight(codes)
    step = SHARED
    while 2 * step <= n or step == SHARED:
        recurs = np.concatenate([[False], ahead < 2 * step, [False]])
        edges = np.flatnonzero(recurs[1:] != recurs[:-1])
        solved = -step
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start > step - SHARED:
                for at in range(max(-(-start // step) * step, solved + step), min(end + SHARED - 1, n), step):
                    yield from solve_tile(codes, ahead, at, step)
                    solved = at
        step *= 2


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        found = [(mark, *piece) for mark, text in zip(rows.column(0).to_pylist(), rows.column(1))
                 for piece in solve_tiles((text.as_py() or b"").split())]
        columns = list(zip(*found)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["mark", "period", "first", "past"])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(mark, runs) for every document that has runs; runs are sorted by start, then period."""
    of = ["mark", "period"]
    so_far = Window.partitionBy(*of).orderBy("first")
    apart = F.col("first") > F.max("past").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    joined = (marked(docs, id_col, text_col).select("mark", "text").mapInArrow(_pieces, _PIECES)
              .withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
              .withColumn("run", F.sum("apart").over(so_far))
              .groupBy(*of, "run").agg(F.min("first").alias("start"), F.max("past").alias("past"))
              .withColumn("length", F.col("past") + F.col("period") - F.col("start"))
              .where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), 2 * F.col("period"))))
    return joined.groupBy("mark").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep only the first period of every run."""
    for rows in batches:
        texts = []
        for text, runs in zip(rows.column(1), rows.column(2)):
            words = (text.as_py() or b"").split()
            if runs := runs.as_py():
                keep = np.ones(len(words), bool)
                for r in runs:
                    keep[r["start"] + r["period"]:r["start"] + r["length"]] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(texts, pa.string())], ["id", "runs", "text"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, text) of every row of ``docs``: its runs, and its words, one space apart, without the repeats."""
    found = small_side(landed(find_runs(docs, id_col, text_col)))
    joined = marked(docs, id_col, text_col).join(found, "mark", "left").select("id", "text", F.coalesce("runs", F.array().cast(_RUNS)).alias("runs"))
    return joined.mapInArrow(_collapse, f"id long, runs {_RUNS}, text string")
