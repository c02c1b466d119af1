"""Group the spelling variants of frequent words: each word's likely correct form, and the form at the end of the chain.

Two words are near if they differ by one inserted, deleted or replaced letter.  Such
words have almost the same letters, so their letter counts lie at a squared distance of one or two.
Words are dealt into blocks, and the distances between two blocks come from one matrix
product of their letter counts; only pairs at most two apart are then compared letter by letter.

A block holds words with the same number of letters of each of ``CLASSES`` classes, so
all its words have one length.  One edit moves a word to one of a few adjacent blocks, and
no others are compared.  A block with more words than ``BLOCK_WORDS`` is split, and its partners go to each part.

Words are maximal runs of Latin letters, with A to Z lower-cased.  Null texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.shared import ascii_lower, landed

#: Letters of the alphabets covered: a to z, and the Latin letters with codes 192 to 255.
LETTERS = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(192, 256))]
LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A form must be this many times as frequent as its variant.
FORM_RATIO = 5
CLASSES = 4
BLOCK_WORDS = 4096
_FOUND = "word string, n_near long, form_n long, form string"


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of all words in ``docs`` of at least ``min_letters`` letters that occur ``min_count`` times."""
    words = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(LETTER_RUN), F.lit(0))).alias("word"))
    return (words.where(F.length("word") >= min_letters).groupBy(ascii_lower(F.col("word")).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    letter = np.where(codes < 192, codes - 97, codes - 192 + 26)
    flat = (np.arange(len(codes))[:, None] * len(LETTERS) + letter).ravel()
    return np.bincount(flat, minlength=len(codes) * len(LETTERS)).reshape(len(codes), -1).astype(np.float32)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes the same row of ``b``, as long or one letter longer, by one edit."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    head = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= a.shape[1]


class _Words:
    """Words of one length with their counts, letter codes and letter counts."""

    def __init__(self, words: list[str], n: list[int]):
        self.words, self.n = np.array(words), np.array(n)
        self.codes = self.words.view(np.uint32).reshape(len(words), -1).astype(np.int64)
        self.counts = _letter_counts(self.codes)
        self.squares = (self.counts ** 2).sum(1)

    def best(self, of: np.ndarray, near: np.ndarray, other: _Words) -> list[tuple]:
        """Per word of ``self`` in ``of``: how many words are near, and the most frequent of them."""
        rank = np.empty(len(other.n), np.int64)
        order = np.lexsort((other.words, -other.n))
        rank[order] = np.arange(len(order))
        top = np.full(len(self.n), len(order))
        np.minimum.at(top, of, rank[near])
        many = np.bincount(of, minlength=len(self.n))
        return [(str(self.words[i]), int(many[i]), int(other.n[order[top[i]]]), str(other.words[order[top[i]]]))
                for i in np.flatnonzero(many)]


def _near_words(a: _Words, b: _Words, same_block: bool) -> list[tuple]:
    distance = a.squares[:, None] + b.squares - 2 * (a.counts @ b.counts.T)
    of, near = np.nonzero((distance > 0.5) & (distance < 2.5))
    kept = [_one_edit(a.codes[of[i:i + 200_000]], b.codes[near[i:i + 200_000]]) for i in range(0, len(of), 200_000)]
    kept = np.concatenate(kept) if kept else np.zeros(0, bool)
    of, near = of[kept], near[kept]
    # within a block every word is on both sides, so each pair shows up twice
    return a.best(of, near, b) + ([] if same_block else b.best(near, of, a))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (block, part, role, word, n), sorted by the first three; role 0 are the words that a part of a block holds,
    role 1 are the words of the whole block, and higher ones those of adjacent blocks."""
    own, now, held = (None, None), None, []

    def step() -> list[tuple]:
        nonlocal own
        words = _Words([w for w, _ in held], [n for _, n in held])
        if now[2] == 0:
            own = now[:2], words
        # a part can be empty
        return _near_words(own[1], words, now[2] == 1) if now[2] and own[0] == now[:2] else []

    def sent(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.int64(), pa.string()])],
                                          ["word", "n_near", "form_n", "form"])

    for rows in batches:
        for *place, word, n in zip(*(c.to_pylist() for c in rows.columns)):
            if place != now or len(held) == BLOCK_WORDS and place[2]:
                if held:
                    yield sent(step())
                now, held = place, []
            held.append((word, n))
    if held:
        yield sent(step())


def _moves() -> list[list[int]]:
    """What one edit can add to a word's letters by class: one letter more, or one moved to another class."""
    unit = [[int(i == k) for i in range(CLASSES)] for k in range(CLASSES)]
    return unit + [[x - y for x, y in zip(unit[a], unit[b])] for a, b in combinations(range(CLASSES), 2)]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) of every one of ``words`` (word, n) that has near words: the most frequent is ``form``.

    Of equally frequent ones, the first in code-point order is taken.
    """
    of_class = ["".join(c for c in LETTERS if ord(c) % CLASSES == k) for k in range(CLASSES)]
    held = F.array(*(F.length("word") - F.length(F.translate("word", letters, "")) for letters in of_class))
    words = landed(words.select("word", "n", held.alias("block")))
    parts = landed(words.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("parts")))
    own = (words.join(parts, "block")
           .select("block", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int").alias("part"), F.lit(0).alias("role"), "word", "n"))
    moves = [[0] * CLASSES, *_moves()]
    # role 2 and above by move, so that the words of one role are equally long
    asked = words.select("word", "n", F.explode(F.array(*(
        F.struct(F.lit(role).alias("role"), F.array(*(F.col("block")[k] - move[k] for k in range(CLASSES))).alias("block"))
        for role, move in enumerate(moves, 1)))).alias("to")).select("to.block", "to.role", "word", "n")
    partners = (asked.join(parts, "block")
                .select("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "role", "word", "n"))
    found = (own.unionByName(partners).select(F.concat_ws(",", F.col("block").cast("array<string>")).alias("block"), "part", "role", "word", "n")
             .repartition("block", "part").sortWithinPartitions("block", "part", "role").mapInArrow(_compare, _FOUND))
    best = F.min(F.struct((-F.col("form_n")).alias("rarity"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.rarity")).alias("form_n"), "best.form"))


def chain_ends(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the last word when following forms, in steps that double."""
    ends = landed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = landed(ends.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                F.col("further").isNotNull().alias("moved")))
        ends = step.select("word", "root")
        if step.where("moved").isEmpty():
            return ends


def spelling_forms(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent word in ``docs``.

    ``form`` is the most frequent near word, if it is ``FORM_RATIO`` times as frequent as the
    word; ``root`` is where following the forms ends, the word itself if it has none.
    """
    words = landed(count_words(docs, text_col))
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    near = landed(near.select("word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                              F.when(is_form, F.col("form_n")).alias("form_n")))
    return (near.join(chain_ends(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
