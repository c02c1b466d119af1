"""Periodic runs, long repeated passages and spelling variants against brute-force versions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barcast.llm import longrepeats, spellings, wordruns

SCHEMA = "doc_id long, text string, mark string, runs int, gram string, word string, n int"


def docs_of(spark, rows):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", 1, "y", "z", 2) for i, t in rows], SCHEMA)


def all_runs(words):
    """(start, period, length) of every run, trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            past = start
            while past + q < len(words) and words[past] == words[past + q]:
                past += 1
            if past - start + q >= max(12, 2 * q):
                found.setdefault((start, past - start + q), q)
            start = past + 1
    return sorted((s, q, length) for (s, length), q in found.items())


def periodic_texts():
    rng = random.Random(3)
    for n in range(60):
        words = [rng.choice("abc") for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            period = [rng.choice("abcde" if n % 2 else "ab") for _ in range(rng.randrange(1, 30))]
            words += (period * 12)[:rng.randrange(2, 150)] + [rng.choice("xyz")]
        yield "\t ".join(words)


def test_runs_match_brute_force(spark):
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 14:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    rows = list(enumerate([*periodic_texts(), fibonacci[-1], None, "", "  one", "so " * 30_000]))
    rows += [(7, rows[7][1]), (7, "of another text " * 4), (None, "no id " * 20), (None, "no id " * 20)]
    got = wordruns.collapse_runs(docs_of(spark, rows)).collect()
    want = []
    for key, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 1, 30_000)] if len(words) == 30_000 else all_runs(words)
        dropped = {i for s, q, length in runs for i in range(s + q, s + length)}
        want.append((key, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert sorted(((r["id"], [tuple(x) for x in r["runs"]], r["text"]) for r in got), key=repr) == sorted(want, key=repr)


def test_long_repeats_match_brute_force(spark):
    rng = random.Random(5)
    passages = ["".join(rng.choice("abé ") for _ in range(size)) for size in (330, 399, 400, 401, 500, 900, 3000)]
    texts = ["".join(rng.choice([rng.choice(passages), f"{rng.random()} "]) for _ in range(rng.randrange(12))) for _ in range(40)]
    texts += [None, "", "short", "x" * 400, "y" * 1000, "ab" * 300, texts[3], texts[3]]
    rows = [*enumerate(texts), (3, "another text of the same id"), (None, texts[5])]
    seen = Counter(t[i:i + 400] for _, t in rows if t for t in [t.encode()] for i in range(len(t) - 399))
    want = []
    for key, text in rows:
        data = (text or "").encode()
        cut = {i + k for i in range(len(data) - 399) if seen[data[i:i + 400]] > 1 for k in range(400)}
        spans = [i for i in cut if i - 1 not in cut]
        want.append((key, len(data), len(cut), len(spans), bytes(b for i, b in enumerate(data) if i not in cut)))
    got = [(r["id"], r["n_bytes"], sum(s["past"] - s["first"] for s in r["cut"]), len(r["cut"]), bytes(r["rest"]))
           for r in longrepeats.cut_repeats(docs_of(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_texts_longer_than_a_piece(spark):
    rng = random.Random(6)
    shared = bytes(rng.randrange(97, 123) for _ in range(2000))
    tail = bytes(rng.randrange(97, 123) for _ in range(longrepeats.PIECE + 5000))
    rows = [(1, (tail[:longrepeats.PIECE - 700] + shared + tail[-5000:]).decode()), (2, f"before {shared.decode()} after")]
    got = {r["id"]: [tuple(s) for s in r["cut"]] for r in longrepeats.cut_repeats(docs_of(spark, rows)).collect()}
    assert got == {1: [(longrepeats.PIECE - 700, longrepeats.PIECE + 1300)], 2: [(7, 2007)]}


def test_anchors_shared_by_all_batches(spark):
    family = longrepeats.SuffixFamily(spark)
    for batch in ([1, 2, 2], [3, 4], [4, 5], [1, 6], [7]):
        family.add(spark.createDataFrame([(g,) for g in batch], "gram long"))
    assert [size for size, _ in family.arrays] == [4, 1]
    assert {r["gram"] for r in family.shared().collect()} == {1, 2, 4}


def edits(word):
    letters = "abcdefghijklmnopqrstuvwxyzé"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


@pytest.mark.parametrize("block_words", [4096, 7])
def test_spellings_match_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(spellings, "BLOCK_WORDS", block_words)
    rng = random.Random(7)
    counts = Counter()
    for _ in range(40):
        word = "".join(rng.choice("abcdé") for _ in range(rng.randrange(6, 10)))
        counts[word] += rng.randrange(20, 2000)
        for near in rng.sample(sorted(edits(word)), 12):
            counts[near] += rng.randrange(1, 60)
    texts = [" ".join([w] * n) if n % 2 else "-".join([w.upper() if w.isascii() else w] * n) for w, n in counts.items()]
    got = spellings.spelling_forms(docs_of(spark, [*enumerate([*texts, None, "", "7 !"]), (1, "x")])).collect()

    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in edits(w) if v in words] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= 5 * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert len(got) == len(words)


@pytest.mark.parametrize("job", [wordruns.collapse_runs, longrepeats.cut_repeats, spellings.spelling_forms])
def test_empty_tables(spark, job):
    assert job(docs_of(spark, []).where(F.lit(False))).collect() == []
