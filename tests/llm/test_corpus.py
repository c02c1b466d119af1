"""Corpus operators against brute-force versions and small rows made up for the tests."""

import hashlib
import random
import re
import time
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from barcast.llm import (decontaminate, exactdedup, jobs, licenses, licensetexts, linededup, maintext, mixing, quality,
                         secrets, simhash, urlrules)
from compare import assert_same, duck
from conftest import data_dir

#: Odd rows: null and empty texts, a repeated row, a null id and source, a very long text.
ODD = [(1, "The cat sat on the mat", "a", 1), (2, "THE CAT sat on the mat", "a", 2), (2, "THE CAT sat on the mat", "a", 2),
       (3, None, None, 3), (4, "", "b", 4), (None, "the cat sat on the mat", "b", 5), (5, "word " * 50_000, "b", 6),
       (6, "\u00c4rger und mehr", None, 7)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, source string, copies int")


def test_exact_duplicates(docs):
    got = {(r["id"], r["keep_id"], r["group_size"], r["kept"]) for r in exactdedup.exact_duplicates(docs).collect()}
    assert got == {(1, 2, 4, False), (2, 2, 4, True), (None, 2, 4, False), (3, 4, 2, False), (4, 4, 2, True),
                   (5, 5, 1, True), (6, 6, 1, True)}
    kept = exactdedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 2, 4, 5, 6]


def test_trie_holds_prefixes():
    trie = exactdedup.PatriciaTrie()
    for n, text in enumerate([b"", b"ab", b"abc", b"abd", b"a", b"ab", b"xyz", b"ab"]):
        trie.add(text, n, 1)
    assert {t: (best, copies) for t, best, copies in trie.ends()} == {
        b"": (0, 1), b"ab": (7, 3), b"abc": (2, 1), b"abd": (3, 1), b"a": (4, 1), b"xyz": (6, 1)}


@pytest.mark.parametrize("job,sql,table", [(jobs.judge_page_urls, jobs.JUDGE_PAGE_URLS_SQL, "pages"),
                                           (jobs.find_exact_duplicates, jobs.FIND_EXACT_DUPLICATES_SQL, "documents")])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, table, sf):
    root = data_dir(sf)
    want = duck(root, f"WITH {table} AS (SELECT * FROM read_parquet('{root}/{table}.parquet')) SELECT * FROM ({sql})")
    assert_same(job(spark, root).collect(), want, list(want[0]))


def test_near_duplicates_match_all_pairs(spark):
    prints = [0, 1, 3, 7 << 20, (7 << 20) | 24, 1 << 63, (1 << 63) | 12, 0x123456789ABCDEF0, 0x123456789ABCDEF0 ^ 0b111]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    root = dict(zip(signed, signed))

    def find(p):
        return p if root[p] == p else find(root[p])

    def groups(pairs):
        root.update(zip(signed, signed))
        for a, b in pairs:
            root[find(a)] = find(b)
        return {frozenset(p for p in signed if find(p) == find(q)) for q in signed}

    close = [(a, b) for (a, x), (b, y) in combinations(zip(signed, prints), 2) if (x ^ y).bit_count() <= 2]
    assert groups((r["a"], r["b"]) for r in links) == groups(close)


def test_near_duplicates_of_odd_rows(docs):
    got = {r["id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 1, None: 1, 3: 3, 4: 3, 5: 5, 6: 6}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_mix_reaches_targets(docs, spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 90 + 1).cast("int")).alias("text"),
                                    F.concat(F.lit("s"), (F.col("id") % 4).cast("string")).alias("source"))
    rows = mixing.with_copies(many).groupBy("row.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                                             F.first("target").alias("target"), F.max("copies").alias("most"))
    for r in rows.collect():
        assert abs(r["taken"] - r["target"]) < 0.02 * r["target"] and r["most"] <= 3
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 490), ("c", 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and got["c"] == 0 and abs(sum(got.values()) - 1000) < 1e-6
    assert abs(got["b"] / got[None] - 2 / 5) < 1e-9  # the second and the fourth weight: 2 and 5


def test_url_rules(spark):
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    urls = {1: "http://WWW.example.com/en/x?q", 2: "http://a.example.com/en/", 3: "http://example.com/fr", 4: None,
            5: "no url", 6: "http://notexample.com/en/", 7: "x://b.net/es/#f", 8: "x://net/de"}
    got = urlrules.judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string"), rules)
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in got.collect()} == {
        1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: ("com/", "allow"), 4: (None, "allow"),
        5: (None, "allow"), 6: ("com/", "allow"), 7: ("net/es/", "block"), 8: (None, "allow")}


def test_main_text():
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>Title</h1><p>One &amp; two<br>three<p>Four<form>Name</form></article>"
            "<section id=comments><p>" + "First comment here. " * 40 + "</section><footer>End</footer>")
    assert maintext.main_text(page) == "Title\nOne & two three\nFour"
    assert maintext.main_text(None) == maintext.main_text("") == ""


STORY = "\n".join(f"Paragraph {n} of a story that was made up for this test, long enough to be dense." for n in range(6))
STORY_HTML = "".join(f"<p>{line}</p>" for line in STORY.split("\n"))


@pytest.mark.parametrize("start,end", [
    ("<div class='content has-sidebar'>", "</div>"), ("<div class='no-sidebar'>", "</div>"),
    ("<article class='post comments-open'>", "</article>"), ("<div class='entry social'>", "</div>"),
    ("<div class='widget'><div class='post'>", "</div></div>")])
def test_main_text_in_wrappers_with_marked_names(start, end):
    page = (f"<body><nav>Home</nav>{start}<h1>Title</h1>{STORY_HTML}<div class='sidebar'>Other</div>{end}"
            "<div id='comments'><p>" + "A comment of a reader. " * 9 + "</p></div></body>")
    assert maintext.main_text(page) == f"Title\n{STORY}"


@pytest.mark.parametrize("page,text", [
    (f"<div>{STORY_HTML}</div><article><p>A small box with one line of text that is dense.</p></article>",
     f"{STORY}\nA small box with one line of text that is dense."),
    (f"<article>{STORY_HTML}</article><article>{STORY_HTML}</article>", f"{STORY}\n{STORY}"),
    (f"<div><h1>Title</h1></div><div>{STORY_HTML}</div><div><h2>End</h2><p>It ends.</p></div>", f"Title\n{STORY}\nEnd\nIt ends."),
    (f"<div class='ad'>{STORY_HTML}</div><article><h1>Title</h1><p>Short.</p></article>", "Title\nShort."),
    (f"<main><h1>Title</h1><article>{STORY_HTML}</article></main><div><a href=/>More</a></div>", f"Title\n{STORY}")])
def test_main_text_in_several_elements(page, text):
    assert maintext.main_text(f"<body>{page}</body>") == text


@pytest.mark.parametrize("line", ["<div>some words of text here ", "<div class=ad>some words</p></b> "])
def test_main_text_takes_time_in_proportion_to_length(line):
    seconds = []
    for lines in (8_000, 64_000):
        began = time.perf_counter()
        maintext.main_text(line * lines)
        seconds.append(time.perf_counter() - began)
    assert seconds[1] < 24 * seconds[0]  # 64 times if all open elements were looked at


def test_pages_of_odd_rows(spark):
    rows = [(1, "u", "<p>One line of text", 1), (1, "u", "<p>One line of text", 1), (None, None, None, 2), (2, "v", "", 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = [(r["page_id"], r["text"], r["n_chars"]) for r in maintext.extract_main_text(pages).collect()]
    assert got == [(1, "One line of text", 16), (1, "One line of text", 16), (None, "", 0), (2, "", 0)]
    assert maintext.extract_main_text(pages.where("false")).count() == 0


def test_secrets_match_python(docs, spark):
    # made-up credentials
    texts = [(1, "x token: abcdef1 secret=ab password = 'hunter22'"), (2, "AKIA" + "A1" * 8 + " " + "0f" * 12), (3, None),
             (4, "\U0001f600 api-key api_key=\"zzzzzz\"")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r["id"]: [tuple(s) for s in r["spans"]] for r in secrets.document_secrets(rows).collect()}
    want = {}
    for key, text in texts:
        spans = [(m.start(), 0, m.end()) for m in re.finditer(
            r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        want[key] = sorted(spans)
    assert got == want
    ledger = secrets.scan_ledger(rows)
    assert secrets.scan_ledger(rows, ledger).count() == 0
    again = secrets.document_secrets(rows, ledger).collect()
    assert {r["id"]: [tuple(s) for s in r["spans"]] for r in again} == want


def test_secrets_are_counted_by_kind(spark, tmp_path):
    # made-up credentials
    texts = [(1, "token: abcdef1 " * 3), (2, f"{'0f' * 12} password=hunter22 AKIA{'A1' * 8} {'0f' * 13}"), (3, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in jobs.scan_secrets(spark, str(tmp_path)).collect()}
    assert {key: (r["n_assign"], r["n_access"], r["n_hex"]) for key, r in got.items()} == {1: (3, 0, 0), 2: (1, 1, 2), 3: (0, 0, 0)}
    assert got[2]["spans"] == "hex:0:24,assign:25:42,access:43:63,hex:64:90"
    assert all(r["base_sha256"] == hashlib.sha256(r["spans"].encode()).hexdigest() for r in got.values())


def test_licenses(spark):
    rows = [(1, "Code. Released under the MIT License. More"), (2, "This work is licensed under the GNU General Public License, version 3."),
            (3, "the license"), (4, None), (5, "")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in got} == {(1, "MIT"), (2, "GPL-3.0")}


def test_license_texts_with_edits(spark):
    """Every whole license and file header is found under its own name, and no other, as a comment with words changed."""
    known = licensetexts.FULL_TEXTS + licensetexts.FILE_HEADERS
    rows = []
    for key, (_, text) in enumerate(known):
        words = text.split()
        words[3] = "edited"  # made-up edits: one word near the start, one near the end
        words[-3] = "edited"
        lines = [" ".join(words[at:at + 9]) for at in range(0, len(words), 9)]
        rows.append((key, "Copyright (c) 2020 A. Author\n" + "\n".join(f"# {line}" for line in lines) + "\nimport os\n" * 40))
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(key, license) for key, (license, _) in enumerate(known)]


def test_two_licenses_in_one_document(spark):
    texts = dict(licensetexts.FULL_TEXTS)
    rows = [(1, texts["BSD-2-Clause"] + "\n" + texts["MIT"]), (2, texts["ISC"] + " word" * 500 + texts["BSD-3-Clause"])]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in got} == {(1, "BSD-2-Clause"), (1, "MIT"), (2, "ISC"), (2, "BSD-3-Clause")}


def test_passages_with_edits():
    passage = "What is the capital of the smallest country that borders both of the two largest lakes?"
    index = decontaminate.PassageIndex([(7, passage)], 0.06)
    edited = "words before " + passage.replace("capital", "capitol") + " and after"
    assert [(k, e) for k, _, _, e in index.find(edited)] == [(7, 1)]
    assert index.find(passage[:40]) == index.find(None) == []


def test_short_passages_and_odd_tables(spark):
    index = decontaminate.PassageIndex([(1, "Is it 4?"), (2, " "), (3, None), (4, "yes")], 0.06)
    assert index.find("He asked: is it\t4? Yes, eyes") == [(1, 10, 18, 0), (4, 19, 22, 0)]
    assert index.find("") == index.find(None) == index.find("polyester") == []
    docs = spark.createDataFrame([(1, "yes, it is", 1), (1, "yes, it is", 1), (None, "no", 2), (3, None, 3)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(4, "yes", "x")], "item_id long, text string, doc_id string")
    assert [r["doc_id"] for r in decontaminate.drop_contaminated(docs, items).orderBy("doc_id").collect()] == [None, 3]
    assert decontaminate.find_passages(docs, items).count() == 2
    assert decontaminate.drop_contaminated(docs, items.where("false")).count() == 4
    assert decontaminate.drop_contaminated(docs.where("false"), items).count() == 0


def test_repeated_lines_match_all_pairs(spark):
    rows = [(1, "a b c d e f g h i j\nx\n\nlone line"), (2, "a b c d e f g h i k\nX\na b c z"), (3, None), (4, "j i h g f e d c b a\nq")]
    got = {(r["id"], r["line"]) for r in linededup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    lines = [((key, n), set(line.lower().split())) for key, text in rows for n, line in enumerate((text or "").split("\n"))]
    want = {b for (a, x), (b, y) in combinations([p for p in lines if p[1]], 2) if len(x & y) >= 0.8 * len(x | y)}
    assert got == want


@pytest.mark.parametrize("block_lines", [linededup.BLOCK_LINES, 7])
def test_repeated_lines_of_a_word_that_many_share(spark, block_lines):
    """Families of near-equal lines, some just below the similarity asked for, in one block and in many."""
    pick = random.Random(5)
    frame = [f"frame{i}" for i in range(12)]
    rows = [(key, "\n".join(" ".join(pick.sample(frame, pick.choice([9, 10, 11])) + [f"own{pick.randrange(4)}"] * pick.randrange(2))
                            for _ in range(5))) for key in range(30)]
    got = {(r["id"], r["line"]) for r in linededup.repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), block_lines=block_lines).collect()}
    lines = [((key, n), set(line.split())) for key, text in rows for n, line in enumerate(text.split("\n"))]
    assert got == {b for (a, x), (b, y) in combinations(lines, 2) if len(x & y) >= 0.8 * len(x | y)}


def test_every_line_that_differs_in_one_word_is_found(spark):
    """Whatever the hashes of the words in which two lines differ."""
    lines = [[f"w{n}x{i}" for i in range(12)] for n in range(300)]
    rows = [(key, "\n".join(" ".join(line[:11] + [line[11] + end]) for line in lines)) for key, end in ((1, ""), (2, "b"))]
    got = linededup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(2, n) for n in range(300)]


def test_repeated_lines_of_odd_rows(docs):
    got = {(r["doc_id"], r["n_lines"], tuple(r["removed"])) for r in linededup.drop_repeated_lines(docs).collect()}
    assert got == {(None, 1, ()), (1, 1, (0,)), (2, 1, (0,)), (3, 1, ()), (4, 1, ()), (5, 1, ()), (6, 1, ())}
    assert linededup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_quality_on_held_out_rows(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(jobs.held_out())
    got = jobs.score_quality(spark, root).where("held_out").join(labels, "doc_id").select("predicted", "quality").toPandas()
    assert (got.predicted == got.quality).mean() > 0.9
    assert got.predicted[got.quality == 1].mean() > 0.98
    assert got.predicted[got.quality == 0].mean() < 0.2


def test_quality_without_labels(docs, spark):
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(quality.quality_score(F.col("text"), model)).distinct().collect()] == [0.5]


def test_quality_with_clashing_columns(spark):
    rows = [(n, f"{'good' if n % 2 else 'bad'} text number {n}", n % 2, "x", 0.5) for n in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, label string, labelled double")
    docs = docs.select("*", *(F.lit(1).alias(c) for c in ("id", "order", "text_order")))
    model = quality.fit_quality(docs, docs.select("doc_id", "quality", "label", "labelled"))
    assert docs.where(quality.quality_score(F.col("text"), model).between(0, 1)).count() == 40
    assert docs.where("false").select(quality.quality_score(F.col("text"), model)).count() == 0


def test_quality_learns_from_whole_texts(spark):
    """Texts that differ only after a long common start: the made-up words at their ends reach the dictionaries."""
    ends = ["bad ending words ", "good closing words "]
    rows = [(n, "the same start " * 2000 + ends[n % 2] * 2000, n % 2) for n in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    assert b"bad ending" in model.bad and b"good closing" in model.good


def test_digests_are_sha256(docs):
    first = exactdedup.exact_duplicates(docs).where("id = 1").first()
    assert first["text_sha256"] == hashlib.sha256(b"the cat sat on the mat").hexdigest()
