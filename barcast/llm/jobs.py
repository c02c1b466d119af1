"""The corpus jobs, each a function of (spark, root), where ``root`` is a folder of Parquet tables.

``documents`` holds doc_id, text and source, ``pages`` page_id, url and html, ``labels``
doc_id and quality, ``benchmark`` item_id and text.  Every job reads its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import (decontaminate, exactdedup, licenses, linededup, longrepeats, maintext, mixing, quality, secrets, simhash,
                         urlrules, wordruns)
from barcast.llm.shared import read_table

URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))

#: Result of ``judge_page_urls`` in plain SQL, for checking it.
JUDGE_PAGE_URLS_SQL = r"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
rests AS (SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
          FROM pages),
urls AS (SELECT page_id,
                translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
                regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
         FROM rests),
fits AS (SELECT page_id, rule_host || rule_path AS rule, verdict,
                row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) AS nth
         FROM urls JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path))
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN (SELECT * FROM fits WHERE nth = 1) USING (page_id)
"""

#: Result of ``find_exact_duplicates`` in plain SQL, for checking it.
FIND_EXACT_DUPLICATES_SQL = """
WITH texts AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
               FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(norm) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY norm)
"""


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, with its source's size and target."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mixing.with_copies(docs).select("row.doc_id", "size", "source_size", "target",
                                           (F.col("size") * F.col("copies")).alias("taken"), "copies")


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the url rules on every page, and the rule that gave it."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return urlrules.judge_urls(read_table(spark, root, "pages"), rules)


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id it is linked to."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")


def extract_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return maintext.extract_main_text(read_table(spark, root, "pages"))


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    found = exactdedup.exact_duplicates(read_table(spark, root, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def find_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line, with the numbers of those lines."""
    return linededup.drop_repeated_lines(read_table(spark, root, "documents"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that each document names in a notice."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, one row per place, with the edits between the two."""
    found = decontaminate.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("row.doc_id", F.explode("found").alias("spot")).select("doc_id", "spot.*")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, and the places of all of them."""
    found = secrets.document_secrets(read_table(spark, root, "documents"))
    kinds = [r.kind for r in secrets.RULES]
    names = F.array(*map(F.lit, kinds))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", F.get(names, s["rule"]), s["start"], s["end"])), ",")
    rules = F.transform("spans", lambda s: s["rule"])
    count = [(F.size(rules) - F.size(F.array_remove(rules, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(kinds)]
    return (found.select(F.col("id").alias("doc_id"), *count, listed.alias("spans"))
            .select("doc_id", *(f"n_{k}" for k in kinds), F.sha2("spans", 256).alias("base_sha256"), "spans"))


def held_out() -> Column:
    """True for the fifth of the documents that no quality model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_document_quality(spark: SparkSession, root: str) -> quality.QualityModel:
    """The quality model of the labelled documents, held-out ones excluded."""
    labels = read_table(spark, root, "labels").where(~held_out()).select("doc_id", "quality")
    return quality.fit_quality(read_table(spark, root, "documents"), labels)


#: Documents that score below this are rejected.
GOOD_ENOUGH = 0.3


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document and the label that follows from it."""
    model = fit_document_quality(spark, root)
    docs = read_table(spark, root, "documents").select("doc_id", quality.quality_score(F.col("text"), model).alias("score"))
    return docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                       (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def cut_long_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document also stands elsewhere, and a digest of what is left without it."""
    found = longrepeats.cut_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("cut", F.lit(0).cast("long"), lambda total, span: total + span["past"] - span["first"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("cut").cast("long").alias("n_spans"),
                        F.sha2("rest", 256).alias("kept_sha256"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the longest one, and digests of all runs and of the text without repeats.

    Of equally long runs the one that starts first is given, then the one with the shortest period.
    """
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"))))
    found = wordruns.collapse_runs(docs).select("*", longest.alias("top"))
    length = -F.col("top.rank")
    return found.select(F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "top.start", length.alias("length"), "top.period",
                        F.floor(1000 * length / F.col("top.period")).alias("exponent_milli"),
                        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                        F.sha2("text", 256).alias("collapsed_sha256"))
