"""Find secrets in every version of every document, scanning each distinct text once per rule version.

Texts are addressed by their SHA-256.  A ledger lists which text was scanned by which
version of which rule, with the spans found.  A run scans only the pairs that the
ledger lacks, and joins the findings back to all documents that hold the text, so
copies and unchanged texts cost a hash.  The work is DataFrame expressions throughout.

A rule is a pattern and the least length of one of its groups; matches that fall short
are dropped after matching.  Spans count code points, the end exclusive.  Their places
follow from the text between matches: lengths of the gaps and of the matches, summed in
order.  A null text counts as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    kind: str
    version: int
    pattern: str
    group: int
    least: int


#: Assigned passwords and tokens, access key ids, and long hexadecimal strings.
RULES = (
    Rule("assign", 1, r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)


def addressed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, blob, text) of every row; blob is the SHA-256 of the text in UTF-8."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("blob"), text.alias("text"))


def _lengths(parts: Column) -> Column:
    return F.transform(parts, F.char_length)


def _matches(rule: Rule) -> Column:
    """For each match of the rule: length of the gap before it, of the match and of the checked group."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(_lengths(F.split(text, rule.pattern)).alias("gap"),
                         _lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
                         _lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("checked"))
    return F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), F.lit(rule.least).alias("least"),
                    parts.alias("parts"))


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, kind, version, spans) for texts (blob, text, todo) in which a rule named in ``todo`` finds something."""
    due = [F.array_contains("todo", r.kind) & F.col("text").rlike(r.pattern) for r in rules]
    hits = (texts.select("blob", F.explode(F.array_compact(F.array(
        *(F.when(d, _matches(r)) for d, r in zip(due, rules))))).alias("hit"))
        .select("blob", "hit.kind", "hit.version", "hit.least", F.posexplode("hit.parts").alias("at", "part")))
    so_far = Window.partitionBy("blob", "kind", "version").orderBy("at")
    end = F.sum(F.col("part.gap") + F.coalesce("part.size", F.lit(0))).over(so_far).cast("int")
    return (hits.select("blob", "kind", "version", "least", "part", end.alias("end"))
            .where("part.checked >= least")
            .groupBy("blob", "kind", "version")
            .agg(F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("part.size")).alias("start"), "end")))
                 .cast(SPANS).alias("spans")))


def _is_current(rules: tuple[Rule, ...]) -> Column:
    """Whether a ledger row comes from the present version of one of ``rules``."""
    return F.concat_ws("@", "kind", "version").isin([f"{r.kind}@{r.version}" for r in rules])


def unscanned(texts: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The distinct texts (blob, text) with ``todo``, the kinds of rules whose present version has not seen them."""
    distinct = texts.select("blob", "text").distinct()
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    if ledger is None:
        return distinct.withColumn("todo", kinds)
    done = ledger.where(_is_current(rules)).groupBy("blob").agg(F.collect_set("kind").alias("done"))
    left = F.array_except(kinds, F.coalesce("done", F.array().cast("array<string>")))
    return distinct.join(done, "blob", "left").select("blob", "text", left.alias("todo")).where("size(todo) > 0")


def scan_ledger(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """New ledger rows (blob, kind, version, spans), one per text and rule that ``ledger`` lacks; empty if clean."""
    todo = unscanned(addressed(docs, id_col, text_col), ledger, rules)
    versions = F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.version)))
    scanned = todo.select("blob", F.explode("todo").alias("kind")).withColumn("version", versions[F.col("kind")])
    found = scan_texts(todo, rules)
    return (scanned.join(found, ["blob", "kind", "version"], "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(SPANS))))


def document_secrets(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every row: all findings as (start, rule number, end), sorted.

    Findings come from the ledger where it has them and from a scan of the rest.
    """
    paths = addressed(docs, id_col, text_col)
    found = scan_texts(unscanned(paths, ledger, rules), rules)
    if ledger is not None:
        found = found.unionByName(ledger.where(_is_current(rules)))
    number = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    spans = (found.groupBy("blob").agg(F.flatten(F.collect_list(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), number[F.col("kind")].alias("rule"), s["end"].alias("end"))))).alias("spans")))
    empty = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    return (paths.select("id", "blob").join(spans, "blob", "left")
            .select("id", F.array_sort(F.coalesce("spans", empty)).alias("spans")))
