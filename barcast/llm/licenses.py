"""Find license texts in documents by MinHash over overlapping windows, checked by shingle containment.

The known texts are notices of one sentence, whole licenses and file headers.  They and
the documents are cut into shingles of five words.  For a license text of n shingles the
document is read in windows of ``n + stride - 1`` shingles, a stride of about half the text
apart, so that every place where the text could stand lies inside a window.  License text and
window have a signature of ``BANDS`` minimum hashes.  One equal minimum makes the license a
candidate.  A window with four fifths of the text has a similarity of at least 0.47, so
``BANDS`` = 12 minima all differ with a chance below one in a thousand.  Candidates are
checked exactly: the share of the license text's shingles in the window must reach the limit.

Many licenses share most of their words.  A window goes to the license with the most
shingles in it, and of equal ones to the license with the larger share of its text.

A window can only agree with a license text in a minimum that is one of the text's own
shingles.  So only windows with such a shingle get signatures.  All of this is
DataFrame expressions; the license texts are a short parameter.

A document with fewer than five words is one shingle.  Null and empty documents hold no license.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.licensetexts import LICENSE_TEXTS

SHINGLE = 5
BANDS = 12
CONTAINED = 0.8


def with_shingles(rows: DataFrame, text_col: str) -> DataFrame:
    """``rows`` with ``hashes`` in place of ``text_col``: its five-word shingles in order; empty without words.

    Words are letters, digits, dots and hyphens, in lower case, without marks at their end.
    """
    words = F.filter(F.split(F.lower(text_col), r"[^\p{L}\p{N}.-]+|[.-]+(?=[^\p{L}\p{N}]|$)"), lambda w: w != "")
    last = F.greatest(F.size("words") - SHINGLE, F.lit(0))
    hashes = F.transform(F.sequence(F.lit(0), last),
                         lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(SHINGLE))))
    # the words are a column of their own, since an expression inside the lambda would be computed for every shingle
    return (rows.withColumn("words", words).where("size(words) > 0").withColumn("hashes", hashes)
            .drop("words", text_col))


def _minimum(hashes: Column, band: Column) -> Column:
    """(order, shingle) of the smallest shingle of ``hashes`` in the order of one band."""
    return F.array_min(F.transform(hashes, lambda h: F.struct(F.xxhash64(h, band).alias("order"), h.alias("shingle"))))


def _known_texts(notices: DataFrame) -> DataFrame:
    """(license, shingles, stride, least, rivals) of each license text, in one row each.

    ``least`` are the minima of its bands, ``rivals`` the texts of other licenses that share half of its shingles.
    """
    bands = F.sequence(F.lit(0), F.lit(BANDS - 1))
    texts = (with_shingles(notices.select("license", "text"), "text")
             .select("license", F.array_distinct("hashes").alias("shingles")).distinct()
             .withColumn("least", F.transform(bands, lambda b: _minimum(F.col("shingles"), b)["shingle"])).collect())
    rows = [(t["license"], t["shingles"], max(1, len(t["shingles"]) // 2), t["least"],
             [(r["license"], r["shingles"]) for r in texts if r["license"] != t["license"]
              and 2 * len(set(t["shingles"]).intersection(r["shingles"])) >= len(t["shingles"])]) for t in texts]
    return notices.sparkSession.createDataFrame(
        rows, "license string, shingles array<long>, stride int, least array<long>, "
              "rivals array<struct<license: string, shingles: array<long>>>")


def find_licenses(docs: DataFrame, notices: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                  contained: float = CONTAINED) -> DataFrame:
    """One row per document and license found: id, license, containment (the best) and first_shingle.

    ``notices`` (license, text) are the texts to look for, by default ``LICENSE_TEXTS``.
    """
    spark = docs.sparkSession
    if notices is None:
        notices = spark.createDataFrame(list(LICENSE_TEXTS), "license string, text string")
    known = _known_texts(notices)
    least = {h for r in known.select("least").collect() for h in r["least"]}

    hashed = with_shingles(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    places = F.filter(F.transform("hashes", lambda h, i: F.when(h.isin(least), F.struct(i.alias("at"), h.alias("shingle")))),
                      lambda p: p.isNotNull())
    # a generator drops the other documents, since a filter would move down and compute the words for every shingle
    near = hashed.select("id", F.explode(F.filter(F.array(F.struct("hashes", places.alias("places"))),
                                                  lambda d: F.size(d["places"]) > 0)).alias("doc")).select("id", "doc.*")
    met = near.join(F.broadcast(known), F.arrays_overlap("places.shingle", "least"))
    length, stride = F.size("shingles") + F.col("stride") - 1, F.col("stride")
    # the numbers of the windows around the places where a minimum of the license text stands
    numbers = F.array_distinct(F.flatten(F.transform(
        F.filter("places", lambda p: F.array_contains("least", p["shingle"])),
        lambda p: F.sequence(F.greatest(F.lit(0), F.ceil((p["at"] - length + 1) / stride).cast("int")),
                             F.floor(p["at"] / stride).cast("int")))))
    windows = met.select("id", "license", "shingles", "least", "rivals", F.explode(F.transform(numbers, lambda n: F.struct(
        (n * stride).alias("at"), F.slice("hashes", n * stride + 1, length).alias("hashes")))).alias("window"))
    agree = F.exists(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                     lambda b: _minimum(F.col("window.hashes"), b)["shingle"] == F.get("least", b))

    def fit(license: Column, shingles: Column) -> Column:
        shared = F.size(F.array_intersect(shingles, F.col("window.hashes")))
        return F.struct(shared.alias("shared"), (shared / F.size(shingles)).alias("containment"), license.alias("license"))

    found = (windows.where(agree).withColumn("fit", fit(F.col("license"), F.col("shingles")))
             .where(F.col("fit.containment") >= contained)
             .where(~F.exists("rivals", lambda r: fit(r["license"], r["shingles"]) > F.col("fit"))))
    first = F.array_position(F.transform("window.hashes", lambda h: F.array_contains("shingles", h)), F.lit(True))
    return (found.select("id", "license", "fit.containment", (F.col("window.at") + first - 1).cast("int").alias("first_shingle"))
            .groupBy(F.col("id").alias(id_col), "license")
            .agg(F.max("containment").alias("containment"), F.min("first_shingle").alias("first_shingle")))
