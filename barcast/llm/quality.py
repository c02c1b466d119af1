"""Score text quality by compression: a text is good if it compresses better next to good text than next to bad.

Two zstandard dictionaries hold pieces of labelled good and bad text.  A text is
compressed with each, in blocks short enough for the dictionary to matter, and the
difference of the two sizes is divided by the text's length.  So is the smaller size
itself: text that repeats one word shrinks to nothing with either dictionary, and the
difference alone would not show it.  A logistic curve, fitted on labelled rows that
gave nothing to the dictionaries, turns the two into the probability of the good label.

The model comes from a bounded sample of the labelled rows (``max_labelled``); it is
less than a megabyte and travels with the tasks.  Fitting and scoring read whole texts,
in tasks; only pieces for the dictionaries and compressed sizes are collected.
Null and empty texts have both sizes zero and score like text without content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.shared import landed, small_side

BLOCK_BYTES = 1000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    bad: bytes
    good: bytes
    weights: tuple[float, float, float]  # of the difference, of the compressed size, and the offset

    def scorer(self) -> Callable[[Iterable[str | None]], np.ndarray]:
        bad, good = _compressor(self.bad), _compressor(self.good)

        def score(texts: Iterable[str | None]) -> np.ndarray:
            sizes = np.array([compressed_sizes(t, bad, good) for t in texts], float).reshape(-1, 2)
            return 1 / (1 + np.exp(-np.clip(sizes @ self.weights[:2] + self.weights[2], -30, 30)))

        return score


def _compressor(text: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)


def compressed_sizes(text: str | None, bad: zstandard.ZstdCompressor, good: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Per byte of text: bytes that the good dictionary saves over the bad one, and bytes left with the good one."""
    data = (text or "").encode("utf-8", "replace")
    blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
    left = sum(len(good.compress(block)) for block in blocks)
    return (sum(len(bad.compress(block)) for block in blocks) - left) / (len(data) + 16), left / (len(data) + 16)


def _pieces(text: str | None, piece: int) -> list[bytes]:
    """Three parts spread over the whole length of ``text``, ``piece`` bytes in all."""
    data = (text or "").encode("utf-8", "replace")
    return [data[at:at + piece // 3] for at in range(0, len(data), max(1, len(data) // 3))]


def _dictionary(texts: list[list[bytes]], size: int) -> bytes:
    """Up to ``size`` bytes from the pieces of the texts."""
    parts, total = [], 0
    for pieces in texts:
        parts += pieces
        total += sum(map(len, pieces))
        if total >= size:
            break
    return b"\n".join(parts)[:size]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of the columns of x, and the offset, of the logistic curve through (x, y), with smoothed labels, by Newton steps."""
    goal = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    design = np.column_stack([x / scale, np.ones(len(x))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(len(weights))
        step = np.linalg.solve(curve, design.T @ (goal - p) - 1e-2 * weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return *(weights[:-1] / scale).tolist(), float(weights[-1])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_labelled: int = 6000, dictionary_bytes: int = 400_000,
                piece_bytes: int = 900) -> QualityModel:
    """Fit on at most ``max_labelled`` rows of ``labels``, chosen by a hash of the id, and their texts in ``docs``.

    Half of the rows of each label fill the dictionaries, the others fit the curve.
    Without rows of both labels, every text scores the share of good labels (0.5
    without labels).
    """
    sample = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("labelled"), F.col(label_col).alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(max_labelled))
    # the sample is chosen before any text is read, so it is small enough to go to the documents
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = landed(docs.join(small_side(landed(sample)), F.col("id") == F.col("labelled"))
                   .select(F.xxhash64("labelled").alias("order"), F.xxhash64("text").alias("text_order"), "label", "text"))

    def by_label(reader: Callable[[], Callable[[str | None], list]], kind: pa.DataType, sql_type: str) -> list[list]:
        """What a reader, made in each task, gives for the texts of each label, always in the same order."""
        def values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            of_text = reader()
            for batch in batches:
                yield pa.array((of_text(t.as_py()) for t in batch), pa.list_(kind))

        rows = sorted(texts.select("order", "text_order", "label", F.arrow_udf(values, f"array<{sql_type}>")("text")).collect())
        return [[r[3] for r in rows if r["label"] == y] for y in (0, 1)]

    pieces = by_label(lambda: lambda text: _pieces(text, piece_bytes), pa.binary(), "binary")
    bad, good = (_dictionary(of_label[::2], dictionary_bytes) for of_label in pieces)
    even = min(len(bad), len(good))
    if not even or min(map(len, pieces)) < 2:
        share = (len(pieces[1]) + 0.5) / (sum(map(len, pieces)) + 1)
        return QualityModel(b" " * 8, b" " * 8, (0.0, 0.0, float(np.log(share / (1 - share)))))
    bad, good = bad[:even], good[:even]

    def sizes_reader() -> Callable[[str | None], list]:
        tools = _compressor(bad), _compressor(good)
        return lambda text: list(compressed_sizes(text, *tools))

    sizes = by_label(sizes_reader, pa.float64(), "double")
    rest = [(size, y) for y in (0, 1) for size in sizes[y][1::2]]
    return QualityModel(bad, good, _logistic(np.array([size for size, _ in rest]), np.array([y for _, y in rest], float)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability between 0 and 1 that the whole ``text`` would be labelled good."""
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = model.scorer()
        for texts in batches:
            yield pa.array(score(t.as_py() for t in texts), pa.float64())

    return F.arrow_udf(scores, "double")(text)
