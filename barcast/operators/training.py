"""A linear forecaster on whole windows, trained in passes that are stored one by one and stopped early.

A pass moves the weights down the gradient of the mean squared error over all training windows.
That gradient, and the errors on training and validation windows, follow from sums of
products over the windows (see ``barcast.operators.pooled``).  So the windows are read once, by all tasks
together, and a pass costs the same however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.market import FEATURES
from barcast.operators.pooled import Sums, date_parts
from barcast.operators.returns import BACKWARD, FORWARD, by_symbol, return_features, spread_by_symbol, target_columns
from barcast.sources.store import Store

#: Passes whose validation error isn't watched yet, watched passes without a new best that end the training, and the last pass.
UNWATCHED, PATIENCE, LAST_PASS = 32, 10, 256
#: Each pass goes this share of the longest step that is stable.
RATE = 0.005
PASSES = "training_passes"
PASS_SCHEMA = "pass_no int, train_mse double, val_mse double, weights array<array<double>>"


def window_sums(bars: DataFrame, backward: int = BACKWARD, forward: int = FORWARD) -> dict[str, Sums]:
    """Per part, the sums of products of all numbers of each window and the returns after it.

    A symbol's rows come to one task in date order, which cuts the windows from them; no window is ever stored.
    """
    rows = return_features(bars, forward).withColumnRenamed("date", "end_date")
    whole = F.lag("end_date", backward - 1).over(by_symbol().orderBy("end_date")).isNotNull()
    rows = rows.withColumn("whole", whole)
    rows = rows.withColumn("part", F.when(F.col("whole"), date_parts(rows.where("whole"))))
    targets = target_columns(forward)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        before = None  # the rows of the last symbol that windows of the next batch can reach
        for batch in batches:
            rows = batch if before is None else pd.concat([before, batch], ignore_index=True)
            for _, own in rows.groupby("symbol", sort=False):
                if len(own) >= backward:
                    cut = np.lib.stride_tricks.sliding_window_view(own[FEATURES].to_numpy(), backward, axis=0)
                    x = cut.transpose(0, 2, 1).reshape(len(cut), -1)
                    values = np.column_stack([np.ones(len(x)), x, own[targets].to_numpy()[backward - 1:]])
                    parts = own.part.to_numpy()[backward - 1:]
                    for part in set(parts):
                        held = values[parts == part]
                        sums[part] = sums.get(part, 0) + held.T @ held
            before = rows[rows.symbol == rows.symbol.iloc[-1]].tail(backward - 1)
        for part, products in sums.items():
            yield pd.DataFrame({"part": part, "i": np.arange(len(products)), "products": list(products)})

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.head(1).assign(products=[np.sum(rows.products.tolist(), axis=0)])

    schema = "part string, i int, products array<double>"
    found = (spread_by_symbol(rows.select("symbol", "end_date", *FEATURES, *targets, "part")).sortWithinPartitions("symbol", "end_date")
             .mapInPandas(add, schema).groupBy("part", "i").applyInPandas(total, schema).toPandas())  # as many rows as a window has numbers
    return {part: Sums(np.array(own.sort_values("i").products.tolist()), forward) for part, own in found.groupby("part")}


def _ended(passes: list[tuple]) -> bool:
    watched = [val for number, _, val, _ in passes if number > UNWATCHED and val is not None]
    return len(passes) >= LAST_PASS or bool(watched) and len(watched) - 1 - watched.index(min(watched)) >= PATIENCE


def train(sums: dict[str, Sums], store: Store) -> DataFrame:
    """All passes with their errors and weights; ``kept`` marks the best.  Passes that ``store`` holds aren't repeated."""
    spark = store.spark
    runs = store.parts(PASSES)
    passes = []
    if runs:
        stored = spark.read.parquet(*(store.path(PASSES, run_id) for run_id in runs)).orderBy("pass_no").collect()
        passes = [(r["pass_no"], r["train_mse"], r["val_mse"], r["weights"]) for r in stored]
    if "train" in sums:
        known, held = sums["train"], sums.get("validation")
        mean = known.products[0, 1:] / known.n
        spread = known.products[1:, 1:] / known.n - np.outer(mean, mean)
        size = len(mean) - known.targets
        scale = np.sqrt(np.maximum(np.diag(spread)[:size], 0))
        unit = np.divide(1.0, scale, out=np.zeros(size), where=scale > 1e-12)  # constant inputs weigh nothing
        own, both = spread[:size, :size] * np.outer(unit, unit), spread[:size, size:] * unit[:, None]
        step = RATE / max(np.linalg.eigvalsh(own)[-1], 1e-12)
        weights = np.array(passes[-1][3])[:, 1:].T * scale[:, None] if passes else np.zeros((size, known.targets))
        while not _ended(passes):
            weights = weights - step * (own @ weights - both)
            raw = (weights * unit[:, None]).T
            model = np.column_stack([mean[size:] - raw @ mean[:size], raw])
            number = len(passes) + 1
            passes.append((number, known.mean_squared_error(model), held.mean_squared_error(model) if held else None, model.tolist()))
            run_id = f"pass-{number:04}"
            store.stage(PASSES, spark.createDataFrame(passes[-1:], PASS_SCHEMA).coalesce(1), run_id)
            store.claim(PASSES, number, run_id)
    watched = [(val, number) for number, _, val, _ in passes if number > UNWATCHED and val is not None]
    best = min(watched)[1] if watched else len(passes)
    return spark.createDataFrame(passes, PASS_SCHEMA).select("pass_no", "train_mse", "val_mse", (F.col("pass_no") == best).alias("kept"), "weights")
