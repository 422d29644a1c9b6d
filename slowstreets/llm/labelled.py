"""Bounded samples of labelled texts for classifiers, and the calibration of their scores."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Rows kept from training: those whose doc_id, hashed as text, falls in `fold`."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def in_one_task(rows: DataFrame, work: Callable[[pa.Table | None], Any]) -> Any:
    """What `work` makes of a bounded table, in a task: the driver gets only its small result.
    The table is None if there are no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(work(pa.Table.from_batches(held) if held else None))], pa.binary())], ["made"])

    made = rows.repartition(1).mapInArrow(run, "made binary").collect()
    return pickle.loads(made[0].made) if made else work(None)


def fit_on_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, fit: Callable[[list[str], np.ndarray], Any]) -> Any:
    """The model that `fit` makes of texts and labels (0 or 1) of at most `per_class` labelled
    documents of each class, the same ones each time. Null ids, labels and texts take no part."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("y")).filter("doc_id is not null").dropDuplicates(["doc_id"])
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.filter("y = 1").orderBy(*order).limit(per_class).unionByName(known.filter("y = 0").orderBy(*order).limit(per_class))
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "y")

    def work(table: pa.Table | None) -> Any:
        if table is None or not len(table):
            return fit([], np.zeros(0, np.int64))
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = table.column("doc_id").to_numpy()
        table = table.filter(pa.array(np.append(True, ids[1:] != ids[:-1])))  # a repeated id counts once
        return fit(table.column("text").to_pylist(), table.column("y").to_numpy().astype(np.int64))

    return in_one_task(rows, work)


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights (the last one is the intercept) of a logistic regression by Newton's method.
    Both classes weigh the same, so that a score of 0.5 lies between them."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    ridge = penalty * np.diag([*np.full(x.shape[1] - 1, 1e-2), 1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = chance(x @ w)
        slope = x.T @ (share * (p - y)) + ridge @ w
        w -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return w


def chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
