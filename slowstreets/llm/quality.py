"""Text quality by a linear model on n-gram indicators scaled by naive Bayes log-count ratios.

N-grams are taken over words and over word shapes (letter case, length, marks at the end, and
whether the word repeats a recent one), so that they also fit words never seen before. The
weights come from a hinge-loss model fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import chance, fit_on_sample, held_out, logistic
from .text import hash_spans, mix, slices, word_spans

FEATURES = 1 << 18
PER_CLASS = 4000

_KIND = np.full(256, 4, np.uint64)  # letters of other scripts and alphabets
_KIND[:128] = 3
_KIND[48:58], _KIND[65:91], _KIND[97:123] = 2, 1, 0


def ngram_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as numbers below FEATURES, text after text, and how many."""
    data, starts, ends, counts = word_spans(texts)
    words = hash_spans(data, starts, ends)
    last = data[ends - 1]
    mark = np.where(_KIND[last] == 3, last.astype(np.uint64), _KIND[last])
    second = _KIND[data[np.minimum(starts + 1, ends - 1)]]
    shape = _KIND[data[starts]] | second << np.uint64(3) | mark << np.uint64(6)
    shape |= np.minimum(np.log2(ends - starts) * 2, 15).astype(np.uint64) << np.uint64(16)
    owner = np.repeat(np.arange(len(counts)), counts)
    for back in (1, 2, 3):
        repeats = (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
        shape[back:] |= repeats.astype(np.uint64) << np.uint64(20 + back)
    found = [owner * FEATURES + (words >> np.uint64(46)).astype(np.int64)]
    gram = np.zeros(len(shape), np.uint64)
    for n in (1, 2, 3):
        gram = mix(gram[: len(shape) - n + 1] * np.uint64(31) + shape[n - 1 :] + np.uint64(n)) if len(shape) >= n else gram[:0]
        inside = owner[: len(gram)] == owner[n - 1 :][: len(gram)]
        found.append((owner[: len(gram)] * FEATURES + (gram >> np.uint64(46)).astype(np.int64))[inside])
    each = np.unique(np.concatenate(found))
    return each % FEATURES, np.bincount(each // FEATURES, minlength=len(counts))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    scale: np.ndarray  # slope and intercept that turn a margin into a chance

    def score(self, texts: pa.Array) -> np.ndarray:
        ids, counts = ngram_ids(texts)
        return chance(margins(self.weights, ids, counts) * self.scale[0] + self.scale[1])


def margins(weights: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights[ids], dtype=np.float64)])
    ends = np.cumsum(counts)
    return (total[ends] - total[ends - counts]) / np.sqrt(np.maximum(counts, 1))


def descend(rows: list[np.ndarray], ratio: np.ndarray, y: np.ndarray, cost: float, epochs: int) -> np.ndarray:
    """Hinge-loss weights by dual coordinate descent; a row's features are its n-grams' ratios."""
    sign, order = 2.0 * y - 1, np.random.default_rng(0)
    values = [ratio[r] / np.sqrt(max(1, len(r))) for r in rows]
    length = np.array([v @ v for v in values])
    bound = cost / np.where(y == 1, y.mean(), 1 - y.mean())
    alpha, w = np.zeros(len(rows)), np.zeros(len(ratio))
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            if length[i] > 0:
                step = min(max(alpha[i] + (1 - sign[i] * (w[rows[i]] @ values[i])) / length[i], 0.0), bound[i]) - alpha[i]
                if step:
                    alpha[i] += step
                    w[rows[i]] += step * sign[i] * values[i]
    return w * ratio


def fit(texts: list[str], y: np.ndarray, cost: float = 1.0, epochs: int = 10) -> QualityModel:
    """Fit on four fifths of the texts and calibrate on the rest. Without both classes the
    score is the share of label 1, or 0.5 without any text."""
    if len(set(y.tolist())) < 2:
        return QualityModel(np.zeros(FEATURES), np.array([0.0, 0.0 if not len(y) else 30.0 * (2 * y[0] - 1)]))
    rows: list[np.ndarray] = []
    for part in slices(pa.record_batch({"text": pa.array(texts, pa.string())}), "text"):
        ids, counts = ngram_ids(part.column("text"))
        rows += np.split(ids, np.cumsum(counts)[:-1])
    train = np.arange(len(y)) % 5 > 0 if min((y == 0).sum(), (y == 1).sum()) >= 20 else np.ones(len(y), bool)
    seen = [1.0 + np.bincount(np.concatenate([rows[i] for i in np.flatnonzero(train & (y == k))] or [np.zeros(0, np.int64)]), minlength=FEATURES) for k in (0, 1)]
    ratio = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
    weights = descend([rows[i] for i in np.flatnonzero(train)], ratio, y[train], cost, epochs)
    test = ~train if not train.all() else train
    held = [rows[i] for i in np.flatnonzero(test)]
    return QualityModel(weights, logistic(margins(weights, np.concatenate(held), np.array([len(r) for r in held]))[:, None], y[test]))


def _score(batches: Iterator[pa.RecordBatch], model, name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            score = model.score(rows.column("text"))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(score, pa.float64())], [*rows.schema.names, name])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> QualityModel:
    """Fit on at most `per_class` labelled documents of each class."""
    return fit_on_sample(docs, labels, label, per_class, fit)


def scored(docs: DataFrame, model, keep: list[str], name: str = "score") -> DataFrame:
    """Columns `keep` (text is one of them) and a score from 0 to 1 of every whole text. Null
    and empty texts get the score of a text without words."""
    rows = docs.select(*keep)
    return rows.mapInArrow(partial(_score, model=model, name=name), ", ".join(f"`{c}` {t}" for c, t in rows.dtypes) + f", {name} double")


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """doc_id, held_out, score and predicted label of every document; rows in the held-out
    fold teach the model nothing."""
    model = train(docs, labels.filter(~held_out(folds, fold)))
    return scored(docs, model, ["doc_id", "text"]).select(
        "doc_id", held_out(folds, fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
