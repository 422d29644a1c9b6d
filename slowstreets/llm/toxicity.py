"""Toxic texts by compression distance: which of two zstandard dictionaries suits a text better.

One dictionary is trained on toxic text, one on ordinary text. Every word of a text is a
window that is compressed with both. Toxic words come out shorter with the toxic dictionary;
how many windows gain how much decides, by thresholds calibrated on labelled texts.

Labels stand for whole documents, most of whose words are harmless. So the toxic text to
train on is what sets toxic documents apart: words that are many times as common among toxic
documents as among others, and have a run of bytes of which the same is true. Some ordinary
documents may hold them too, as quotes or by a wrong label. Near copies of a document count
once; else the words of a text that was copied often, and labelled with it, would look toxic.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import chance, fit_on_sample, held_out, logistic
from .quality import scored
from .text import kept_by_worker

PER_CLASS = 4000
#: Size of a dictionary. A smaller one is made of few words, as the rest would be filled by chance.
DICTIONARY_BYTES, TABLE_BYTES = 1024, 200
LEVEL = 3
RUN_BYTES = 5
#: A window is repeated, since zstandard stores very short input as it is.
REPEATS = 4
#: Windows that gain at least so many bytes are counted.
GAINS = (2, 3, 4, 5)
#: Toxic words are so many times as common among toxic documents.
TELLING = 10
KEPT_WORDS = 1 << 19
MARKS = ".,;:!?\"'()"


def words_of(text: str) -> list[str]:
    return [w.strip(MARKS) for w in text.lower().split()]


def runs(word: str) -> set[bytes]:
    held = f" {word}".encode()
    return {held[i : i + RUN_BYTES] for i in range(max(1, len(held) - RUN_BYTES + 1))}


class _Gains(dict):
    """Bytes that each word saves with the toxic dictionary, against the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.ways = []
        for content in (toxic, ordinary):
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            self.ways.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False).compress)

    def __missing__(self, word: str) -> int:
        window = f" {word}".encode() * REPEATS
        gain = len(self.ways[1](window)) - len(self.ways[0](window))
        if len(self) < KEPT_WORDS and len(word) <= 40:
            self[word] = gain
        return gain


def features(texts: list[str | None], toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Per text: for each of GAINS, how many windows gain that much, and their share; both as logarithms."""
    gains, out = kept_by_worker(_Gains, toxic, ordinary), np.zeros((len(texts), 2 * len(GAINS)))
    for row, text in zip(out, texts):
        each = np.fromiter(map(gains.__getitem__, words_of(text or "")), np.int64)
        hits = np.array([(each >= g).sum() for g in GAINS])
        row[: len(GAINS)] = np.log1p(hits)
        row[len(GAINS) :] = np.log1p(1000 * hits / max(1, len(each)))
    return out


class ToxicityModel:
    """Two dictionaries and the calibrated weights of what they tell; without dictionaries, a constant."""

    def __init__(self, toxic: bytes, ordinary: bytes, weights: np.ndarray) -> None:
        self.toxic, self.ordinary, self.weights = toxic, ordinary, weights

    def score(self, texts: pa.Array) -> np.ndarray:
        if not self.toxic:
            return np.full(len(texts), chance(self.weights[-1]))
        return chance(features(texts.to_pylist(), self.toxic, self.ordinary) @ self.weights[:-1] + self.weights[-1])


def dictionary(held: Counter, most: int) -> bytes:
    """Train on words, each as often as documents hold it but at most `most` times."""
    order = np.random.default_rng(0)
    windows = [f" {w} ".encode() for w, n in sorted(held.items()) for _ in range(min(n, most))]
    mixed = [windows[i] for i in order.permutation(len(windows))[: 1 << 18]]
    samples = [b"".join(mixed[i : i + 8]) for i in range(0, len(mixed), 8)]
    size = min(DICTIONARY_BYTES, max(256, TABLE_BYTES + sum(len(w.encode()) + 2 for w in held)))
    return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()


def fit(texts: list[str], y: np.ndarray) -> ToxicityModel:
    """Train the dictionaries and calibrate. If a class has too little text for a dictionary,
    no text counts as toxic."""
    documents = (set(words_of(t)) - {""} for t in texts)  # one at a time, to save memory
    held, common, n, seen = (Counter(), Counter()), (Counter(), Counter()), np.zeros(2), set()
    for words, label in zip(documents, y.tolist()):
        outline = tuple(min((crc32(w.encode(), seed) for w in words), default=0) for seed in (0, 1))
        if outline not in seen:  # near copies mostly share both smallest hashes
            seen.add(outline)
            n[label] += 1
            held[label].update(words)
            common[label].update(set().union(*map(runs, words)))
    telling = {r for r, c in common[1].items() if c >= 5 and c * n[0] >= TELLING * (common[0][r] + 1) * n[1]}
    toxic = Counter({w: c for w, c in held[1].items() if c * n[0] >= TELLING * held[0][w] * n[1] and runs(w) & telling})
    try:
        found = dictionary(toxic, 200), dictionary(held[0], 3)
    except zstandard.ZstdError:
        return ToxicityModel(b"", b"", np.array([-3.0]))
    return ToxicityModel(*found, logistic(features(texts, *found), y))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit on at most `per_class` labelled documents of each class."""
    return fit_on_sample(docs, labels, label, per_class, fit)


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """doc_id, held_out, score and predicted label of every document; rows in the held-out
    fold teach the model nothing. Null and empty texts score as texts without toxic words."""
    model = train(docs, labels.filter(~held_out(folds, fold)))
    return scored(docs, model, ["doc_id", "text"]).select(
        "doc_id", held_out(folds, fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
