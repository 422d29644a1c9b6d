"""Language-model scores of texts: a log-bilinear model trained by noise-contrastive estimation.

The model predicts the class of the next word from the class of the word before it. Frequent
words are classes of their own; all others share classes by their ending, within which a
word's probability follows its count in the corpus. Matrix products give the normalised
log-probabilities of all classes after all classes at once, so scoring a text is a lookup.

What is learnt from the corpus (word counts and counts of neighbouring classes) covers every
training text. Counts of rare words never leave the cluster: they are joined to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import checkpoint
from .labelled import in_one_task
from .text import hash_spans, mix, slices, word_spans

#: Words with a class of their own, endings that share one, and the end of a text.
COMMON, ENDINGS = 767, 256
CLASSES = COMMON + ENDINGS + 1
END_CLASS = CLASSES - 1
#: Words whose counts every task gets; rarer ones are joined.
LISTED_WORDS = 1 << 18
#: The end of a text as a token. A word's key holds its ending in the lowest bits.
END_KEY = np.int64(-1)
#: Distinct words that a task holds before it hands their counts on.
HELD_WORDS = 1 << 19


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and of one end after each text, and the number of tokens of each text."""
    data, starts, ends, counts = word_spans(texts)
    before = data[np.maximum(ends - 2, starts)].astype(np.uint64)
    ending = mix(data[ends - 1].astype(np.uint64) | np.uint64(32) | (before | np.uint64(32)) << np.uint64(8)) % np.uint64(ENDINGS)
    keys = ((hash_spans(data, starts, ends) & np.uint64(2**63 - ENDINGS)) | ending).view(np.int64)
    out = np.full(len(keys) + len(counts), END_KEY)
    is_word = np.ones(len(out), bool)
    is_word[np.cumsum(counts + 1) - 1] = False
    out[is_word] = keys
    return out, counts + 1


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    merged = lambda: _merge(np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held]))
    for batch in batches:
        for rows in slices(batch, "text"):
            held.append(np.unique(tokens(rows.column("text"))[0], return_counts=True))
            if sum(len(k) for k, _ in held) > 4 * HELD_WORDS:
                held = [merged()]
                if len(held[0][0]) > HELD_WORDS:
                    yield _table(word=held[0][0], n=held[0][1])
                    held = []
    if held:
        word, n = merged()
        yield _table(word=word, n=n)


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def classes(keys: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Class of each token; `common` are the sorted keys of the words with their own."""
    at = np.minimum(np.searchsorted(common, keys), max(len(common) - 1, 0))
    own = common[at] == keys if len(common) else np.zeros(len(keys), bool)
    return np.where(keys == END_KEY, END_CLASS, np.where(own, at, COMMON + (keys & (ENDINGS - 1))))


def _pairs(keys: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Class before each token and its own, as one number; a text follows on an end."""
    own = classes(keys, common)
    return np.concatenate([[END_CLASS], own[:-1]]) * CLASSES + own


def _count_pairs(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES * CLASSES, np.int64)
    for batch in batches:
        for rows in slices(batch, "text"):
            total += np.bincount(_pairs(tokens(rows.column("text"))[0], common), minlength=len(total))
    seen = np.flatnonzero(total)
    yield _table(pair=seen, n=total[seen])


def train(pairs: np.ndarray, size: int = 24, noise: int = 10, steps: int = 250, rate: float = 0.05) -> np.ndarray:
    """Normalised log10 probabilities, class by class before it, from counts of neighbours.

    Noise-contrastive estimation: tell the word that follows from `noise` words drawn by their
    overall frequency. As all counts are at hand, the mean over all draws is used, not a sample."""
    pairs = pairs + 1e-3
    share = pairs.sum(axis=0) / pairs.sum()
    start = np.random.default_rng(0)
    parts = [start.normal(0, 0.1, (CLASSES, size)), start.normal(0, 0.1, (CLASSES, size)), np.log(share)]
    before = pairs.sum(axis=1, keepdims=True)
    drawn = noise * share[None, :]
    # One weight for each row, so that rare contexts learn as well as common ones
    data, fake = pairs / before, drawn
    weight = np.sqrt(before / before.sum())
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    for step in range(1, steps + 1):
        context, word, bias = parts
        real = 1 / (1 + np.exp(np.clip(np.log(drawn) - context @ word.T - bias, -30, 30)))
        slope = weight * (data * (1 - real) - fake * real)
        slopes = [slope @ word - 1e-4 * context, slope.T @ context - 1e-4 * word, slope.sum(axis=0)]
        for k, (p, g) in enumerate(zip(parts, slopes)):
            mean, square = moments[k]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p += rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    score = parts[0] @ parts[1].T + parts[2]
    score -= score.max(axis=1, keepdims=True)
    return (score - np.log(np.exp(score).sum(axis=1, keepdims=True))) / np.log(10)


def _train_on(pairs: pa.Table | None) -> np.ndarray:
    counts = np.zeros(CLASSES * CLASSES)
    if pairs is not None:
        counts[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    return train(counts.reshape(CLASSES, CLASSES)).astype(np.float32)


def _score(batches: Iterator[pa.RecordBatch], common: np.ndarray, table: np.ndarray, listed: np.ndarray, listed_n: np.ndarray, rest: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over each text: what the listed words and all classes give, and the keys of other words."""
    add = lambda values, ends, counts: (t := np.concatenate([[0.0], np.cumsum(values)]))[ends] - t[ends - counts]
    for batch in batches:
        for rows in slices(batch, "text"):
            keys, counts = tokens(rows.column("text"))
            ends = np.cumsum(counts)
            at = np.minimum(np.searchsorted(listed, keys), max(len(listed) - 1, 0))
            known = listed[at] == keys if len(listed) else np.zeros(len(keys), bool)
            n = np.where(known, listed_n[at] if len(listed) else 0, 0)
            pairs = _pairs(keys, common)
            own = pairs % CLASSES
            shared = (own >= COMMON) & (own < END_CLASS)
            log = np.log10(n + 1.0)
            score = table.ravel()[pairs] + np.where(shared, np.where(known, log, 0) - np.log10(rest[np.where(shared, own - COMMON, 0)]), 0)
            other = np.concatenate([[0], np.cumsum(~known)])
            offsets = np.concatenate([[0], other[ends]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("doc_id"), pa.array(counts), pa.array(add(known, ends, counts).astype(np.int64)), pa.array(add(log, ends, counts)),
                 pa.array(add(score, ends, counts)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[~known]))],
                ["row", "doc_id", "n_tokens", "known", "log_counts", "score", "others"])


def _frequent_words(words: DataFrame) -> tuple[np.ndarray, pd.DataFrame]:
    """The words with a class of their own, and the counts that every task gets, by word: those of
    frequent words, and always those of words (and the end) that have a class of their own.

    Counts are looked at in bands: the driver reads only bands of which all words fit into
    LISTED_WORDS, however many partitions there are."""
    first = words.filter(F.col("word") != int(END_KEY)).orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    band = F.floor(F.log2("n") * 64)
    sizes = words.groupBy(band.alias("band")).agg(F.count("*").alias("words")).toPandas().sort_values("band", ascending=False)
    fit = sizes["band"][sizes["words"].cumsum() <= LISTED_WORDS]
    least = int(fit.min()) if len(fit) else 64 * 64  # more than any count
    listed = words.filter((band >= least) | (F.col("word") == int(END_KEY))).toPandas()
    return np.sort(first["word"].to_numpy(np.int64)), pd.concat([listed, first]).drop_duplicates("word").sort_values("word")


def language_model_scores(docs: DataFrame, is_training: Column) -> DataFrame:
    """Score every whole text with a model of the texts for which `is_training` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that training texts have),
    train_tokens, base_score (log10 probability under add-one word frequencies) and score (the
    model's log10 probability). Null texts count as empty. Every input row gives one row."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), is_training.alias("trains"))
    learnt = texts.filter("trains").select("text")
    words = checkpoint(learnt.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = (v or 0 for v in words.agg(F.sum("n"), F.count("*")).first())
    common, top = _frequent_words(words)
    pairs = learnt.mapInArrow(partial(_count_pairs, common=common), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    table = in_one_task(pairs, _train_on)
    # Of each ending: counts of its words, one more for each, and one for all unseen words
    rest = np.ones(ENDINGS)
    sums = words.filter(F.col("word") != int(END_KEY)).groupBy(F.col("word").bitwiseAND(ENDINGS - 1).alias("ending")).agg(F.sum(F.col("n") + 1).alias("n")).toPandas()
    rest[sums["ending"].to_numpy(np.int64)] += sums["n"].to_numpy(float)
    own = top[top["word"].isin(common)]
    np.subtract.at(rest, own["word"].to_numpy(np.int64) & (ENDINGS - 1), own["n"].to_numpy(float) + 1)
    part = partial(_score, common=common, table=table, listed=top["word"].to_numpy(np.int64), listed_n=top["n"].to_numpy(np.int64), rest=rest)
    sums = checkpoint(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        part, "row long, doc_id long, n_tokens long, known long, log_counts double, score double, others array<long>"), "sums")
    found = sums.select("row", F.explode("others").alias("word")).join(words, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("log_more"))
    log_more = F.coalesce("log_more", F.lit(0.0))
    each = float(np.log10(total + distinct + 1))
    return sums.drop("others").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_more - F.col("n_tokens") * each).alias("base_score"), (F.col("score") + log_more).alias("score"))
