"""Token counts under a unigram model, with the work for shared word beginnings done once.

Distinct pre-tokens of a batch are inserted in a trie. A node holds the best score of any
segmentation of the text up to it and how many tokens that takes, so a prefix that many
words share is scored once; the node where a word ends gives its count.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import mix, slices

#: Words whose counts a worker process keeps at most.
KEPT_WORDS = 1 << 19
#: Text whose new words share one trie.
BATCH_BYTES = 1 << 22
#: Words that share one trie at most, and its depth.
TRIE_WORDS, TRIE_DEPTH = 1 << 16, 48
SPACE = "▁"
#: Step of the rolling hash, and its powers up to the longest piece that a vocabulary may have.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.append(np.uint64(1), np.full(255, _STEP)), dtype=np.uint64)


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points, a row for each word and zeros after its end, and the lengths of the words."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    text = np.zeros((len(words), int(sizes.max(initial=0))), np.uint32)
    text[np.arange(text.shape[1]) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    return text, sizes


def _rolled(text: np.ndarray) -> np.ndarray:
    """Rolling hash of each row up to each place. That of a part follows from two of them."""
    each = mix(text.astype(np.uint64) + np.uint64(1))
    out = np.zeros((text.shape[0], text.shape[1] + 1), np.uint64)
    for k in range(text.shape[1]):
        out[:, k + 1] = out[:, k] * _STEP + each[:, k]
    return out


class UnigramTrie:
    """Token counts of words under log-probabilities of pieces.

    A word is scored with a space mark before it. A character that no piece covers costs
    `unknown` and counts as one token for each of its bytes. Equal scores take fewer tokens."""

    def __init__(self, pieces: dict[str, float], unknown: float) -> None:
        self.pieces, self.unknown = pieces, unknown
        text, sizes = _characters(list(pieces))
        self.lengths = np.unique(sizes)
        keys = _rolled(text)[np.arange(len(sizes)), sizes] if len(sizes) else np.zeros(0, np.uint64)
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], np.array(list(pieces.values()), np.float64)[order]
        #: Whether any piece has these top bits; spares most searches.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.keys >> np.uint64(44)).astype(np.int64)] = True
        self.counts: dict[str, int] = {}

    def add(self, words: set[str]) -> None:
        """Score new words. Very long ones share no beginnings worth keeping and are scored one by one."""
        ordered = sorted(w for w in words if len(w) <= TRIE_DEPTH)
        for start in range(0, len(ordered), TRIE_WORDS):
            part = ordered[start : start + TRIE_WORDS]
            self.counts.update(zip(part, self._terminal_counts(part).tolist()))
        self.counts.update((w, self._count_alone(w)) for w in words if len(w) > TRIE_DEPTH)

    def _count_alone(self, word: str) -> int:
        """Tokens of one word, from the scores of its last few prefixes."""
        text, reach = SPACE + word, int(self.lengths.max(initial=1))
        best = deque([(0.0, 0)], maxlen=reach)
        for end in range(1, len(text) + 1):
            found = (best[-1][0] + self.unknown, best[-1][1] - len(text[end - 1].encode()))
            for length in range(1, len(best) + 1):
                piece = self.pieces.get(text[end - length : end])
                if piece is not None:
                    found = max(found, (best[-length][0] + piece, best[-length][1] - 1))
            best.append(found)
        return -best[-1][1]

    def _terminal_counts(self, words: list[str]) -> np.ndarray:
        """Tokens of each of the sorted words. All trie nodes of one depth are scored at once."""
        text, sizes = _characters([SPACE + w for w in words])
        rolled, width = _rolled(text).T.copy(), text.shape[1]
        fresh = np.ones(text.shape, bool)  # the word is the first with this prefix
        fresh[1:] = ~np.logical_and.accumulate(text[1:] == text[:-1], axis=1)
        spelled = 1 + (text > 0x7F).astype(np.int64) + (text > 0x7FF) + (text > 0xFFFF)
        # What is kept of each depth: score and tokens of every word's prefix. Pieces reach back only so far.
        kept: dict[int, tuple[np.ndarray, np.ndarray]] = {0: (np.zeros(len(words)), np.zeros(len(words), np.int64))}
        counts = np.zeros(len(words), np.int64)
        for end in range(1, width + 1):
            nodes = np.flatnonzero(fresh[:, end - 1] & (sizes >= end))
            score, tokens = kept[end - 1][0][nodes] + self.unknown, kept[end - 1][1][nodes] + spelled[nodes, end - 1]
            for length in self.lengths[self.lengths <= end].tolist():
                key = rolled[end][nodes] - rolled[end - length][nodes] * _POWERS[length]
                at = np.flatnonzero(self.maybe[(key >> np.uint64(44)).astype(np.int64)])
                place = np.minimum(np.searchsorted(self.keys, key[at]), len(self.keys) - 1)
                hit = self.keys[place] == key[at]
                at, place = at[hit], place[hit]
                before = kept[end - length]
                other, fewer = before[0][nodes[at]] + self.scores[place], before[1][nodes[at]] + 1
                better = (other > score[at]) | ((other == score[at]) & (fewer < tokens[at]))
                score[at[better]], tokens[at[better]] = other[better], fewer[better]
            # Words with the same prefix share the node of the first of them.
            owner = np.maximum(np.searchsorted(nodes, np.arange(len(words)), "right") - 1, 0)
            kept[end] = score[owner], tokens[owner]
            kept.pop(end - int(self.lengths.max(initial=1)), None)
            done = sizes == end
            counts[done] = kept[end][1][done]
        return counts

    def count(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """(words, tokens) of each text."""
        split = [(t or "").split() for t in texts]
        if len(self.counts) > KEPT_WORDS:
            self.counts.clear()
        self.add(set().union(*split) - self.counts.keys())
        return [(len(words), sum(map(self.counts.__getitem__, words))) for words in split]


@lru_cache(maxsize=1)
def load(path: str) -> UnigramTrie:
    """Pieces of a sentencepiece file. Such a file orders its pieces by frequency, and by
    Zipf's law the one at rank r has a probability in proportion to 1 / r."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    known = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = -np.log(np.arange(1, len(known) + 1)) - np.log(np.log(len(known)) + 0.5772)
    return UnigramTrie(dict(zip(known, scores.tolist())), 2 * float(scores[-1]))


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    trie = load(path)
    for batch in batches:
        for rows in slices(batch, "text", BATCH_BYTES):
            words, tokens = zip(*trie.count(rows.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])


def token_counts(docs: DataFrame, pieces: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every whole text; `pieces` is a sentencepiece file.

    Words are separated by white space. Null and empty texts have no tokens. Takes `doc_id`
    and `text`; other columns are ignored, and every input row gives one row."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_count, path=pieces), "doc_id long, n_words long, n_tokens long")
