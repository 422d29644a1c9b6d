"""Words of Arrow text columns as 64-bit hashes, computed for many documents at once.

A word's hash depends only on its bytes (A-Z lower-cased), never on its document, batch
or process, so hashes from different tasks can be compared. Two different words share a
hash with probability about 2^-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
#: Text worked on at once. Hashing takes up to a hundred times its size for a moment.
SLICE_BYTES = 1 << 18

_STEP = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


_kept: dict[tuple, Any] = {}


def kept_by_worker(make: Callable[..., Any], *args: Any) -> Any:
    """What `make(*args)` gives, kept by the worker process for its next tasks. Only the latest
    is kept: processes outlive a job, and what its tasks remember would fill the memory of the next."""
    key = (make, *args)
    if key not in _kept:
        forget_kept()
        _kept[key] = make(*args)
    return _kept[key]


def forget_kept() -> None:
    """Free what earlier jobs kept in this worker process, and the memory that Arrow holds in reserve."""
    _kept.clear()
    pa.default_memory_pool().release_unused()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash step and of its inverse modulo 2^64, at least n of each."""
    if len(_powers[0]) < n:
        tables = []
        for base in (_STEP, pow(_STEP, -1, 2**64)):
            steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if n > 4 * SLICE_BYTES:  # one very long text: don't keep its tables
            return tables[0], tables[1]
        _powers[:] = tables
    return _powers[0], _powers[1]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about `limit` bytes; one longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, start of each word, end of each word, words per text); null texts have no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    edges = offsets - offsets[0]
    inside = _IS_WORD[data]
    fresh = np.ones(len(data) + 1, bool)  # no word reaches over these places from the left
    fresh[1:-1] = ~inside[:-1]
    last = np.ones(len(data) + 1, bool)
    last[:-1] = ~inside
    fresh[edges] = True
    last[edges] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    ends = np.flatnonzero(inside & last[1:]) + 1
    return data, starts, ends, np.diff(np.searchsorted(starts, edges))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes between each start and end."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=total[1:], dtype=np.uint64)
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, text after text, and the number of words of each text."""
    data, starts, ends, counts = word_spans(texts)
    return hash_spans(data, starts, ends), counts
