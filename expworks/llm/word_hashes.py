"""64-bit hashes of words and word windows, computed for whole Arrow batches with numpy.

Words are runs of bytes other than ASCII white space, the pattern ``[^\\x20\\x09-\\x0D]+``.
Equal hashes are taken for equal words. Texts are worked on in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(name: str, base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(name, ())) < n:
        table = np.full(max(n, SLICE_BYTES), base, np.uint64)
        table[0] = 1
        _POWERS[name] = np.cumprod(table, dtype=np.uint64)
    return _POWERS[name][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each text starts, with the total at the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def hashes_between(data: np.ndarray, ends: np.ndarray, separators: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the words between separators, a table of 256 flags, and each word's first and last byte."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = ~separators[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = ~word[:-1], ~word[1:]
    before[ends[ends < len(data)]] = True
    after[ends[ends > 0] - 1] = True
    first, last = np.flatnonzero(word & before), np.flatnonzero(word & after)
    values = _VALUES[_LOWER[data] if lower else data] * _powers("up", _BASE, len(data))
    total = np.cumsum(values, dtype=np.uint64)
    own = total[last] - total[first] + values[first]
    return mix(own * _powers("down", pow(_BASE, -1, 2**64), len(data))[first] + (last - first).astype(np.uint64)), first, last


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, index of each text's first word and the total)."""
    data, ends = text_bytes(texts)
    hashes, first, _ = hashes_between(data, ends, _SPACE, lower)
    return hashes, np.searchsorted(first, ends)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n words from each position on; the last n - 1 positions have none."""
    out = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + words[k:k + len(out)]
    return mix(out + np.uint64(n))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about SLICE_BYTES of text, or a single longer text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, done + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's n-word shingles in lower case; a shorter text is one shingle."""
    words, first = word_hashes(texts, lower=True)
    windows = window_hashes(words, n)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        out.append(np.unique(windows[a:b - n + 1]) if b - a >= n else window_hashes(words[a:b], int(b - a)) if b > a else windows[:0])
    return out
