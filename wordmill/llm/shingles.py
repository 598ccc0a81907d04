"""Hashed word shingles of whole texts, computed for many texts at once.

A word is a maximal run of bytes other than space, tab, LF, VT, FF and CR,
with A-Z lower-cased. A text's set holds one 64-bit hash for each distinct run
of ``width`` consecutive words; a text with fewer words has one hash for its
whole word sequence, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed in one go, which takes about 50 times as much memory; a longer text is hashed alone.
CHUNK_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over a 64-bit value (a bijection)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    folded = np.arange(256)
    folded[ord("A") : ord("Z") + 1] += 32
    return mix((folded + 1).astype(np.uint64) * np.uint64(_BASE))


_VALUES = _byte_values()


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def word_hashes(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE, head: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in ``data``, of their first ``head`` bytes, and for each text the number of its first word.

    ``offsets`` and the last result have one entry more than there are texts.
    ``gaps`` tells which bytes separate words.
    """
    word = ~gaps[data]
    before = np.concatenate([[False], word[:-1]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(word & ~before)
    after = np.concatenate([word[1:], [False]])
    inner_ends = offsets[1:-1]
    after[inner_ends[inner_ends > 0] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    shift = _powers(_INVERSE, len(data))[starts]
    hashes = mix((sums[ends] - sums[starts]) * shift)
    heads = mix((sums[np.minimum(ends, starts + head)] - sums[starts]) * shift) if head else hashes[:0]
    return hashes, heads, np.searchsorted(starts, offsets)


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of consecutive texts and their offsets, about ``CHUNK_BYTES`` at a time; a null text counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def _sets_of_chunk(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    if not len(data):
        yield from (np.empty(0, np.uint64) for _ in offsets[1:])
        return
    words, _, first = word_hashes(data, offsets)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for j in range(width):
        runs += words[j : j + len(runs)] * factors[j]
    runs = mix(runs)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield mix(np.array([(words[a:b] * factors[: b - a]).sum() + np.uint64(b - a)], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text, in order; a null text counts as empty."""
    for data, offsets in text_chunks(texts):
        yield from _sets_of_chunk(data, offsets, width)
