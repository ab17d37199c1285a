"""Word and word-window hashes of whole Arrow batches, computed on arrays without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in groups of about this many bytes, which bounds memory; a longer text is a group alone.
GROUP_BYTES = 2 << 20
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class Words(NamedTuple):
    """The words of some texts, one after the other."""

    first: int  #: row of the batch where the group starts
    hashes: np.ndarray  #: a 64-bit hash of each word
    bounds: np.ndarray  #: text k has the words bounds[k] to bounds[k + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for each pair, from one running sum."""
    n = len(values) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum(values * _powers(base, n)[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), n)[starts])


def window_hashes(hashes: np.ndarray, starts: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """A 64-bit hash of the ``length`` words from each start on."""
    return _spans(hashes, starts, starts + length, base)


def hashed_words(texts: pa.Array) -> Iterator[Words]:
    """The word hashes of a batch, a group of texts at a time. A null text has no words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1)
        edges = (offsets[first:last + 1] - offsets[first]).astype(np.int64)
        text = data[offsets[first]:offsets[last]]
        inside = np.zeros(len(text) + 2, bool)
        inside[1:-1] = (text != 32) & ((text < 9) | (text > 13))
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        cuts = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(text))]
        starts[cuts] = inside[1:-1][cuts]
        ends[cuts - 1] = inside[1:-1][cuts - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        hashes = _spans(text.astype(np.uint64) + np.uint64(1), starts, ends, BASES[1])
        yield Words(first, hashes, np.searchsorted(starts, edges))
        first = last
