"""Vectorised passes over the UTF-8 bytes of a column of texts.

Helpers for functions that get Arrow batches inside Spark tasks.  They look at
the whole buffer of a column at once, in segments of bounded size, so the
working memory doesn't grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at a time.
SEGMENT = 1 << 17

_U64 = np.uint64
#: White space: space, and tab to carriage return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit; no two values meet."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


#: A random 64-bit value for every byte.
BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _U64(_FACTOR))

_WORD_CODE = BYTE_CODE[LOWER]


@lru_cache(maxsize=2)
def powers(n: int, base: int = _FACTOR) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def running_sums(codes: np.ndarray) -> np.ndarray:
    """n + 1 sums from which :func:`span_hash` tells equal spans; codes: a 64-bit value for each place."""
    out = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(max(SEGMENT * 2, len(codes)))[: len(codes)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span's content, wherever it stands."""
    back = powers(max(SEGMENT * 2, len(sums) - 1), _INVERSE)
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the n + 1 bounds of the texts in it; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def _segments(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut at white space or between texts, so that no word is cut."""
    start = 0
    while start < len(data):
        end = min(start + SEGMENT, len(data))
        while end < len(data):
            text = bounds[np.searchsorted(bounds, end, side="right") - 1]
            gaps = np.flatnonzero(_SPACE[data[start:end]])
            if text > start or len(gaps):
                end = max(int(text), start + int(gaps[-1]) + 1 if len(gaps) else 0)
                break
            end = min(end + SEGMENT, len(data))
        yield start, end
        start = end


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z in lower case, and where it starts and ends.

    Words are what stands between white space (space, tab to carriage return).
    """
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in _segments(data, bounds):
        part = data[a:b]
        inside = ~_SPACE[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[0], edge[-1] = inside[0], inside[-1]
        cuts = bounds[np.searchsorted(bounds, a, side="right") : np.searchsorted(bounds, b)] - a
        cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]])  # one word ends and the next starts
        edges = np.flatnonzero(edge)
        if len(cuts):
            edges = np.sort(np.concatenate([edges, cuts, cuts]))
        if len(edges):
            hashes.append(span_hash(running_sums(_WORD_CODE[part]), edges[::2], edges[1::2]))
            starts.append(edges[::2] + a)
            ends.append(edges[1::2] + a)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes, and the n + 1 bounds of each text's words."""
    hashes, starts, _ = word_spans(data, bounds)
    return hashes, np.searchsorted(starts, bounds)
