"""Words of Arrow text columns as 64-bit hashes, a block of bytes at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A to Z count as a to z. Equal words have equal hashes
in every process, so hashes can be joined across tasks.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(1))
CASED_CODES = mix(np.arange(1, 257, dtype=np.uint64))

# Plain words are runs of a-z, 0-9 and characters beyond ASCII: capitals become small, all else a blank.
PLAIN = np.full(256, 32, dtype=np.uint8)
for _kept in (slice(48, 58), slice(97, 123), slice(128, 256)):
    PLAIN[_kept] = np.arange(256)[_kept]
PLAIN[65:91] = np.arange(97, 123)


@functools.lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `size` powers of MULTIPLIER and of its inverse, modulo 2^64."""

    def series(base):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return series(MULTIPLIER), series(INVERSE)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset at which each begins (one more at the end)."""
    filled = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = filled.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[filled.offset: filled.offset + len(filled) + 1]
    if data is None or not len(filled):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(filled) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0]: starts[-1]], starts - starts[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of its first word (one more at the end)."""
    inside = _IS_WORD[data]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edges[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edges[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in order, and for each text the number of its first word."""
    data, offsets = text_buffer(texts)
    starts, ends, firsts = word_bounds(data, offsets)
    return hash_spans(data, starts, ends), firsts


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Hashes of the given spans, which are in order and do not overlap.

    `codes` gives each byte its value; CASED_CODES tells capitals from small letters.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        until = max(done + 1, int(np.searchsorted(ends, starts[done] + BLOCK_BYTES, side="right")))
        low, high = starts[done], ends[until - 1]
        power, inverse = powers(max(BLOCK_BYTES, 1 << int(high - low).bit_length()))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(codes[data[low:high]] * power[: high - low], out=sums[1:])
        s, e = starts[done:until] - low, ends[done:until] - low
        out[done:until] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        done = until
    return out


def slices_of(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20):
    """The batch in pieces whose texts hold about `max_bytes`; a longer text is a piece of its own."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    totals, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = totals[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(totals, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
