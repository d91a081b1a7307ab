"""64-bit hashes of words and word shingles, computed for a whole Arrow batch at once.

Words are runs of bytes other than white space (space and the five ASCII
controls from tab to carriage return); ASCII capitals count as small letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Bytes of text worked on at a time; a longer text is taken alone, but whole.
SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    codes = mix((folded + np.uint64(1)) * _STEP)
    codes[_SPACE] = 0
    return codes


_CODES = _byte_codes()


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text each, covering all rows."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield start, stop
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All text of a batch as one byte array, and the end offsets of its rows (null: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """All words of a batch in order."""

    hashes: np.ndarray
    starts: np.ndarray  # first byte of each word in ``raw``
    ends: np.ndarray    # the byte after its last
    bounds: np.ndarray  # where each row's words begin among them, and the end of the last row's
    raw: np.ndarray


def find_words(texts: pa.Array) -> Words:
    raw, offsets = text_bytes(texts)
    solid = ~_SPACE[raw]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    # Rows meet without white space between them.
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[first] = solid[first]
    closes[first[1:] - 1] = solid[first[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, np.zeros(len(offsets), np.int64), raw)
    spans = np.diff(np.append(starts, len(raw)))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, spans)
    powers = np.multiply.accumulate(np.full(int(spans.max()) + 1, _STEP, np.uint64))
    hashes = np.add.reduceat(_CODES[raw[starts[0]:]] * powers[place], starts - starts[0])
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets), raw)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each row's distinct shingle hashes in ascending order.

    A row with fewer words than ``width`` has one shingle, its whole word
    sequence; a row without words has none.
    """
    words, _, _, bounds, _ = find_words(texts)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    full = max(0, len(words) - width + 1)
    hashes = np.full(full, np.uint64(width))
    for k in range(width):
        hashes += words[k:k + full] * factors[k]
    hashes = mix(hashes)
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            own = np.sort(hashes[start:end - width + 1])
            keep = np.ones(len(own), dtype=bool)
            keep[1:] = own[1:] != own[:-1]
            out.append(own[keep])
        else:
            count = end - start
            own = (words[start:end] * factors[:count]).sum(dtype=np.uint64, keepdims=True)
            out.append(mix(own + np.uint64(count)) if count else np.zeros(0, np.uint64))
    return out
