"""Word shingles of whole texts as 64-bit hashes, computed over Arrow columns with numpy.

Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``; A-Z count as a-z. A text with fewer words
than the shingle width has its whole word sequence as its only shingle; null, empty and blank texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Bytes hashed at a time; temporary arrays take about forty times this.
CHUNK_BYTES = 1 << 18

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    with np.errstate(over="ignore"):
        x = x ^ (x >> np.uint64(30))
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


def _stream(n: int, seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


_BYTE_VALUE = _stream(256, 11)
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_PLACE_IN_SHINGLE = _stream(64, 31) | np.uint64(1)


class _Places:
    """Odd 64-bit factors for the byte positions in a word, made as far as needed."""

    factors = _stream(256, 23) | np.uint64(1)

    @classmethod
    def upto(cls, n: int) -> np.ndarray:
        if n > len(cls.factors):
            cls.factors = _stream(1 << int(n - 1).bit_length(), 23) | np.uint64(1)
        return cls.factors


def _hash_chunk(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in ``data``; ``text_starts`` begin a new word as well."""
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[text_starts] = inside[text_starts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    at = np.flatnonzero(inside)
    first = (np.cumsum(inside, dtype=np.int64) - 1)[starts]
    lengths = np.diff(first, append=len(at))
    place = at - np.repeat(starts, lengths)
    with np.errstate(over="ignore"):
        value = _BYTE_VALUE[data[at]] * _Places.upto(int(lengths.max()))[place]
        return mix(np.add.reduceat(value, first) + lengths.astype(np.uint64)), starts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets at which each text's words begin (one more than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    low, high = (int(bounds[0]), int(bounds[-1])) if len(texts) else (0, 0)
    while low < high:
        size = CHUNK_BYTES
        while True:  # cut where no word is split: at the last text or space in reach
            end = min(low + size, high)
            inner = int(bounds[np.searchsorted(bounds, end, side="right") - 1])
            if end < high and inner <= low:
                spaces = np.flatnonzero(_IS_SPACE[data[low:end]])
                inner = low + int(spaces[-1]) + 1 if len(spaces) else low
            if end == high or inner > low:
                end = high if end == high else inner
                break
            size *= 2
        new_texts = bounds[np.searchsorted(bounds, low) : np.searchsorted(bounds, end)] - low
        found, at = _hash_chunk(data[low:end], new_texts)
        hashes.append(found)
        starts.append(at + low)
        low = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def text_slices(texts: pa.Array, most_bytes: int = 4 * CHUNK_BYTES) -> Iterator[pa.Array]:
    """The column in slices of about ``most_bytes`` of text, to bound what is held at a time."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    low = 0
    while low < len(texts):
        before = sizes[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield texts.slice(low, high - low)
        low = high


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in text_slices(texts):
        words, bounds = word_hashes(part)
        windows = _windows(words, width)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if high - low >= width:
                found = np.sort(windows[low : high - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield _windows(words[low:high], high - low)


def _windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    count = len(words) - width + 1
    if count < 1 or width < 1:
        return np.empty(0, np.uint64)
    total = np.full(count, width, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            total += words[k : k + count] * _PLACE_IN_SHINGLE[k]
    return mix(total)
