"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

Words are runs of bytes other than space and the ASCII controls from tab to
carriage return; A-Z count as a-z. A text's shingle set holds every run of
``width`` words; a text with fewer words is one shingle as a whole, and one
without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 400_000
_PLACES = 4096
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def random_words(count: int, seed: int) -> np.ndarray:
    """Repeatable random odd 64-bit numbers."""
    steps = (np.arange(count, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


_BYTES, _NEAR, _FAR = random_words(256, 1), random_words(_PLACES, 2), random_words(_PLACES, 3)
_FAR[0] = 1


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in ``data``, and the number of the text it stands in.

    ``starts`` are the positions of the texts' first bytes; no word spans two texts.
    """
    space = _SPACE[data]
    begins = np.empty(len(data), dtype=bool)
    begins[:1] = True
    begins[1:] = space[:-1]
    begins[starts[starts < len(data)]] = True
    words = np.flatnonzero(begins & ~space)
    if not len(words):
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    first = words[0]
    place = np.arange(first, len(data)) - np.repeat(words, np.diff(np.append(words, len(data))))
    values = _BYTES[_LOWER[data[first:]]] * _NEAR[place % _PLACES]
    if place.max() >= _PLACES:
        values *= _FAR[place // _PLACES % _PLACES]
    values[space[first:]] = 0
    return mix(np.add.reduceat(values, words - first)), np.searchsorted(starts, words, side="right") - 1


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    factors = random_words(width, 4)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        starts = offsets[at:end] - offsets[at]
        hashes, owner = word_hashes(data[offsets[at]:offsets[end]], starts)
        counts = np.bincount(owner, minlength=end - at)
        runs = len(hashes) - width + 1
        joined = sum(hashes[i:runs + i] * factors[i] for i in range(width)) if runs > 0 else hashes[:0]
        joined = mix(joined + np.uint64(width))
        firsts = np.cumsum(counts) - counts
        for first, count in zip(firsts, counts):
            if count >= width:
                found = np.sort(joined[first:first + count - width + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif count:
                yield mix((hashes[first:first + count] * factors[:count]).sum(keepdims=True) + np.uint64(count))
            else:
                yield hashes[:0]
        at = end
