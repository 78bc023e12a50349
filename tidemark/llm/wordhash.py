"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed together; bounds the temporary arrays (about 40 bytes per text byte).
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_seed = np.random.default_rng(20)
# One random value per byte, with A-Z sharing the values of a-z.
_BYTE = _seed.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' bytes in blocks of whole texts, with each text's end in its block."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first] : offsets[last]], offsets[first + 1 : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a block starts, and its hash (uint64), with A-Z lower-cased."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = ends[:-1][ends[:-1] < len(data)]
    begins[edges] = inside[edges]  # a text's first byte never continues the text before it
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    powers = np.multiply.accumulate(np.full(place.max() + 1, _STEP))
    return starts, mix(np.add.reduceat(np.where(inside, _BYTE[data] * powers[place], 0), starts))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes (int64) of its ``width``-word shingles.

    Words are runs of bytes other than ASCII white space. A text with fewer words than ``width``
    has its whole word sequence as its only shingle; a null text or one without words has none.
    """
    for data, ends in text_blocks(texts):
        starts, words = word_hashes(data, ends)
        rolled = words.copy()
        for shift in range(1, width):
            rolled[:-shift] = mix(rolled[:-shift] * _STEP + words[shift:])
        bounds = np.r_[0, np.searchsorted(starts, ends)]
        for low, high in zip(bounds[:-1], bounds[1:]):
            if high - low >= width:
                yield np.unique(rolled[low : high - width + 1].view(np.int64))
            elif high > low:
                whole = np.array([high - low], np.uint64)
                for word in words[low:high]:
                    whole = mix(whole * _STEP + word)
                yield whole.view(np.int64)
            else:
                yield np.zeros(0, np.int64)
