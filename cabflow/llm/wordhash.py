"""Hashes of the words of many texts at once, computed on their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTES_PER_STEP = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x5851F42D4C957F2D

WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LETTERS = np.random.default_rng(20130314).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
CASELESS = LETTERS.copy()  # A to Z count as a to z
CASELESS[65:91] = LETTERS[97:123]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64th."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def counted(numbers: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each n, one after the other."""
    return np.arange(numbers.sum()) - np.repeat(np.cumsum(numbers) - numbers, numbers)


def steps_of(sizes: np.ndarray, step: int = BYTES_PER_STEP) -> list[tuple[int, int]]:
    """Ranges of rows that hold about ``step`` in total each; a larger row gets a range of its own."""
    total = np.cumsum(sizes)
    cuts = np.unique([0, *np.searchsorted(total, np.arange(step, total[-1] if len(total) else 0, step)), len(sizes)])
    return [(int(a), int(b)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def hashed_words(texts: pa.Array, blank: np.ndarray = WHITE, letters: np.ndarray = LETTERS) -> Iterator[tuple[int, pa.ListArray]]:
    """Lists of the hashes of each text's words, some texts at a time, with the place of the first one.

    Words are runs of bytes that aren't ``blank``; ``letters`` gives each byte its value. Null texts have no words.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    ranges = steps_of(np.diff(offsets))
    longest = max((int(offsets[end] - offsets[begin]) for begin, end in ranges), default=0)
    up, down = powers(BASE, longest), powers(pow(BASE, -1, 1 << 64), longest)
    for begin, end in ranges:
        part, edges = data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
        space, edge = blank[part], np.zeros(len(part) + 1, bool)
        edge[edges] = True
        first = np.flatnonzero(~space & (np.append(True, space[:-1])[: len(part)] | edge[:-1]))
        last = np.flatnonzero(~space & (np.append(space[1:], True)[: len(part)] | edge[1:])) + 1
        sums = np.append(np.uint64(0), np.cumsum(letters[part] * up[: len(part)], dtype=np.uint64))
        hashes = mixed((sums[last] - sums[first]) * down[first] if len(first) else np.zeros(0, np.uint64))
        yield begin, pa.ListArray.from_arrays(pa.array(np.searchsorted(first, edges).astype(np.int32)), pa.array(hashes.view(np.int64)))
