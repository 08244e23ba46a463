"""Vectorised words and word windows of many texts at once, for functions that run inside Spark tasks.

A word is a run of bytes other than the six ASCII white-space characters (space, tab, line feed,
vertical tab, form feed, carriage return); in UTF-8 that equals a run of such characters.  Words and
windows are represented by 64-bit polynomial hashes computed on the byte buffer of an Arrow column,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SEGMENT = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CODE[_IS_SPACE] = 0
_FOLDED_CODE = _CODE.copy()
_FOLDED_CODE[ord("A") : ord("Z") + 1] = _CODE[ord("a") : ord("z") + 1]


def _powers(base: int) -> np.ndarray:
    factors = np.full(_SEGMENT, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWER = _powers(_BASE)
_INVERSE = _powers(_BASE_INVERSE)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of SplitMix64); another seed gives an independent hash."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each; a longer text stands alone."""
    _, offsets = buffer_of(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end
        row = end


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row offsets) of a string column; nulls count as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, index of each row's first word plus the total) over a string column.

    ``fold_case`` treats A-Z as a-z.
    """
    data, offsets = buffer_of(texts)
    filled = ~_IS_SPACE[data]
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]
    borders = offsets[offsets < len(data)]
    begins[borders] = filled[borders]
    starts = np.flatnonzero(begins)
    codes = _FOLDED_CODE if fold_case else _CODE
    sums = np.zeros(len(starts), dtype=np.uint64)
    for low in range(0, len(data), _SEGMENT):
        part = codes[data[low : low + _SEGMENT]]
        part *= _POWER[: len(part)]
        first, last = np.searchsorted(starts, (low, low + len(part)))
        scale = np.uint64(pow(_BASE, low, 1 << 64))
        inside = starts[first:last] - low
        lead = int(inside[0]) if len(inside) else len(part)
        if lead and first:  # the rest of a word that began in an earlier segment
            sums[first - 1] += part[:lead].sum(dtype=np.uint64) * scale
        if len(inside):
            sums[first:last] = np.add.reduceat(part, inside) * scale
    for low in range(0, len(data), _SEGMENT):
        first, last = np.searchsorted(starts, (low, low + _SEGMENT))
        sums[first:last] *= _INVERSE[starts[first:last] - low] * np.uint64(pow(_BASE_INVERSE, low, 1 << 64))
    return mix(sums), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; runs across row borders are included."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    factor = np.uint64((_BASE * (2 * seed + 3)) & _MASK)
    total = words[:n].copy()
    for k in range(1, width):
        total *= factor
        total += words[k : k + n]
    return mix(total, seed)


def inside_rows(firsts: np.ndarray, width: int) -> np.ndarray:
    """Which of the runs returned by ``window_hashes`` lie within one row."""
    n = max(0, int(firsts[-1]) - width + 1)
    ends = np.repeat(firsts[1:], np.diff(firsts))[:n]
    return np.arange(n) + width <= ends
