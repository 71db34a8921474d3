"""Word positions and 64-bit word hashes of whole Arrow text columns, without a loop over texts.

A word is a run of bytes that are not separators; A-Z count as a-z. UTF-8 never uses bytes
below 0x80 inside a longer character, so byte tests are exact for ASCII separators.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 250_000
"""Texts are hashed in slices of about this size, which bounds memory; one longer text forms its own slice."""

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones(1, dtype=np.uint64)


def separator_table(separators: bytes) -> np.ndarray:
    """256 flags: which bytes end a word."""
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


WHITE_SPACE = separator_table(b" \t\n\x0b\x0c\r")
NOT_ALPHANUMERIC = separator_table(
    bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122))
)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[48:58], _SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:] = ord("0"), ord("A"), ord("a"), ord("a")


@dataclass
class Words:
    """The words of one slice of rows, in text order."""

    first_row: int
    """Row of the slice's first text in its batch."""
    counts: np.ndarray
    """Words in each text."""
    starts: np.ndarray
    """Index of each text's first word; one more entry closes the last text."""
    hashes: np.ndarray
    """64-bit hash of each word."""


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finalizer of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 2 * len(_POWERS)), _BASE, dtype=np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts have about `size` bytes together."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and 64-bit offsets of a string column; nulls are empty texts."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if pa.types.is_string(column.type) or column.null_count:
        column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def shape_text(column: pa.Array) -> pa.Array:
    """Texts with letters as a, capitals as A, digits as 0; the bytes of other characters count as letters.

    Lengths stay the same, so slices of both columns match.
    """
    data, offsets = text_buffer(column)
    shaped = np.ascontiguousarray(_SHAPE[data])
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(column), [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(shaped)]
    )


def hashed_words(
    column: pa.Array, separators: np.ndarray = WHITE_SPACE, fold_case: bool = True
) -> Iterator[Words]:
    """The words of every text, slice by slice; without `fold_case` a byte repeated in a row counts once."""
    if not len(column):
        return
    data, offsets = text_buffer(column)
    for first, last in slices(offsets):
        low, high = int(offsets[first]), int(offsets[last])
        text = _LOWER[data[low:high]] if fold_case else data[low:high]
        inside = ~separators[text]
        breaks = np.zeros(len(text) + 1, dtype=bool)
        breaks[offsets[first : last + 1] - low] = True
        begin = inside.copy()
        begin[1:] &= ~inside[:-1] | breaks[1:-1]
        begin = np.flatnonzero(begin)
        end = inside.copy()
        end[:-1] &= ~inside[1:] | breaks[1:-1]
        end = np.flatnonzero(end) + 1
        if fold_case:
            hashes = _hashes(text, begin, end)
        else:
            new = np.ones(len(text), dtype=bool)
            new[1:] = text[1:] != text[:-1]
            new[begin] = True
            place = np.concatenate([[0], np.cumsum(new)])
            hashes = _hashes(text[new], place[begin], place[end])
        starts = np.searchsorted(begin, offsets[first : last + 1] - low)
        yield Words(first, np.diff(starts), starts, hashes)


def _hashes(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes of text[begin:end], from running sums; dividing by the start's power aligns them."""
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(_powers(len(text))[: len(text)] * (text.astype(np.uint64) + np.uint64(1)), out=sums[1:])
    length = (end - begin).astype(np.uint64)
    return mix((sums[end] - sums[begin]) * _inverse_powers(begin) + length * np.uint64(0xD6E8FEB86659FD93))


_INVERSE = np.ones(1, dtype=np.uint64)


def _inverse_powers(at: np.ndarray) -> np.ndarray:
    global _INVERSE
    n = int(at[-1]) + 1 if len(at) else 1
    if len(_INVERSE) < n:
        steps = np.full(max(n, 2 * len(_INVERSE)), pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        steps[0] = 1
        _INVERSE = np.multiply.accumulate(steps)
    return _INVERSE[at]


def rolling(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words inside one text, and the position of each run's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = words.hashes[:n].copy()
    for k in range(1, size):
        runs = runs * np.uint64(0xC2B2AE3D27D4EB4F) + words.hashes[k : k + n]
    last_start = np.repeat(words.starts[1:] - size, words.counts)[:n]
    at = np.flatnonzero(np.arange(n) <= last_start)
    return mix(runs[at]), at
