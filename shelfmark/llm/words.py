"""Splitting whole Arrow text columns into hashed words, many documents at a time.

A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
Words become 64-bit numbers, so later steps work on arrays instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20  # text handled at once; one longer document is handled alone


def _byte_values() -> np.ndarray:
    """A random odd 64-bit value for each byte of a word, 0 for bytes between words."""
    values = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * 2 + 1
    codes = np.arange(256)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    letter = ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))
    digit = (codes >= ord("0")) & (codes <= ord("9"))
    values[~(letter | digit | (codes >= 128))] = 0
    return values


BYTE_VALUES = _byte_values()
_STEP = 0xD1342543DE82EF95
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the position factor and of its inverse modulo 2**64, for ``n`` positions."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that near values end far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextChunk(NamedTuple):
    """Whole documents in one byte buffer: document i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hashed words of a chunk: those of document i are ``values[first[i]:first[i + 1]]``."""

    values: np.ndarray
    first: np.ndarray


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """The texts of ``column`` as UTF-8 buffers of about ``max_bytes``; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
        to = min(max(to, at + 1), len(column))
        yield TextChunk(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def split_words(chunk: TextChunk) -> Words:
    """The hashed words of each document of ``chunk``, in text order."""
    data, offsets = chunk
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    values = BYTE_VALUES[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    at = np.flatnonzero(begins)
    if not len(at):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    power, inverse = power_tables(len(data))
    values *= power[: len(data)]
    return Words(mix(np.add.reduceat(values, at) * inverse[at]), np.searchsorted(at, offsets))


def word_value(word: str) -> int:
    """The number that :func:`split_words` gives a single word."""
    return int(split_words(TextChunk(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word.encode())])))[0][0])


def shingles(words: Words, size: int) -> Words:
    """Hashes of each ``size`` consecutive words of one document; shorter documents have none."""
    values, first = words
    n = len(values) - size + 1
    if n <= 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(first), np.int64))
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = mix(total + values[j : j + n])
    counts = np.maximum(np.diff(first) - size + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    keep = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], counts)
    return Words(total[keep], starts)


def owners(first: np.ndarray) -> np.ndarray:
    """For each value of a :class:`Words`, the position of its document in the chunk."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sum_by_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` per document; 0 for documents without any."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
