"""Vectorised word and shingle hashes over Arrow text columns.

Words are the runs of bytes outside ``\\x20`` and ``\\x09-\\x0D``, with A-Z
lower-cased.  Hashes are 64 bits wide and depend on the words alone, so they
agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a longer text is hashed on its own, whole.
CHUNK_BYTES = 1 << 17

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = _U(0xD6E8FEB86659FD93)

_byte = np.arange(256)
_IS_WORD = ~((_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte)
_BYTE_VALUE = mix(_LOWER.astype(_U) + _U(0x1234567))
_powers = {"up": np.ones(1, _U), "down": np.ones(1, _U)}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of an odd number, and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n, factor, _U)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces, which bounds what is computed for them at once."""
    try:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield batch.slice(at, rows)
    finally:
        # A worker that waits for its next task keeps no buffers.
        pa.default_memory_pool().release_unused()


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; a null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each row."""
    n = len(data)
    if not n:
        return np.empty(0, _U), np.zeros(len(offsets), np.int64)
    up, down = power_tables(n)
    word = _IS_WORD[data]
    inner = offsets[(offsets > 0) & (offsets < n)]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    begins[inner] = word[inner]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    ends[inner - 1] = word[inner - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    total = np.cumsum(_BYTE_VALUE[data] * up[:n])
    before = np.where(begin > 0, total[begin - 1], _U(0))
    return mix((total[end] - before) * down[begin]), np.searchsorted(begin, offsets)


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, word offsets by row) for chunks of whole rows."""
    data, offsets = text_buffers(column)
    rows, first = len(offsets) - 1, 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), rows)
        part = offsets[first:last + 1]
        yield first, *_words(data[part[0]:part[-1]], part - part[0])
        first = last


def sequence_hash(words: np.ndarray) -> int:
    """Hash of one short sequence of word hashes, its length included."""
    value = _U(len(words))
    with np.errstate(over="ignore"):
        for w in words:
            value = value * _STEP + w
    return int(mix(np.array([value]))[0].view(np.int64))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For every row, the sorted distinct hashes of its ``size``-word shingles.

    A row with fewer words has one shingle, its whole sequence; a row without
    words has none.
    """
    for _, words, offsets in word_hashes(column):
        count = max(len(words) - size + 1, 0)
        runs = np.full(count, size, _U)
        for j in range(size):
            runs = runs * _STEP + words[j:j + count]
        runs = mix(runs).view(np.int64)
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if end - begin >= size:
                own = np.sort(runs[begin:end - size + 1])
                keep = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield own[keep]
            elif end > begin:
                yield np.array([sequence_hash(words[begin:end])], np.int64)
            else:
                yield np.empty(0, np.int64)


def set_hash(values: np.ndarray) -> int:
    """Hash of a set of 64-bit values, whatever their order."""
    own = values.view(_U)
    both = mix(own ^ _U(_BASE)).sum(keepdims=True) * _STEP + _U(len(own))
    return int(mix(both).view(np.int64)[0])
