"""Helpers for text columns inside Arrow tasks: batches of bounded size, words, shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes of words that are separated by white space.
SPACED_WORD = np.array([b not in WHITE for b in range(256)])
#: Bytes of words made of ASCII letters, digits and everything outside ASCII.
PLAIN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _random_words(seed: int, n: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE = _random_words(1, 256)
_PLACE = _random_words(2, 4096)
_ORDER = _random_words(3, 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold ``most_bytes``, or are one text."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(lengths, dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Words:
    """Words of the texts of one column, as 64-bit hashes of their bytes.

    With ``fold``, A-Z count as a-z.  ``bounds`` holds, for each row, where its words start in ``hashes``;
    ``starts`` and ``ends`` are byte positions in the joined texts.
    """

    def __init__(self, column: pa.Array, word_bytes: np.ndarray, fold: bool = True) -> None:
        self.data, self.offsets = text_bytes(column)
        inside = word_bytes[self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = self.offsets[:-1][np.diff(self.offsets) > 0]
        first[cuts] = inside[cuts]
        self.starts = np.flatnonzero(first)
        kept = self.data[inside]
        heads = np.flatnonzero(first[inside])
        lengths = np.diff(np.append(heads, len(kept)))
        self.ends = self.starts + lengths
        self.bounds = np.searchsorted(self.starts, self.offsets)
        if len(heads):
            place = (np.arange(len(kept), dtype=np.int32) - np.repeat(heads.astype(np.int32), lengths))
            wrapped = place >> 12
            value = (_BYTE[_LOWER] if fold else _BYTE)[kept] * _PLACE[place & 4095]
            if wrapped.any():  # words of over 4096 bytes
                value = mix(value + wrapped.astype(np.uint64))
            self.hashes = mix(np.add.reduceat(value, heads) + lengths.astype(np.uint64))
        else:
            self.hashes = np.zeros(0, np.uint64)

    def windows(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on; the last ``n`` - 1 of a row mean nothing."""
        total = np.zeros(max(0, len(self.hashes) - n + 1), np.uint64)
        for k in range(n):
            total += self.hashes[k : k + len(total)] * _ORDER[k]
        return mix(total)


def shingle_sets(column: pa.Array, n: int = 5) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its ``n``-word shingles.

    A text of fewer words is one shingle; a null or a text without words has none.
    """
    words = Words(column, SPACED_WORD)
    shingles = words.windows(n)
    for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if stop - start >= n:
            yield np.unique(shingles[start : stop - n + 1])
        elif stop > start:
            short = words.hashes[start:stop] * _ORDER[: stop - start]
            yield mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(stop - start))
        else:
            yield np.zeros(0, np.uint64)


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, as one table, from batches that are sorted by the key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        codes = keys.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if held and (start or held[-1].column(key)[0] != keys[0]):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    """Record batches of ``size`` rows from tuples in the order of ``schema``."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def per_slice(work: Callable[[pa.RecordBatch], pa.RecordBatch], column: str) -> Callable:
    """A function for ``mapInArrow`` that applies ``work`` to parts of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield work(part)

    return run
