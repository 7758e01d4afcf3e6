"""Vectorised helpers for text inside tasks: slices of bounded size, words and their hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
# Text that is handled at once; arrays of a few times eight bytes per byte of it fit a worker.
SLICE_BYTES = 4 << 20

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(7)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | _U(1)
_BYTE[list(SPACES)] = 0
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
# The same with ASCII punctuation and control bytes as separators.
_PLAIN = _FOLDED.copy()
_PLAIN[[i for i in range(128) if not chr(i).isalnum()]] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def joined(a: np.ndarray, b: np.ndarray, salt: int = 0) -> np.ndarray:
    """One 64-bit name for each ordered pair of 64-bit values."""
    x = a * _STEP
    x += _U(salt * 2 + 1)
    x ^= x >> _U(32)
    x += b
    return mix(x)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes in each; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = text_buffers(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and the offset of each row; null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def folded_bytes(separators: bytes) -> np.ndarray:
    """A byte table for ``words`` that takes A-Z as a-z and splits at ``separators`` beside white space."""
    table = _FOLDED.copy()
    table[list(separators)] = 0
    return table


def words(
    data: np.ndarray, offsets: np.ndarray, fold: bool = False, plain: bool = False, table: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the rows: 64-bit hashes, first byte, end byte, and the first word of each row (one more at the end).

    ``fold`` takes A-Z as a-z; ``plain`` also takes ASCII punctuation as white
    space; ``table`` gives rules of its own (see ``folded_bytes``).
    """
    table = table if table is not None else _PLAIN if plain else _FOLDED if fold else _BYTE
    if not len(data):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64)
    inside = (table != 0)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    full = offsets[:-1][offsets[1:] > offsets[:-1]]
    first[full] = inside[full]
    before = full[full > 0] - 1
    last[before] = inside[before]
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends, np.zeros(len(offsets), np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    longest = int((ends - starts).max())
    powers = np.full(int(place.max()) + 1, _U(0xD6E8FEB86659FD93), np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers) if longest else powers
    value = table[data[starts[0] :]]
    value *= powers[place]
    hashes = mix(np.add.reduceat(value, starts - starts[0]) + (ends - starts).astype(np.uint64))
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """One 64-bit name for each run of ``length`` consecutive values."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    count = len(hashes) - length + 1
    size, power, out, done = 1, hashes, None, 0
    while True:
        if length & size:
            part = power[done : done + count]
            out = part if out is None else joined(out, part, salt)
            done += size
        if done == length:
            return out if length > 1 else mix(out + _U(salt))
        power = joined(power[:-size], power[size:], salt)
        size *= 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each run of ``width`` values; the last runs are shorter."""
    size, least = 1, values
    while 2 * size <= width:
        least = np.append(np.minimum(least[:-size], least[size:]), least[-size:]) if len(least) > size else least
        size *= 2
    rest = width - size
    return np.append(np.minimum(least[:-rest], least[rest:]), least[-rest:]) if 0 < rest < len(least) else least


class WordTable:
    """A row of numbers for each distinct word, computed once and remembered within one process."""

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], memory: int = 1_000_000):
        self.compute, self.memory = compute, memory
        self.place: dict[bytes, int] = {}
        self.rows = compute([])

    def __call__(self, texts: list[list[bytes]]) -> np.ndarray:
        """The rows of all words of the texts, one text behind the other."""
        if len(self.place) > self.memory:
            self.place, self.rows = {}, self.compute([])
        base = len(self.place)
        new = list(set().union(*texts) - self.place.keys())
        if new:
            if base + len(new) > len(self.rows):
                room = np.zeros((max(base, len(new)) + len(new), self.rows.shape[1]), self.rows.dtype)
                self.rows = np.concatenate([self.rows[:base], room])
            self.rows[base : base + len(new)] = self.compute(new)
            self.place.update(zip(new, range(base, base + len(new)), strict=True))
        get = self.place.__getitem__
        return self.rows[np.fromiter((i for text in texts for i in map(get, text)), np.int64, sum(map(len, texts)))]


_tables: dict[str, WordTable] = {}


def word_table(key: str, compute: Callable[[list[bytes]], np.ndarray]) -> WordTable:
    """This process's table for a model, which ``key`` names; only the latest is kept."""
    if key not in _tables:
        _tables.clear()
        _tables[key] = WordTable(compute)
    return _tables[key]
