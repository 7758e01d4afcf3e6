"""Screen a corpus for stretches that stand in it twice, before anything exact looks at them.

A *window* is ``length`` consecutive units (words or bytes) of one text.  A
*witness* is a name for some units inside a text that every equal window holds
at the same place.  A witness seen once in the corpus proves that no window
around it is repeated.

Texts are dealt to blocks by a hash of their id.  Witness names are counted in
shards by their value, the repeated ones go back to the blocks that hold them,
and each block marks the windows that no single witness excludes.  Only texts
with such windows go on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.arrays import slices

# Text of one block, and text that is handled at once within it: arrays of eight bytes for each byte then fit a core's cache.
BLOCK_BYTES, SLICE_BYTES = 8 << 20, 1 << 18
# Names that a task gathers before it sends them.
HELD_NAMES = 2_000_000

NAMES = "shard int, block int, names binary, more binary"
_U = np.uint64


@dataclass
class Witnesses:
    """Names of a slice of texts with their units from ``low`` to before ``high``, and the first unit of each text (one more at the end)."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray


def block_count(docs: DataFrame) -> int:
    """Blocks for all texts of ``docs``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(size / BLOCK_BYTES))


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """``docs`` as (block, doc_id, text); null texts are empty."""
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), F.col("doc_id").cast("long").alias("doc_id"), text)


class NameRows:
    """Gathers names of a task and gives them as rows, one for each shard and block."""

    def __init__(self, shards: int):
        self.shards, self.held, self.count = shards, [], 0

    def add(self, names: np.ndarray, blocks: np.ndarray, more: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        self.held.append((names, blocks, np.zeros(0, np.uint32) if more is None else more))
        self.count += len(names)
        if self.count > HELD_NAMES:
            yield from self.rows()

    def rows(self) -> Iterator[pa.RecordBatch]:
        if self.count:
            names, blocks, more = map(np.concatenate, zip(*self.held, strict=True))
            shard = ((names >> _U(32)) * _U(self.shards) >> _U(32)).astype(np.int64)
            place = shard << 32 | blocks
            order = np.argsort(place, kind="stable")
            edges = np.append(np.flatnonzero(np.append(True, np.diff(place[order]) != 0)), len(order))
            names, more = names[order], more[order] if len(more) else more
            cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())
            heads = place[order][edges[:-1]]
            columns = [pa.array(heads >> 32, pa.int32()), pa.array(heads & 0xFFFFFFFF, pa.int32()), cut(names), cut(more)]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "names", "more"])
        self.held, self.count = [], 0


def by_count(rows: DataFrame, repeated: bool) -> DataFrame:
    """Names that stand in ``rows`` twice or more (``repeated``) or once: (block, names), for each block that holds them."""

    def count(table: pa.Table) -> pa.Table:
        pieces = [np.frombuffer(x, np.uint64) for x in table.column("names").to_pylist()]
        names, more = np.concatenate(pieces), np.frombuffer(b"".join(table.column("more").to_pylist()), np.uint32)
        block = np.repeat(table.column("block").to_numpy(), [len(x) for x in pieces])
        order = np.lexsort((more, names)) if len(more) else np.argsort(names)
        same = names[order][1:] == names[order][:-1]
        if len(more):
            same &= more[order][1:] == more[order][:-1]
        twice = np.append(same, False) | np.append(False, same)
        chosen = order[twice == repeated]
        names, block = names[chosen], block[chosen]
        order = np.argsort(block, kind="stable")
        names, block = names[order], block[order]
        edges = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])), len(block)) if len(block) else np.zeros(1, np.int64)
        cut = [np.unique(names[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.table({"block": pa.array(block[edges[:-1]] if len(block) else [], pa.int32()), "names": pa.array(cut, pa.binary())})

    return rows.groupBy("shard").applyInArrow(count, "block int, names binary")


def name_set(table: pa.Table) -> np.ndarray:
    """All names of some rows in order."""
    return np.sort(np.frombuffer(b"".join(table.column("names").to_pylist()), np.uint64))


def among(names: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Whether each name is in the ordered array ``held``."""
    if not len(held):
        return np.zeros(len(names), bool)
    return held[np.minimum(np.searchsorted(held, names), len(held) - 1)] == names


def covered(starts: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` units lie in a stretch from a start to before its end."""
    change = np.bincount(starts, minlength=count + 1)[: count + 1] - np.bincount(ends, minlength=count + 1)[: count + 1]
    return np.cumsum(change)[:count] > 0


def open_windows(found: Witnesses, repeated: np.ndarray, length: int) -> np.ndarray:
    """First units of the windows that no single witness excludes, as a mask over all units."""
    count = int(found.first[-1])
    mask = np.zeros(count, bool)
    sizes = np.diff(found.first)
    left = np.repeat(found.first[1:], sizes) - np.arange(count)
    mask[left >= length] = True
    single = ~among(found.names, repeated)
    mask &= ~covered(np.maximum(found.high[single] - length, 0), found.low[single] + 1, count)
    return mask


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def screen(
    docs: DataFrame, blocks: int, witnesses: Callable[[pa.Array], Witnesses], length: int, describe: Callable[[bytes, None], tuple], schema: str
) -> DataFrame:
    """Texts without an open window as finished rows, the others with their open windows.

    Returns the columns of ``schema``, filled by ``describe(text, None)`` for
    finished rows, and block, row (a number within the block), doc_id, text and
    windows (runs of first units as pairs of 64-bit integers) for the others,
    whose ``text`` is not null.
    """
    placed = in_blocks(docs, blocks)
    shards = blocks // 4 + 8

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = NameRows(shards)
        for batch in slices(batches, "text", SLICE_BYTES):
            found = witnesses(batch.column("text"))
            text = np.searchsorted(found.first, found.low, side="right") - 1
            yield from rows.add(found.names, batch.column("block").to_numpy()[text].astype(np.int64))
        yield from rows.rows()

    def mark(texts: pa.Table, names: pa.Table) -> pa.Table:
        repeated, rows, number = name_set(names), [], 0
        empty = (None,) * len(schema.split(", "))
        for batch in slices(texts.combine_chunks().to_batches(), "text", SLICE_BYTES):
            found = witnesses(batch.column("text"))
            starts, ends = runs(open_windows(found, repeated, length))
            text = np.searchsorted(found.first, starts, side="right") - 1
            pairs = np.stack([starts, ends], 1) - found.first[text][:, None]
            edges = np.searchsorted(text, np.arange(batch.num_rows + 1))
            for k, (doc_id, value) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)):
                number += 1
                if edges[k] == edges[k + 1]:
                    rows.append((*describe(value, None), None, None, doc_id, None, None))
                else:
                    rows.append((*empty, batch.column("block")[k].as_py(), number, doc_id, value, pairs[edges[k] : edges[k + 1]].astype(np.int64).tobytes()))
        return as_table(rows, f"{schema}, {_OPEN}")

    repeated = by_count(placed.select("block", "text").mapInArrow(name, NAMES), repeated=True)
    return placed.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(mark, f"{schema}, {_OPEN}")


_OPEN = "block int, row int, doc_id long, text binary, windows binary"
_KINDS = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}


def as_table(rows: list[tuple], schema: str) -> pa.Table:
    """Rows as a table with the columns of a schema string."""
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.table([pa.array(x, _KINDS[kind]) for x, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])
