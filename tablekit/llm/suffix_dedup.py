"""Remove passages of bytes that stand in a corpus twice or more, found on Burrows-Wheeler transforms.

Sampled 64-byte strings that stand in the corpus once exclude the windows
around them.  The other windows are dealt to buckets by the least hash of the
16-byte strings inside them, so equal windows meet in one bucket.  A bucket
builds the Burrows-Wheeler transform of its distinct pieces and extends
intervals of suffixes backwards, breadth first.  This finds the common
prefixes of neighbouring suffixes by increasing length and stops at the length
of a window: suffixes that are not told apart by then share a whole window.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.arrays import mix, slices, sliding_minimum, text_buffers
from tablekit.llm.repeats import SLICE_BYTES, Witnesses, as_table, block_count, covered, runs, screen
from tablekit.sources.tables import stage_copy, table_path, workspace

LENGTH = 200
# Length of witness strings, and one of how many is used, as a power of two.
SAMPLE, EVERY_BITS = 64, 5
ANCHOR = 16
# Pieces of one bucket, and those of one transform, in bytes.
BUCKET_BYTES, TRANSFORM_BYTES = 4 << 20, 1 << 20
# Characters that the first sort of suffixes compares.
HEAD = 7

TEXT_COLUMNS = "n_bytes long, n_removed long, n_spans long, kept_text binary"
DIGEST_COLUMNS = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"

_U = np.uint64


def kept_text(text: bytes, removed: np.ndarray | None) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed runs, and the remaining bytes."""
    if removed is None:
        return len(text), 0, 0, text
    return len(text), int(removed.sum()), len(runs(removed)[0]), np.frombuffer(text, np.uint8)[~removed].tobytes()


def kept_digest(text: bytes, removed: np.ndarray | None) -> tuple[int, int, int, str]:
    """``kept_text`` with the SHA-256 of the remaining bytes in their place."""
    *counts, kept = kept_text(text, removed)
    return *counts, hashlib.sha256(kept).hexdigest()


def string_names(data: np.ndarray, size: int) -> np.ndarray:
    """A name for each string of ``size`` bytes, a power of two from 8 on."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    padded = np.append(data, np.zeros(8, np.uint8))
    names = np.empty(len(data), np.uint64)
    for k in range(8):
        part = padded[k:]
        part = part[: len(part) // 8 * 8].view(np.uint64)
        names[k::8] = part[: len(names[k::8])]
    names = names[: len(data) - 7]
    names *= _U(0xBF58476D1CE4E5B9)
    names ^= names >> _U(32)
    names *= _U(0x94D049BB133111EB)
    width = 8
    while width < size:
        joined = names[:-width] >> _U(31)
        joined ^= names[:-width]
        joined *= _U(0x9E3779B97F4A7C15)
        joined += names[width:]
        names, width = joined, 2 * width
    names ^= names >> _U(32)
    names *= _U(0xD6E8FEB86659FD93)
    return names


def _samples(column: pa.Array) -> Witnesses:
    data, first = text_buffers(column)
    names = string_names(data, SAMPLE)
    low = np.flatnonzero(names < _U(1 << (64 - EVERY_BITS)))
    inside = np.searchsorted(first, low, side="right") == np.searchsorted(first, low + SAMPLE - 1, side="right")
    low = low[inside]
    return Witnesses(mix(names[low] + _U(1)), low, low + SAMPLE, first)


def sorted_suffixes(codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``codes`` in order of their first ``depth`` characters, and where the groups with equal first characters begin.

    A zero ends a piece and is smaller than other characters and than later
    zeros, so nothing is equal beyond it.
    """
    count = len(codes)
    ends = np.flatnonzero(codes == 0)
    left = np.repeat(ends, np.diff(np.append(-1, ends))) - np.arange(count)
    padded = np.append(codes, np.zeros(HEAD, codes.dtype)).astype(np.int64)
    key = np.zeros(count, np.int64)
    for k in range(HEAD):
        key = key << 9 | np.where(left >= k, padded[k : k + count], 0)
    order = np.argsort(key)
    in_order, alone = key[order], left[order] < HEAD
    heads = np.append(True, in_order[1:] != in_order[:-1]) | alone
    heads[1:] |= alone[:-1]
    first_heads = heads.copy()
    reach = HEAD
    while reach < depth:
        rank = np.empty(count, np.int64)
        rank[order] = np.maximum.accumulate(np.where(heads, np.arange(count), 0))
        slots = np.flatnonzero(~heads | ~np.append(heads[1:], True))
        if not len(slots):
            break
        held = order[slots]
        group, behind = rank[held], rank[held + reach]
        turn = np.argsort(group * count + behind)
        order[slots] = held[turn]
        group, behind = group[turn], behind[turn]
        heads[slots] |= np.append(True, (group[1:] != group[:-1]) | (behind[1:] != behind[:-1]))
        reach *= 2
    return order, first_heads


def repeated_windows(pieces: list[bytes], length: int) -> np.ndarray:
    """Which positions of the pieces, each followed by one more, begin a string of ``length`` bytes that stands in them twice."""
    codes = np.concatenate([np.append(np.frombuffer(piece, np.uint8).astype(np.int16) + 1, np.int16(0)) for piece in pieces])
    count = len(codes)
    order, heads = sorted_suffixes(codes, length)
    transform = codes[order - 1]
    onward = np.empty(count, np.int64)  # from a suffix to the one that begins a character earlier
    onward[np.argsort(transform, kind="stable")] = np.arange(count)
    known = np.append(heads, True)  # whether the common prefix with the suffix before is shorter than the level
    low = np.flatnonzero(heads)
    high = np.append(low[1:], count) - 1
    for _ in range(HEAD, length):
        alone = low == high
        one, many = low[alone], np.flatnonzero(~alone)
        one = one[transform[one] > 0]
        sizes = high[many] - low[many] + 1
        rows = np.repeat(low[many] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        key = np.repeat(np.arange(len(many)), sizes) << 9 | transform[rows]
        turn = np.argsort(key)
        key, targets = key[turn], onward[rows[turn]]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        used = key[first] & 511 > 0
        if len(first):
            low = np.append(onward[one], np.minimum.reduceat(targets, first)[used])
            high = np.append(onward[one], np.maximum.reduceat(targets, first)[used])
        else:
            low = high = onward[one]
        new = ~known[high + 1]
        low, high = low[new], high[new]
        known[high + 1] = True
        if not len(low):
            break
    found = np.zeros(count, bool)
    found[order[~known[:-1] | ~known[1:]]] = True
    return found


def _pieces(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, text, start, end) of pieces that hold the open windows with one anchor each."""
    data, first = text_buffers(batch.column("text"))
    pairs = [np.frombuffer(x, np.int64).reshape(-1, 2) + first[k] for k, x in enumerate(batch.column("windows").to_pylist())]
    starts, ends = np.concatenate(pairs).T
    at = np.flatnonzero(covered(starts, ends, len(data)))
    text = np.searchsorted(first, at, side="right") - 1
    # Only the bytes of open windows are hashed; a window's bytes stay together, and the leftmost of equal hashes counts.
    held = np.flatnonzero(covered(starts, ends + length - 1, len(data)))
    names = string_names(data[held], ANCHOR)
    least = sliding_minimum(names >> _U(28) << _U(28) | np.arange(len(names), dtype=np.uint64), length - ANCHOR + 1)
    anchor = least[np.searchsorted(held, at)]
    cut = np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(at) != 1) | (text[1:] != text[:-1]))
    opens = np.flatnonzero(cut)
    closes = np.append(opens[1:], len(at)) - 1
    yield from zip((anchor[opens] >> _U(28)).tolist(), text[opens].tolist(), at[opens].tolist(), (at[closes] + length).tolist(), strict=True)


def remove_repeats(docs: DataFrame, describe: Callable = kept_text, columns: str = TEXT_COLUMNS, length: int = LENGTH) -> DataFrame:
    """``docs`` (doc_id, text) without every byte in a string of ``length`` bytes that also starts anywhere else.

    Texts count as UTF-8, and a string lies in one text.  Returns doc_id and
    ``columns``, which ``describe`` makes from a text and its removed bytes.
    Null and short texts lose nothing, rows that repeat an id or a text are
    texts of their own, and other columns are ignored.
    """
    spark, folder = docs.sparkSession, workspace(docs.sparkSession, "byte-repeats")
    screened = stage_copy(spark, screen(docs, block_count(docs), _samples, length, describe, columns), f"{folder}/screened")
    open_texts = screened.where("text IS NOT NULL").select("block", "row", "doc_id", "text", "windows")
    names = [field.split(" ")[0] for field in columns.split(", ")]
    size = open_texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(2 * size / BUCKET_BYTES))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct pieces of a slice, each with all its places (block, row, start)."""
        for batch in slices(batches, "text", SLICE_BYTES):
            data, first = text_buffers(batch.column("text"))
            whole, places = data.tobytes(), defaultdict(list)
            block, row = batch.column("block").to_pylist(), batch.column("row").to_pylist()
            for anchor, text, start, end in _pieces(batch, length):
                places[anchor, whole[start:end]] += (block[text], row[text], start - int(first[text]))
            rows = [(anchor % buckets, anchor, piece, np.array(where, np.int64).tobytes()) for (anchor, piece), where in places.items()]
            yield from as_table(rows, "bucket int, anchor long, piece binary, places binary").to_batches()

    def find(table: pa.Table) -> pa.Table:
        """Spans of repeated windows of one bucket: (block, spans) with spans of (row, start, end)."""
        places: dict[tuple[int, bytes], bytes] = defaultdict(bytes)
        for anchor, piece, where in zip(*(table.column(name).to_pylist() for name in ("anchor", "piece", "places")), strict=True):
            places[anchor, piece] += where
        spans: dict[int, list[np.ndarray]] = defaultdict(list)
        held: list[tuple[bytes, bytes]] = []

        def transform() -> None:
            if not held:
                return
            found = repeated_windows([piece for piece, _ in held], length)
            at = 0
            for piece, where in held:
                where = np.frombuffer(where, np.int64).reshape(-1, 3)
                starts, ends = runs(found[at : at + len(piece)]) if len(where) == 1 else (np.zeros(1, np.int64), np.array([len(piece) - length + 1]))
                at += len(piece) + 1
                for start, end in zip(starts, ends + length - 1, strict=True):
                    moved = where[:, [1, 2, 2]] + np.array([0, start, end])
                    for block in np.unique(where[:, 0]):
                        spans[int(block)].append(moved[where[:, 0] == block])
            held.clear()

        # A piece without another of its anchor has nothing to be compared with.
        anchors = Counter(anchor for anchor, _ in places)
        filled, last = 0, None
        for (anchor, piece), where in sorted(places.items()):
            if anchors[anchor] == 1 and len(where) == 24:
                continue
            if filled > TRANSFORM_BYTES and anchor != last:
                transform()
                filled = 0
            held.append((piece, where))
            filled, last = filled + len(piece), anchor
        transform()
        return as_table([(block, np.concatenate(found).tobytes()) for block, found in spans.items()], "block int, spans binary")

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        spans = np.frombuffer(b"".join(found.column("spans").to_pylist()), np.int64).reshape(-1, 3)
        spans, rows = spans[np.argsort(spans[:, 0], kind="stable")], []
        for row, doc_id, text in zip(*(texts.column(name).to_pylist() for name in ("row", "doc_id", "text")), strict=True):
            a, b = np.searchsorted(spans[:, 0], [row, row + 1])
            rows.append((doc_id, *describe(text, covered(spans[a:b, 1], spans[a:b, 2], len(text)))))
        return as_table(rows, f"doc_id long, {columns}")

    pieces = open_texts.select("block", "row", "text", "windows").mapInArrow(deal, "bucket int, anchor long, piece binary, places binary")
    found = pieces.groupBy("bucket").applyInArrow(find, "block int, spans binary")
    cut_texts = open_texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(cut, f"doc_id long, {columns}")
    return screened.where(F.col("text").isNull()).select("doc_id", *names).unionByName(cut_texts)


def corpus_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """``remove_repeats`` of ``<root>/documents.parquet`` with digests of the remaining bytes."""
    return remove_repeats(spark.read.parquet(table_path(root, "documents")), kept_digest, DIGEST_COLUMNS)
