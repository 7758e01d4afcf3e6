"""Remove passages of words that stand in a corpus twice or more, found by recompression.

Every text is parsed in rounds that name runs and pairs of symbols.  Names come
from the contents and so are the same in every task and text; equal stretches
get equal symbols inside.  Spark counts the symbols of the last round over the
whole corpus.  A window of words can only be repeated if all symbols that it
decides are, so one shuffle of symbols leaves little more than the repeated
windows.  Those are verified by 96-bit names of their whole word sequence,
counted over the corpus in a second exchange.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.arrays import slices, text_buffers, windows, words
from tablekit.llm.recompression import parse, stretch_names
from tablekit.llm.repeats import NAMES, SLICE_BYTES, NameRows, Witnesses, among, as_table, block_count, by_count, covered, name_set, screen
from tablekit.sources.tables import stage_copy, table_path, workspace

LENGTH = 35
# Rounds of pairing: symbols then span about six words and depend on seventeen.
ROUNDS = 6

TEXT_COLUMNS = "n_words long, n_removed long, kept_text string"
DIGEST_COLUMNS = "n_words long, n_removed long, kept_sha256 string"


def _kept(text: bytes, removed: np.ndarray | None) -> tuple[int, int, bytes]:
    parts = text.split()
    if removed is None:
        return len(parts), 0, b" ".join(parts)
    return len(parts), int(removed.sum()), b" ".join(compress(parts, ~removed))


def kept_text(text: bytes, removed: np.ndarray | None) -> tuple[int, int, str]:
    """Words, removed words, and the kept words joined by one space."""
    count, gone, kept = _kept(text, removed)
    return count, gone, kept.decode()


def kept_digest(text: bytes, removed: np.ndarray | None) -> tuple[int, int, str]:
    """``kept_text`` with the SHA-256 of the text in its place."""
    count, gone, kept = _kept(text, removed)
    return count, gone, hashlib.sha256(kept).hexdigest()


def _symbols(length: int) -> Callable[[pa.Array], Witnesses]:
    def witnesses(column: pa.Array) -> Witnesses:
        hashes, _, _, first = words(*text_buffers(column))
        names, low, high = parse(hashes, first, ROUNDS)
        inside = high - low <= length
        low, high = low[inside], high[inside]
        return Witnesses(stretch_names(hashes, low, high), low, high, first)

    return witnesses


def _open(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First words of the open windows of some texts, their two names, the text of each, and the first word of each text."""
    hashes, _, _, first = words(*text_buffers(batch.column("text")))
    pairs = [np.frombuffer(x, np.int64).reshape(-1, 2) + first[k] for k, x in enumerate(batch.column("windows").to_pylist())]
    starts, ends = np.concatenate(pairs).T
    at = np.flatnonzero(covered(starts, ends, len(hashes)))
    more = (windows(hashes, length, 1)[at] >> np.uint64(32)).astype(np.uint32)
    return at, windows(hashes, length)[at], more, np.searchsorted(first, at, side="right") - 1, first


def remove_repeats(docs: DataFrame, describe: Callable = kept_text, columns: str = TEXT_COLUMNS, length: int = LENGTH) -> DataFrame:
    """``docs`` (doc_id, text) without every word in a run of ``length`` words that also starts anywhere else.

    Words are split at ASCII white space; a run lies in one text, and counts as
    repeated wherever else it starts, the same text included.  Returns doc_id
    and ``columns``, which ``describe`` makes from a text and its removed
    words.  Null and short texts lose nothing, rows that repeat an id or a text
    are texts of their own, and other columns are ignored.
    """
    spark, folder = docs.sparkSession, workspace(docs.sparkSession, "word-repeats")
    blocks = block_count(docs)
    screened = stage_copy(spark, screen(docs, blocks, _symbols(length), length, describe, columns), f"{folder}/screened")
    open_texts = screened.where("text IS NOT NULL").select("block", "doc_id", "text", "windows")
    names = [field.split(" ")[0] for field in columns.split(", ")]

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = NameRows(blocks // 4 + 8)
        for batch in slices(batches, "text", SLICE_BYTES):
            _, found, more, text, _ = _open(batch, length)
            yield from rows.add(found, batch.column("block").to_numpy()[text].astype(np.int64), more)
        yield from rows.rows()

    def cut(texts: pa.Table, single: pa.Table) -> pa.Table:
        once, rows = name_set(single), []
        for batch in slices(texts.combine_chunks().to_batches(), "text", SLICE_BYTES):
            at, found, _, _, first = _open(batch, length)
            at = at[~among(found, once)]
            removed = covered(at, at + length, int(first[-1]))
            for k, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)):
                rows.append((doc_id, *describe(text, removed[first[k] : first[k + 1]])))
        return as_table(rows, f"doc_id long, {columns}")

    once = by_count(open_texts.select("block", "text", "windows").mapInArrow(name, NAMES), repeated=False)
    cut_texts = open_texts.groupBy("block").cogroup(once.groupBy("block")).applyInArrow(cut, f"doc_id long, {columns}")
    return screened.where(F.col("text").isNull()).select("doc_id", *names).unionByName(cut_texts)


def corpus_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """``remove_repeats`` of ``<root>/documents.parquet`` with digests of the kept texts."""
    return remove_repeats(spark.read.parquet(table_path(root, "documents")), kept_digest, DIGEST_COLUMNS)
