"""Exact deduplication by a tree-merge of sorted digest runs.

Each partition turns its documents into one run: distinct digests in order,
each with its smallest identifier and its number of documents.  Partitions
then exchange runs in rounds.  In each round a partition keeps the part of the
digest range that it will own, sends the other parts to the partners whose
number differs from its own in that round's digits, and merges the runs it
gets, keeping the smallest identifier of equal digests.  After the last round
each partition owns one range of digests, merged over the whole corpus.

Copies collapse at every level, so a text that makes up a third of the corpus
is one entry of each run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.tables import stage_copy, table_path, workspace

# Digests of one partition after the last round, at most about; and of partners in one round, as a power of two.
OWNED = 200_000
DIGITS = 2
_NO_ID = np.iinfo(np.int64).max

_RUN = "owner int, digests binary, ids binary, counts binary"


def text_digest(text):
    """SHA-256 (lowercase hex) of a text with each run of ASCII white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _merged(digests: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge concatenated runs (a stable sort merges runs that are in order): smallest id and summed count of each digest."""
    order = np.argsort(digests, kind="stable")
    digests, ids, counts = digests[order], ids[order], counts[order]
    first = np.flatnonzero(np.append(True, digests[1:] != digests[:-1])) if len(digests) else np.zeros(0, np.int64)
    if not len(first):
        return digests, ids, counts
    return digests[first], np.minimum.reduceat(ids, first), np.add.reduceat(counts, first)


def _parts(run: tuple[np.ndarray, np.ndarray, np.ndarray], me: int, bits: int, done: int) -> Iterator[dict]:
    """Cut a run by the next digits of its digests; each part goes to the partner that has those digits in its number."""
    digits = min(DIGITS, bits - done)
    digests, ids, counts = run
    if not len(digests):
        return
    lead = np.frombuffer(b"".join(x[:4].ljust(4, b"\0") for x in digests.tolist()), ">u4").astype(np.int64)
    part = (lead >> (32 - done - digits)) & ((1 << digits) - 1)
    shift = bits - done - digits
    edges = np.searchsorted(part, np.arange((1 << digits) + 1))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if a < b:
            owner = (me & ~(((1 << digits) - 1) << shift)) | (k << shift)
            yield {"owner": owner, "digests": digests[a:b].tobytes(), "ids": ids[a:b].tobytes(), "counts": counts[a:b].tobytes()}


def _table(rows: Iterable[dict]) -> pa.Table:
    kinds = [("owner", pa.int32()), ("digests", pa.binary()), ("ids", pa.binary()), ("counts", pa.binary())]
    return pa.Table.from_pylist(list(rows), schema=pa.schema(kinds))


def merge_digests(digests: DataFrame) -> DataFrame:
    """Groups of equal digests: (digest, keep_id, group_size), from ``digests`` (id long, digest hex string).

    A null id counts as larger than any other; a group with no other id has a null ``keep_id``.
    """
    rows = digests.count()
    bits = max(3, int(np.ceil(np.log2(max(1, rows / OWNED)))))

    def leaf(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        me = TaskContext.get().partitionId() & ((1 << bits) - 1)
        runs = []
        for batch in batches:
            keys = np.array([bytes.fromhex(x) for x in batch.column("digest").to_pylist()], "S32")
            ids = batch.column("id").fill_null(_NO_ID).to_numpy()
            runs.append(_merged(keys, ids, np.ones(len(ids), np.int64)))
        if runs:
            yield from _table(_parts(_merged(*map(np.concatenate, zip(*runs, strict=True))), me, bits, 0)).to_batches()

    def merge(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        return _merged(read("digests", "S32"), read("ids", np.int64), read("counts", np.int64))

    def exchange(done: int):
        return lambda table: _table(_parts(merge(table), table.column("owner")[0].as_py(), bits, done))

    runs, done = digests.mapInArrow(leaf, _RUN), min(DIGITS, bits)
    while done < bits:
        runs, done = runs.groupBy("owner").applyInArrow(exchange(done), _RUN), min(done + DIGITS, bits)

    def last(table: pa.Table) -> pa.Table:
        keys, ids, counts = merge(table)
        return pa.table({
            "digest": pa.array([x.ljust(32, b"\0").hex() for x in keys.tolist()], pa.string()),
            "keep_id": pa.array(ids, pa.int64(), mask=ids == _NO_ID),
            "group_size": pa.array(counts, pa.int64()),
        })

    return runs.groupBy("owner").applyInArrow(last, "digest string, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the one of its group that stays: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when identical after each run of ASCII white space is one
    space; null counts as empty.  The smallest ``doc_id`` of a group stays;
    repeated rows of that id are all marked kept.  Other columns are ignored.
    """
    spark = docs.sparkSession
    digests = stage_copy(
        spark,
        docs.select(F.col("doc_id").cast("long").alias("id"), text_digest(F.col("text")).alias("digest")),
        workspace(spark, "digests"),
    )
    return digests.join(merge_digests(digests), "digest").select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts: that of the smallest ``doc_id``, in all its columns."""
    spark = docs.sparkSession
    keep = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest")).distinct()
    tagged = docs.withColumn("_digest_of_row", text_digest(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest_of_row") == F.col("_digest"))
    return tagged.join(keep, same, "left_semi").dropDuplicates(["doc_id", "_digest_of_row"]).select(*docs.columns)


def corpus_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """``exact_duplicates`` of ``<root>/documents.parquet``."""
    return exact_duplicates(spark.read.parquet(table_path(root, "documents")))
