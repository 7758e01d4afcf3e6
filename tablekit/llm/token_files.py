"""Token ids of a corpus as Parquet files that allow selective reads.

Each row is a document with its ids in a list column.  The files are written
in ascending ``doc_id`` order with row groups of a chosen size.  Ids are
dictionary-encoded (a vocabulary fits a dictionary page, so an id takes as
many bits as the vocabulary needs), the integer columns are delta-encoded, and
page indexes let a reader fetch the pages of a range of documents, or only
their ids and lengths without any token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.arrays import slices
from tablekit.llm.tokenizing import encoder, vocabulary
from tablekit.sources.tables import table_path, workspace

ROW_GROUP_BYTES = 64 << 20
PAGE_ROWS = 1_000
END_ID = 0


def write_token_files(docs: DataFrame, path: str, model: str, end_id: int = END_ID, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write (doc_id, n_tokens, ids) at ``path``.

    ``end_id`` ends each document; a null text is empty and so holds that id
    alone.  Null ids come first; rows that share a ``doc_id`` all stay, one
    behind the other.  Other columns are ignored.  An empty table gives a table without rows.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, end = encoder(model, keep_space=True), end_id.to_bytes(4, "little")
        for batch in slices(batches, "text"):
            found = encode_texts(batch.column("text").to_pylist())
            offsets = np.zeros(len(found) + 1, np.int32)
            np.cumsum([len(x) // 4 + 1 for x in found], out=offsets[1:])
            values = np.frombuffer(b"".join(y for x in found for y in (x, end)), "<i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                ["doc_id", "n_tokens", "ids"],
            )

    (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, "doc_id long, n_tokens int, ids array<int>")
        .write.option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "true")
        .parquet(path)
    )


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids begin in the whole sequence: (doc_id, start, n_tokens, file, row).

    Reads no token pages.  The running sum is taken within each file, and the
    files' totals (one row per file) give where each file begins.  Files follow
    one another by their numbers, however many digits these have.
    """
    rows = spark.read.parquet(path).select(
        "doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    before = F.sum("total").over(Window.orderBy(number, "file")) - F.col("total")
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    return rows.withColumn("inside", inside).join(files.select("file", before.alias("before")), "file").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "file", "row"
    )


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """CRC-32 of each document's stored ids as little-endian 32-bit integers: (file, row, ids_crc32)."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets, values = ids.offsets.to_numpy(), memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<i4")).cast("B")
            sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("row"), pa.array(sums, pa.int64())], ["file", "row", "ids_crc32"])

    rows = spark.read.parquet(path).select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"), "ids")
    return rows.mapInArrow(check, "file string, row long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents' token ids, read the files back and list each document's place and checksum.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32.
    """
    path = workspace(spark, "tokens")
    write_token_files(spark.read.parquet(table_path(root, "documents")), path, vocabulary("byte_bpe_50k.json"))
    return token_positions(spark, path).join(token_checksums(spark, path), ["file", "row"]).select("doc_id", "start", "n_tokens", "ids_crc32")
