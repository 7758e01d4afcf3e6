"""Pack documents into training sequences beside their lexical neighbours.

Documents are dealt to shards by content: each has a few terms drawn by a
weighted MinHash, in which heavy terms win more often, so documents that share
heavy terms tend to draw the same ones.  Shards are ranges of about equal size
in the order of these terms, and a large group with the same first term is
split by the next.  Each shard scores its documents by BM25, with document
frequencies counted over the whole corpus.  A sequence begins with a seed
document; its best unused neighbours by all of its terms fill the window in
order of score.  The document that
no longer fits is cut, and its rest seeds the next window, so only the last
sequence of a shard can be short.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.arrays import mix, slices
from tablekit.llm.tokenizing import encoder, vocabulary
from tablekit.sources.tables import table_path, workspace

LENGTH = 4096
END_ID = 2
# Tokens of one shard, about: its index and its ids fit a task.
SHARD_TOKENS = 1_500_000
# Terms that place a document, and documents of a shard whose places set the bounds.
PLACE_TERMS, BOUND_DOCS = 4, 64
SATURATION, LENGTH_NORM = 1.2, 0.75

_PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def tokenized(docs: DataFrame, model: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, n_tokens, ids) with ids as little-endian unsigned 32-bit integers; null texts are empty."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, end = encoder(model, keep_space=False), end_id.to_bytes(4, "little")
        for batch in slices(batches, "text"):
            ids = [x + end for x in encode_texts(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary"
    )


def document_frequencies(tokens: DataFrame) -> dict[int, int]:
    """Number of documents that hold each id, over the whole corpus; as many entries as the vocabulary at most."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                terms = np.frombuffer(ids, "<u4")
                missing = int(terms.max(initial=0)) + 1 - len(total)
                if missing > 0:
                    total = np.pad(total, (0, missing))
                total[terms] += 1  # once for each distinct id
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["id", "docs"])

    rows = tokens.select("ids").mapInArrow(count, "id long, docs long").groupBy("id").agg(F.sum("docs").alias("docs"))
    return {row["id"]: row["docs"] for row in rows.collect()}


def term_weights(ids: list[np.ndarray], rarity: np.ndarray, mean: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, BM25 weight) of each distinct term of each document, in order; ``mean`` is the usual length."""
    sizes, width = np.array([len(x) for x in ids]), len(rarity)
    pairs, counts = np.unique(np.concatenate(ids).astype(np.int64) + np.repeat(np.arange(len(ids)) * width, sizes), return_counts=True)
    docs, terms = pairs // width, pairs % width
    weights = rarity[terms] * counts * (SATURATION + 1) / (counts + SATURATION * (1 - LENGTH_NORM + LENGTH_NORM * sizes[docs] / mean))
    return docs, terms, weights


def places(ids: list[np.ndarray], ties: np.ndarray, rarity: np.ndarray, mean: float) -> np.ndarray:
    """Where each document stands in the order by content: its drawn terms, then ``ties``, as bytes that sort."""
    docs, terms, weights = term_weights(ids, rarity, mean)
    chance = ((mix(np.arange(1, len(rarity) + 1, dtype=np.uint64)) >> np.uint64(11)) + np.uint64(1)) / 2.0**53
    waits = -np.log(chance)[terms] / weights
    _, first, sizes = np.unique(docs, return_index=True, return_counts=True)
    key = np.zeros((len(ids), PLACE_TERMS + 1), ">u4")
    for k in range(PLACE_TERMS):  # the least that is left of each document
        least = np.repeat(np.minimum.reduceat(waits, first), sizes)
        at = np.flatnonzero((waits == least) & (waits < np.inf))
        at = at[np.unique(docs[at], return_index=True)[1]]
        key[docs[at], k] = terms[at] + 1
        waits[at] = np.inf
    key[:, -1] = ties
    return key.view(f"S{key.shape[1] * 4}").ravel()


class Index:
    """BM25 weights of the documents of one shard."""

    def __init__(self, ids: list[np.ndarray], rarity: np.ndarray):
        self.ids, self.width = ids, len(rarity)
        owner, terms, weights = term_weights(ids, rarity, np.mean([len(x) for x in ids]))
        self.docs, self.sizes = np.arange(len(ids)), np.bincount(owner, minlength=len(ids))
        self.terms, self.weights = terms.astype(np.int32), weights.astype(np.float32)

    def neighbours(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a term with ``doc``, best first."""
        left = unused[self.docs]
        if 4 * left.sum() <= 3 * len(left):
            kept = np.repeat(left, self.sizes)
            self.terms, self.weights = self.terms[kept], self.weights[kept]
            self.docs, self.sizes, left = self.docs[left], self.sizes[left], left[left]
        if not len(left):
            return self.docs
        asked = np.zeros(self.width, np.float32)
        asked[self.ids[doc]] = 1
        scores = np.add.reduceat(self.weights * asked[self.terms], np.cumsum(self.sizes) - self.sizes)
        found = np.flatnonzero((scores > 0) & left)
        return self.docs[found[np.argsort(-scores[found], kind="stable")]]


def _visits(index: Index, count: int) -> Iterator[int]:
    """Every document once; after ``send(True)`` the document just given seeds a new query."""
    unused, following = np.ones(count, bool), 0
    queue: list[int] = []
    while True:
        while queue and not unused[queue[-1]]:
            queue.pop()
        if not queue:
            while following < count and not unused[following]:
                following += 1
            if following == count:
                return
            queue = [following]
        doc = queue.pop()
        unused[doc] = False
        if (yield doc) or not queue:
            queue = index.neighbours(doc, unused)[::-1].tolist()


def pack_shard(shard: int, doc_ids: list, ids: list[np.ndarray], rarity: np.ndarray, length: int = LENGTH) -> Iterator[tuple]:
    """Pieces of one shard as rows of ``pack_documents``."""
    sequence, used = shard << 32, 0
    visits = _visits(Index(ids, rarity), len(ids))
    doc = next(visits, None)
    while doc is not None:
        start, cut = 0, False
        while start < len(ids[doc]):
            piece = ids[doc][start : start + length - used]
            yield doc_ids[doc], start, len(piece), len(ids[doc]), sequence, used, piece.tobytes()
            start, used = start + len(piece), used + len(piece)
            if used == length:
                sequence, used, cut = sequence + 1, 0, True
        try:
            doc = visits.send(cut)
        except StopIteration:
            doc = None


def dealt_by_content(tokens: DataFrame, rarity: np.ndarray, docs: int, total: int) -> DataFrame:
    """``tokens`` with ``shard``: ranges of about ``SHARD_TOKENS`` in the order of ``places``."""
    shards = max(1, math.ceil(total / SHARD_TOKENS))
    if shards == 1:
        return tokens.withColumn("shard", F.lit(0).cast("long"))
    tie = F.xxhash64("doc_id", F.crc32("ids"))

    def placed(batch: pa.RecordBatch) -> np.ndarray:
        ids = [np.frombuffer(x, "<u4") for x in batch.column("ids").to_pylist()]
        return places(ids, batch.column("tie").to_numpy() & 0xFFFFFFFF, rarity, total / docs)

    def show(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            found = [x.tobytes() for x in placed(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("n_tokens")], ["place", "n_tokens"])

    tied = tokens.withColumn("tie", tie)
    share = min(1.0, BOUND_DOCS * shards / docs)
    some = tied.where(F.pmod(F.xxhash64("tie"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = sorted((bytes(row["place"]), row["n_tokens"]) for row in some.mapInArrow(show, "place binary, n_tokens long").collect())
    width = 4 * (PLACE_TERMS + 1)
    passed = np.cumsum([n for _, n in sample])
    cuts = np.searchsorted(passed, passed[-1] * np.arange(1, shards) / shards) if sample else []
    bounds = np.array([sample[k][0] for k in cuts], f"S{width}")

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            shard = np.searchsorted(bounds, placed(batch), side="right")
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("doc_id", "n_tokens", "ids")), pa.array(shard, pa.int64())], ["doc_id", "n_tokens", "ids", "shard"])

    return tied.mapInArrow(deal, "doc_id long, n_tokens long, ids binary, shard long")


def pack_documents(docs: DataFrame, model: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    ``start`` counts the document's ids before the piece, ``offset`` those of
    the sequence.  ``ids`` are little-endian unsigned 32-bit integers.  A null
    text holds ``end_id`` alone.  Rows that share a ``doc_id`` are packed each
    on its own.  Other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = workspace(spark, "packing")
    tokenized(docs, model, end_id).write.parquet(path)
    tokens = spark.read.parquet(path)
    total = tokens.agg(F.count("*").alias("docs"), F.sum("n_tokens").alias("tokens")).first()
    held = document_frequencies(tokens)
    rarity = np.zeros(max(held, default=0) + 1)
    rarity[list(held)] = [math.log(1 + (total["docs"] - n + 0.5) / (n + 0.5)) for n in held.values()]

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("n_tokens", "ascending")])
        ids = [np.frombuffer(x, "<u4") for x in table.column("ids").to_pylist()]
        rows = pack_shard(table.column("shard")[0].as_py(), table.column("doc_id").to_pylist(), ids, rarity, length)
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    dealt = dealt_by_content(tokens, rarity, total["docs"], total["tokens"] or 0)
    return dealt.groupBy("shard").applyInArrow(pack, _PIECE)


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the CRC-32 of their ids as ``ids_crc32`` in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def corpus_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack ``<root>/documents.parquet``; each piece with the checksum of its ids."""
    return piece_checksums(pack_documents(spark.read.parquet(table_path(root, "documents")), vocabulary("word_bpe_49k.json")))
