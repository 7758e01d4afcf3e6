"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct runs of five words.  Documents with
equal sets form a class from the start.  Each class gets a MinHash signature;
bands of full minima propose candidates, and of every minimum only the low
bits are kept, packed into a signature of a few words.  The share of equal
low bits, corrected for chance, estimates the similarity of candidates, and
the full sets of those near the threshold or above it decide.

A band bucket never emits its pairs.  Each member is compared with the
bucket's first member only.  Where members of one bucket are still in
different components after that, their full sets are compared across these
components in blocks of bounded size, and one link joins two components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.arrays import mix, slices, text_buffers, windows, words
from tablekit.llm.components import connected
from tablekit.sources.tables import stage_copy, table_path, workspace

SHINGLE = 5
# Bands of four minima, as many as it takes for a pair at the threshold to share none with a probability of 4e-7.
BAND_ROWS, MISSED = 4, 4e-7
LOW_BITS = 2
# Two documents are near copies if their sets have this share of their union in common.
PERCENT = 85
# Estimates this far below the threshold still go to the exact comparison: five standard errors and more.
SLACK = 0.3
# Shingles of a bucket's members that one task compares with as many others; a longer document comes alone.
BLOCK = 100_000

_U = np.uint64


def band_count(percent: int) -> int:
    """Bands that a threshold takes: 20 at 85 %, 28 at 80 %."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _signature_words(bands: int) -> int:
    return -(-bands * BAND_ROWS * LOW_BITS // 64)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in order, and the first of each text (one more at the end)."""
    data, offsets = text_buffers(column)
    hashes, _, _, first = words(data, offsets, fold=True)
    sizes = np.diff(first)
    shingles, count = windows(hashes, SHINGLE), np.maximum(sizes - SHINGLE + 1, 0)
    text = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + first[text]
    values = shingles[place] if len(place) else np.zeros(0, np.uint64)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    whole = [windows(hashes[first[k] : first[k + 1]], int(sizes[k]), salt=int(sizes[k]))[0] for k in short]
    text, values = np.append(text, short), np.append(values, np.array(whole, np.uint64))
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.append(True, (text[1:] != text[:-1]) | (values[1:] != values[:-1])) if len(text) else np.zeros(0, bool)
    text, values = text[new], values[new]
    return values, np.searchsorted(text, np.arange(len(sizes) + 1))


def _signatures(values: np.ndarray, first: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each non-empty set: a 128-bit name, the keys of its ``count`` bands, and its packed low bits."""
    seeds = mix(np.arange(1, count * BAND_ROWS + 1, dtype=np.uint64) * _U(0x9E3779B97F4A7C15)) | _U(1)
    held = np.flatnonzero(np.diff(first))
    starts = first[held]
    minima = np.empty((len(held), len(seeds)), np.uint64)
    for k, seed in enumerate(seeds):
        turned = (values ^ (values >> _U(29))) * seed
        minima[:, k] = np.minimum.reduceat(turned ^ (turned >> _U(32)), starts)
    minima = mix(minima)
    names = np.stack([np.add.reduceat(mix(values + _U(k)), starts) for k in (1, 2)], 1)
    bands = np.zeros((len(held), count), np.uint64)
    for row in range(BAND_ROWS):
        bands = mix(bands * _U(31) + minima[:, row::BAND_ROWS] + np.arange(count, dtype=np.uint64))
    packed = np.zeros((len(held), _signature_words(count)), np.uint64)
    for k in range(len(seeds)):
        word, shift = divmod(k * LOW_BITS, 64)
        packed[:, word] |= (minima[:, k] & _U((1 << LOW_BITS) - 1)) << _U(shift)
    return names, bands, packed


def features(docs: DataFrame, count: int) -> DataFrame:
    """(doc_id, n_shingles, name, bands, bits) of each document, with ``count`` bands; empty sets have no name."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = shingle_sets(batch.column("text"))
            sizes = np.diff(first)
            held = np.flatnonzero(sizes)
            names, bands, packed = _signatures(values, first, count) if len(held) else (np.zeros((0, 2), np.uint64),) * 3
            place = np.full(len(sizes), -1)
            place[held] = np.arange(len(held))
            pick = pa.array(place, mask=place < 0)
            lists = lambda x, width: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel().view(np.int64)), width).cast(pa.list_(pa.int64())).take(pick)
            name = pa.array([x.tobytes() for x in names], pa.binary()).take(pick)
            if not len(held):
                empty = pa.nulls(len(sizes), pa.list_(pa.int64()))
                columns = [name, empty, empty]
            else:
                columns = [name, lists(bands, count), lists(packed, _signature_words(count))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *columns], ["doc_id", "n_shingles", "name", "bands", "bits"])

    schema = "doc_id long, n_shingles long, name binary, bands array<long>, bits array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(describe, schema)


def estimated_similarity(a: Column, b: Column, count: int) -> Column:
    """Share of equal minima of ``count`` bands from packed low bits: equal low bits less those that agree by chance."""
    total = count * BAND_ROWS
    even = 0x5555555555555555

    def unequal(k: int) -> Column:
        differ = a[k].bitwiseXOR(b[k])
        return F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(even)))

    equal = 1 - sum((unequal(k) for k in range(1, _signature_words(count))), unequal(0)) / F.lit(float(total))
    chance = 2.0**-LOW_BITS
    return (equal - chance) / (1 - chance)


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Of ``pairs`` (a, b) those whose full sets are similar enough."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_b", 1 << 20):
            (left, left_first), (right, right_first) = shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))
            kept = []
            for k in range(batch.num_rows):
                x, y = left[left_first[k] : left_first[k + 1]], right[right_first[k] : right_first[k + 1]]
                common = len(x) + len(y) - len(np.union1d(x, y))
                kept.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    a, b = (texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _sets(texts: DataFrame) -> DataFrame:
    """(id, shingles): the distinct shingle hashes of each text as 64-bit integers."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = shingle_sets(batch.column("text"))
            sets = [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["id", "shingles"])

    return texts.select("doc_id", "text").mapInArrow(describe, "id long, shingles binary")


def joining_links(ids: np.ndarray, component: np.ndarray, sets: list[bytes], left: np.ndarray, right: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between the documents marked ``left`` and those marked ``right`` that join different components.

    A link that would join what earlier ones have joined is left out, so there are fewer links than components.
    """
    component, sizes = component.copy(), np.array([len(x) // 8 for x in sets])
    _, kind = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    holders = np.repeat(np.arange(len(ids)), sizes)[np.argsort(kind, kind="stable")]
    start, first = np.append(0, np.cumsum(np.bincount(kind))), np.append(0, np.cumsum(sizes))
    links = []
    for k in np.flatnonzero(left):
        others = right & (component != component[k])
        if not others.any():
            continue
        own = kind[first[k] : first[k + 1]]
        count = start[own + 1] - start[own]
        place = np.arange(count.sum()) + np.repeat(start[own] - np.cumsum(count) + count, count)
        common = np.bincount(holders[place], minlength=len(ids))
        for other in np.flatnonzero(others & (100 * common >= percent * (sizes + sizes[k] - common))):
            if component[other] != component[k]:
                links.append((int(ids[k]), int(ids[other])))
                component[component == component[other]] = component[k]
    return links


def _across(members: DataFrame, texts: DataFrame, folder: str, percent: int) -> DataFrame:
    """Links across components within each bucket, from ``members`` (band, key, id, n, component).

    The members of an unsettled bucket are dealt to blocks; each pair of blocks
    is a group of its own, so no group holds more than two blocks.
    """
    bucket = ["band", "key"]
    unsettled = members.groupBy(*bucket).agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n").alias("shingles")).where("low < high")
    blocks = F.ceil(F.col("shingles") / BLOCK).cast("int")
    dealt = stage_copy(members.sparkSession, members.join(unsettled.select(*bucket, blocks.alias("blocks")), bucket), f"{folder}/unsettled")
    held = dealt.select(F.col("id").alias("doc_id")).distinct()
    sets = _sets(texts.join(held, "doc_id", "left_semi"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).join(sets, "id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.withColumn("other", other).select(
        *bucket, F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "id", "component", "shingles"
    )

    def compare(table: pa.Table) -> pa.Table:
        block = table.column("block").to_numpy()
        left, right = (block == table.column(side)[0].as_py() for side in ("first", "second"))
        links = joining_links(table.column("id").to_numpy(), table.column("component").to_numpy(), table.column("shingles").to_pylist(), left, right, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return dealt.groupBy(*bucket, "first", "second").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Every document with its group of near copies: (doc_id, n_shingles, component_id, kept).

    Texts count with A-Z as a-z and split at ASCII white space.  A text with
    fewer than five words is one shingle; one without words (or null) has none
    and is a group of its own.  Documents are linked if their sets have ``percent``
    of their union in common, and ``component_id`` is the smallest id that links
    reach.  Rows with a null id are listed, each kept by itself.  Rows that
    share an id count as one document if their texts have equal sets, else
    links of either hold for the id.
    """
    spark, folder, count = docs.sparkSession, workspace(docs.sparkSession, "near-copies"), band_count(percent)
    described = stage_copy(spark, features(docs, count), f"{folder}/features")
    named = described.where("name IS NOT NULL AND doc_id IS NOT NULL")
    # One member stands for all documents with the same set.
    classes = stage_copy(spark, named.groupBy("name").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n")), f"{folder}/classes")
    members = named.join(classes.select("name", F.col("id").alias("doc_id")), ["name", "doc_id"], "left_semi").dropDuplicates(["name"])
    banded = members.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bits", F.posexplode("bands").alias("band", "key"))
    leaders = banded.groupBy("band", "key").agg(F.min("id").alias("leader"), F.count("*").alias("members")).where("members > 1")
    shared = stage_copy(spark, banded.join(leaders.select("band", "key", "leader"), ["band", "key"]), f"{folder}/buckets")
    heads = members.select(F.col("doc_id").alias("leader"), F.col("bits").alias("leader_bits"), F.col("n_shingles").alias("leader_n"))
    pairs = (
        shared.where("id != leader")
        .select("leader", "id", "bits", "n")
        .dropDuplicates(["leader", "id"])
        .join(heads, "leader")
        .where(estimated_similarity(F.col("bits"), F.col("leader_bits"), count) >= percent / 100 - SLACK)
        .where(100 * F.least("n", "leader_n") >= percent * F.greatest("n", "leader_n"))
        .select(F.col("leader").alias("a"), F.col("id").alias("b"))
    )
    held = shared.select(F.col("id").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(held, "doc_id", "left_semi")
    texts = stage_copy(spark, texts, f"{folder}/texts")
    links = stage_copy(spark, _linked(pairs, texts, percent), f"{folder}/links")
    found = connected(links, f"{folder}/components")
    component = F.coalesce("component", F.col("id")).alias("component")
    placed = shared.join(found, "id", "left").select("band", "key", "id", "n", component)
    more = stage_copy(spark, _across(placed, texts, folder, percent), f"{folder}/more-links")
    same_set = named.join(classes.select("name", F.col("id").alias("a")), "name").select("a", F.col("doc_id").alias("b")).where("a != b")
    groups = connected(links.unionByName(more).unionByName(same_set), f"{folder}/groups")
    group = F.coalesce("component", F.col("doc_id"))
    return (
        described.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", group.alias("component_id"), group.eqNullSafe(F.col("doc_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies, that of the smallest ``doc_id``, in all its columns.

    Rows are told apart by id and text, so a text never goes because another
    one has its id.  A null id counts as larger than any other.
    """
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), percent).select(F.col("doc_id").alias("_row"), "component_id")
    ids = docs.select("doc_id", row.alias("_row")).groupBy("_row").agg(F.min("doc_id").alias("doc_id"))
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("smallest")
    keep = groups.join(ids, "_row").groupBy("component_id").agg(smallest).select("smallest._row")
    return docs.withColumn("_row", row).join(keep, "_row", "left_semi").select(*docs.columns)


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """``near_duplicates`` of ``<root>/documents.parquet``."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
