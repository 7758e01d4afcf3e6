"""Find phrases whose words stand together far more often than their parts do.

Phrases of up to four words are counted by dynamic itemset counting.  The
corpus is dealt into shards that are scanned in a circle.  Words count from the
first scan on.  A longer phrase counts from the scan after both of its
subphrases (without its last and without its first word) have reached the
threshold, and stops after one full circle, so each count covers every shard
once.  Phrases of all lengths share the scans.

Counts are kept by name, a 64-bit hash of the language and the words.  Tasks
learn which phrases count from arrays of a fixed size: a phrase's slot holds
the scan from which on it is frequent.  Phrases that share a slot may be
counted without need, but a slot never changes once set, so this costs time
and never alters a count.  Each count keeps the first text that holds the
phrase, and a last scan of those texts alone spells out each frequent phrase once.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.arrays import folded_bytes, joined, mix, slices, text_buffers, words
from tablekit.sources.tables import balance_input, table_path, workspace, write_table

LONGEST = 4
LEAST_COUNT = 30
# A phrase is dropped where a longer one around it has this percentage of its occurrences.
ABSORBED = 80
BEST = 2000
SHARDS = 2
UNKNOWN = "und"
# Characters that end a phrase.
BREAKS = b".,;:!?\n\x0b\x0c\r"
# Slots for the phrases of one length; a power of two.
SLOTS = 1 << 22
# Text that is counted at once in a task.
SLICE_BYTES = 8 << 20

_TABLE, _BREAKS = folded_bytes(BREAKS), np.zeros(256, bool)
_BREAKS[list(BREAKS)] = True
_COUNTS = "name long, since int, n long, text_id long"
_SPELLED = "name long, lang string, phrase string, parts array<long>, whole long, a long"


class Phrases:
    """All phrases in a batch of texts: for each length, the name at each word and whether the phrase stays within its piece."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, offsets = text_buffers(batch.column("text"))
        hashes, self.starts, self.ends, first = words(self.data, offsets, table=_TABLE)
        langs = batch.column("lang").dictionary_encode()
        self.languages = langs.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(first))
        own = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.languages], np.uint64)
        # Words of one piece of one text have the same number.
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        piece = np.cumsum(_BREAKS[self.data])[self.starts] + self.text
        # All words of a language together count under its own name, like one more word.
        self.language_names = (own & ~np.uint64(3)).view(np.int64)
        word = mix(hashes ^ own[self.lang]) if len(hashes) else hashes
        key, self.names, self.whole = word, [], []
        for size in range(1, LONGEST + 1):
            if size > 1:
                key = joined(key[:-1], word[size - 1 :])
            # The last two bits tell the length.
            self.names.append((key & ~np.uint64(3) | np.uint64(size - 1)).view(np.int64))
            self.whole.append(piece[: len(key)] == piece[size - 1 :])

    def frequent_since(self, size: int, since: np.ndarray) -> np.ndarray:
        """The scan from which on each phrase of ``size`` words is frequent; 0 if it is not yet."""
        slots = since[size - 1]
        return slots[self.names[size - 1] >> 2 & (len(slots) - 1)].astype(np.int32)


def _packed(since: list[np.ndarray]) -> bytes:
    return zlib.compress(np.stack(since).tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(LONGEST, -1)


def _scan(texts: DataFrame, turn: int, shards: int, since: list[np.ndarray]) -> DataFrame:
    """Count the phrases of one shard that are active in scan number ``turn``: name, scan from which on they count, n, first text."""
    packed = _packed(since)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = _unpacked(packed)
        for batch in slices(batches, "text", SLICE_BYTES):
            found = Phrases(batch)
            text_ids = batch.column("text_id").to_numpy()
            if turn < shards:
                total = np.bincount(found.lang, minlength=len(found.languages))
                yield _counted(found.language_names, np.zeros(len(total), np.int32), total, np.zeros(len(total), np.int64))
            for size in range(1, LONGEST + 1):
                start = np.zeros(len(found.names[size - 1]), np.int32)
                active = found.whole[size - 1] & (turn < shards)
                if size > 1:
                    reached = found.frequent_since(size - 1, since)
                    start = np.maximum(reached[:-1], reached[1:])
                    active = found.whole[size - 1] & (np.minimum(reached[:-1], reached[1:]) > 0) & (start <= turn) & (turn < start + shards)
                places = np.flatnonzero(active)
                names, at, n = np.unique(found.names[size - 1][places], return_index=True, return_counts=True)
                if len(at):
                    # Words need no spelling.
                    yield _counted(names, start[places[at]], n, text_ids[found.text[places[at]]] if size > 1 else np.zeros(len(at), np.int64))

    return texts.mapInArrow(scan, _COUNTS)


def _counted(names: np.ndarray, since: np.ndarray, n: np.ndarray, text_ids: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(names), pa.array(since), pa.array(n, pa.int64()), pa.array(text_ids)], ["name", "since", "n", "text_id"])


def _note_frequent(frequent: DataFrame, since: list[np.ndarray], turn: int) -> bool:
    """Note in ``since`` the phrases of ``frequent`` (name); whether a longer phrase may now begin to count.

    At most one bit for each slot comes to the driver.
    """
    size = F.col("name").bitwiseAND(F.lit(3))
    slot = F.shiftright("name", 2).bitwiseAND(F.lit(len(since[0]) - 1)) + 1  # the functions below number bits from 1
    bits = frequent.groupBy(size.alias("size"), F.bitmap_bucket_number(slot).alias("bucket"))
    new = False
    for size, bucket, found in bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect():
        found = np.unpackbits(np.frombuffer(found, np.uint8), bitorder="little")
        part = since[size][(bucket - 1) * len(found) : bucket * len(found)]
        fresh = found[: len(part)].astype(bool) & (part == 0)
        part[fresh] = turn + 1
        new |= size < LONGEST - 1 and bool(fresh.any())
    return new


def _spell(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Spell out the phrases of two words or more in ``known`` (name, n, text_id), with the names of all phrases within them.

    ``parts`` lists those names by length, then by place; ``whole`` is the name
    under which the words of the language are counted.
    """
    longer = known.where(F.col("name").bitwiseAND(F.lit(3)) > 0)
    wanted = longer.groupBy("text_id").agg(F.collect_list(F.struct("name", "n")).alias("wanted"))

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found = Phrases(batch)
            langs = pa.array(found.languages, pa.string())
            wanted, amounts = (x.to_numpy() for x in batch.column("wanted").flatten().flatten())
            for size in range(2, LONGEST + 1):
                chosen = wanted & 3 == size - 1
                places = np.flatnonzero(found.whole[size - 1])
                held, at = np.unique(found.names[size - 1][places], return_index=True)
                names = wanted[chosen]
                if not len(names):
                    continue
                at = places[at[np.searchsorted(held, names)]]
                spans = zip(*(found.starts[at + k].tolist() for k in range(size)), strict=True)
                ends = zip(*(found.ends[at + k].tolist() for k in range(size)), strict=True)
                text = [b" ".join(found.data[a:b].tobytes() for a, b in zip(*x, strict=True)).lower() for x in zip(spans, ends, strict=True)]
                parts = np.stack([found.names[part - 1][at + k] for part in range(1, size) for k in range(size - part + 1)], 1)
                offsets = pa.array(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1])
                lang = found.lang[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names), langs.take(pa.array(lang)), pa.array(text, pa.binary()).cast(pa.string()),
                        pa.ListArray.from_arrays(offsets, pa.array(parts.ravel())), pa.array(found.language_names[lang]), pa.array(amounts[chosen]),
                    ],
                    ["name", "lang", "phrase", "parts", "whole", "a"],
                )

    return texts.join(wanted, "text_id").select("lang", "text", "wanted").mapInArrow(spell, _SPELLED)


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, shards: int = SHARDS, slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of one to four words that occur at least ``least`` times in a language.

    Returns two tables: (name, n), in which each language also has a row for all
    its words, and the longer phrases as ``_spell`` gives them.
    """
    spark, base = docs.sparkSession, workspace(docs.sparkSession, "phrases")
    (
        balance_input(docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text")))
        .where("text IS NOT NULL")
        .withColumn("text_id", F.monotonically_increasing_id()).withColumn("shard", F.col("text_id") % shards)
        .write.partitionBy("shard").option("compression", "zstd").parquet(f"{base}/texts")
    )
    texts = spark.read.schema("lang string, text binary, text_id long, shard int").parquet(f"{base}/texts")
    since = [np.zeros(slots, np.uint8) for _ in range(LONGEST)]
    changed, ended = -1, []
    unfinished = spark.createDataFrame([], _COUNTS)
    for turn in count():
        found = _scan(texts.where(F.col("shard") == turn % shards).drop("shard"), turn, shards, since)
        total = found.union(unfinished).groupBy("name", "since").agg(F.sum("n").alias("n"), F.min("text_id").alias("text_id"))
        over = F.col("since") + shards - 1 <= turn
        write_table(total.where(~over | (F.col("n") >= least)).select("name", "since", "n", "text_id"), f"{base}/counts/{turn}")
        counts = spark.read.schema(_COUNTS).parquet(f"{base}/counts/{turn}")
        unfinished = counts.where(~over)
        ended.append(counts.where(over).select("name", "n", "text_id"))
        if _note_frequent(counts.where(F.col("n") >= least), since, turn):
            changed = turn
        if turn - changed >= shards:
            break
    known = ended[0]
    for part in ended[1:]:
        known = known.union(part)
    write_table(_spell(texts.drop("shard"), known), f"{base}/spelled")
    return known.drop("text_id"), spark.read.schema(_SPELLED).parquet(f"{base}/spelled")


def mine_collocations(docs: DataFrame, least: int = LEAST_COUNT, absorbed: int = ABSORBED, best: int = BEST, shards: int = SHARDS) -> DataFrame:
    """The ``best`` phrases of each language in ``docs`` (lang, text), by how firmly their words stick together.

    Texts are read with A-Z as a-z; punctuation and line breaks end a phrase.
    A phrase that occurs ``a`` times and is cut into parts that occur ``l`` and
    ``r`` times scores floor(2000000 a / (l + r)) at its weakest cut, the first
    of equals.  Phrases that stand inside a longer one in ``absorbed`` percent
    of cases or more are left out.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    Null languages count as ``und``, null texts as empty, and repeated rows each
    time.  Other columns are ignored; an empty table gives no rows.
    """
    known, phrases = count_phrases(docs, least, shards)
    size = F.col("name").bitwiseAND(F.lit(3)) + 1
    # The parts begin with the single words, which no longer phrase absorbs.
    longer = phrases.where(size > 2).select(F.explode(F.slice("parts", size.cast("int") + 1, 99)).alias("name"), "a")
    big = lambda name: F.col(name).cast("decimal(20,0)")
    free = phrases.join(longer.groupBy("name").agg(F.max("a").alias("around")), "name", "left")
    free = free.where(F.col("around").isNull() | (big("around") * 100 < big("a") * absorbed))

    def cuts(size: int) -> Column:
        """Each place to cut a phrase, with the names of what lies before and behind it."""
        part = lambda length, place: F.col("parts")[sum(size - x + 1 for x in range(1, length)) + place]
        return F.array(*(F.struct(F.lit(k).alias("k"), part(k, 0).alias("left"), part(size - k, k).alias("right")) for k in range(1, size)))

    cut = free.select("name", "a", F.explode(F.when(size == 2, cuts(2)).when(size == 3, cuts(3)).otherwise(cuts(4))).alias("cut"))
    side = lambda name, n: known.select(F.col("name").alias(name), F.col("n").alias(n))
    found = (
        cut.select("name", "a", "cut.*").join(side("left", "l"), "left").join(side("right", "r"), "right")
        .withColumn("score", F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)"))
        .groupBy("name").agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest"))
        .join(phrases.select("name", "lang", "phrase", "whole", "a"), "name")
        .select("lang", "phrase", "whole", "a", "weakest.l", "weakest.r", "weakest.score")
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no language is sorted whole in one task.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return found.join(side("whole", "n"), "whole").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that stick together most in each language of the documents."""
    return mine_collocations(spark.read.parquet(table_path(root, "documents")))
