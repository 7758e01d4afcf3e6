"""Quality rules for texts, with n-gram perplexity bands for each language.

Each language has two modified Kneser-Ney models, counted over all documents.

The model of words predicts each word from the one before it.  It has every
word and every pair of neighbours, so it grows with the corpus: Spark counts
the pairs, smooths the counts and joins the probabilities to the pairs of each
text.  A text's own pairs are left out of the counts that it is judged by.

The model of spelling predicts a word's characters from the three before them.
Characters are folded to 64 classes, so a language has at most 64^4 n-grams
whatever the corpus, and the model is small enough to send to every task.  It
is stored as sorted arrays of n-gram keys with a probability beside each key.

A document's perplexities are compared with those usual in its language: texts
of low perplexity repeat a few words, in those of high perplexity words are
garbled or out of order.  What is usual follows from the quartiles of all
documents of the language.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.arrays import SPACES, joined, slices, text_buffers, word_table, words as split_words
from tablekit.sources.tables import stage_copy, table_path, workspace

UNKNOWN = "und"
ORDER, CLASS_BITS = 4, 6
EDGE, END = 0, 63
SYMBOLS = b"#*$%&|<>"
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
# A band reaches this many interquartile ranges of log perplexity beyond the quartiles.
REACH = 4.0

_MASKS = [(1 << CLASS_BITS * n) - 1 for n in range(ORDER + 1)]
# Classes of characters: letters a-z, digits, other ASCII, and the rest by their code point.
_CLASSES = np.concatenate([np.full(128, 28), 29 + np.arange(128, 1 << 16) % 34])
_CLASSES[ord("0") : ord("9") + 1] = 27
_CLASSES[ord("a") : ord("z") + 1] = np.arange(1, 27)


def ngram_keys(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of the words' lower-case characters and their ends, and the first n-gram of each word (one more at the end)."""
    texts = [w.decode("utf-8", "replace").lower() for w in words]
    sizes = np.array([len(t) for t in texts], np.int64)
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.zeros(len(words) + 1, np.int64)
    np.cumsum(sizes + 1, out=first[1:])
    owner = np.repeat(np.arange(len(words)), sizes)
    pad = ORDER - 1
    line = np.zeros(first[-1] + pad * len(words), np.int64)
    line[np.arange(len(points)) + owner + pad * (owner + 1)] = _CLASSES[points & 0xFFFF]
    ends = first[1:] + pad * np.arange(1, len(words) + 1) - 1
    line[ends] = END
    keep = np.ones(len(line), bool)
    keep[(first[:-1] + pad * np.arange(len(words)))[:, None] + np.arange(pad)] = False
    keys = line.copy()
    for back in range(1, ORDER):
        keys[back:] |= line[:-back] << (CLASS_BITS * back)
    return keys[keep], first


def _language() -> Column:
    return F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")


def count_ngrams(docs: DataFrame) -> DataFrame:
    """(lang, key, count) of all n-grams of ``docs`` (text, lang); documents without a language count as one of their own."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            by_lang: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                by_lang[lang].update(text.split())
            for lang, words in by_lang.items():
                if words:
                    keys, first = ngram_keys(list(words))
                    found = np.bincount(keys, np.repeat(np.fromiter(words.values(), np.int64), np.diff(first)))
                    held = np.flatnonzero(found)
                    old = totals.get(lang, np.zeros((2, 0), np.int64))
                    both = np.concatenate([old, [held, found[held].astype(np.int64)]], 1)
                    both = both[:, np.argsort(both[0], kind="stable")]
                    new = np.flatnonzero(np.append(True, both[0, 1:] != both[0, :-1]))
                    totals[lang] = np.stack([both[0, new], np.add.reduceat(both[1], new)])
        for lang, (keys, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)], ["lang", "key", "count"])

    rows = docs.where("text IS NOT NULL").select(F.col("text").cast("binary").alias("text"), _language())
    return rows.mapInArrow(count, "lang string, key long, count long").groupBy("lang", "key").agg(F.sum("count").alias("count"))


class Smoothed:
    """Modified Kneser-Ney probabilities of one language, from its n-gram counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        grams = {ORDER: (keys[order], counts[order])}
        for n in range(ORDER - 1, 0, -1):  # lower orders count the distinct characters before them
            grams[n] = np.unique(grams[n + 1][0] & _MASKS[n], return_counts=True)
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for n in range(1, ORDER + 1):
            held, amounts = grams[n]
            ones, twos, threes, fours = ((amounts == k).sum() for k in (1, 2, 3, 4))
            share = ones / max(1, ones + 2 * twos)
            off = np.array([0, 1 - 2 * share * twos / max(1, ones), 2 - 3 * share * threes / max(1, twos), 3 - 4 * share * fours / max(1, threes)])
            off = np.clip(off, [0, 0.1, 0.1, 0.1], [0, 0.9, 1.5, 2])[np.minimum(amounts, 3)]
            context = held >> CLASS_BITS
            size = _MASKS[n - 1] + 1
            total = np.bincount(context, amounts, size)
            left = np.where(total > 0, np.bincount(context, off, size) / np.maximum(total, 1), 1.0)
            own = (amounts - off) / total[context] + left[context] * self.probability(held & _MASKS[n - 1], n - 1)
            self.tables.append((held, own, left))

    def probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of each key's last character behind the characters before it."""
        found = np.full(len(keys), 1 / (END + 1))
        for n, (held, own, left) in enumerate(self.tables[:order], 1):
            part = keys & _MASKS[n]
            place = np.minimum(np.searchsorted(held, part), len(held) - 1)
            found = np.where(held[place] == part, own[place], left[part >> CLASS_BITS] * found)
        return found


@dataclass
class LanguageModels:
    """A model for each language."""

    models: dict[str, Smoothed]
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def scores(self, words: list[bytes]) -> np.ndarray:
        """For each word its negative log probability in each language, and its number of characters with the end."""
        out = np.zeros((len(words), len(self.models) + 1), np.float32)
        if words:
            keys, first = ngram_keys(words)
            distinct, place = np.unique(keys, return_inverse=True)
            for k, model in enumerate(self.models.values()):
                out[:, k] = np.add.reduceat(-np.log(model.probability(distinct))[place], first[:-1])
            out[:, -1] = np.diff(first)
        return out


def train(docs: DataFrame) -> LanguageModels:
    """Count all documents and smooth the counts of each language."""
    found: dict[str, list] = defaultdict(list)
    for row in count_ngrams(docs).toLocalIterator():
        found[row["lang"]].append((row["key"], row["count"]))
    return LanguageModels({lang: Smoothed(*np.array(rows, np.int64).T) for lang, rows in sorted(found.items())})


def _text_name() -> Column:
    """Names a text and its language; equal texts have equal perplexities."""
    return F.xxhash64("text", _language()).alias("text_name")


def word_pairs(docs: DataFrame) -> DataFrame:
    """(text_name, lang, before, word, times): each pair of neighbouring words of each text of ``docs`` (text, lang).

    Words are 64-bit hashes, without regard to case and ASCII punctuation.  The
    first word of a text stands behind 0.
    """
    schema = "text_name long, lang string, before long, word long, times long"

    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            word, _, _, first = split_words(*text_buffers(batch.column("text")), plain=True)
            if len(word):
                sizes = np.diff(first)
                row = np.repeat(np.arange(len(sizes)), sizes)
                before = np.append(np.uint64(0), word[:-1])
                before[first[:-1][sizes > 0]] = 0
                _, place, times = np.unique(joined(joined(before, word), row.astype(np.uint64)), return_index=True, return_counts=True)
                names = batch.select(["text_name", "lang"]).take(pa.array(row[place]))
                yield pa.RecordBatch.from_arrays([*names.columns, *(pa.array(x) for x in (before[place].view(np.int64), word[place].view(np.int64), times))], schema.replace(" long", "").replace(" string", "").split(", "))

    rows = docs.where("text IS NOT NULL").select(_text_name(), F.col("text").cast("binary").alias("text"), _language())
    return rows.mapInArrow(pair, schema)


def _discount(counts: DataFrame, name: str) -> Callable[[Column], Column]:
    """What modified Kneser-Ney smoothing takes off a count, by how many of the counts ``name`` are 1, 2, 3 and 4."""
    ones, twos, threes, fours = counts.select(*(F.count_if(F.col(name) == k) for k in (1, 2, 3, 4))).first()
    share = ones / max(1, ones + 2 * twos)
    off = [1 - 2 * share * twos / max(1, ones), 2 - 3 * share * threes / max(1, twos), 3 - 4 * share * fours / max(1, threes)]
    one, two, more = (float(x) for x in np.clip(off, [0.1, 0.1, 0.1], [0.9, 1.5, 2]))
    return lambda n: F.when(n <= 0, 0.0).when(n == 1, one).when(n == 2, two).otherwise(more)


def word_perplexity(docs: DataFrame) -> DataFrame:
    """(text_name, log_word_perplexity) of every text of ``docs`` (text, lang) that has a word."""
    spark, pairs = docs.sparkSession, word_pairs(docs)
    counts = stage_copy(spark, pairs.groupBy("lang", "before", "word").agg(F.sum("times").alias("n")), workspace(spark, "word_pairs"))
    off = _discount(counts, "n")
    contexts = counts.groupBy("lang", "before").agg(F.sum("n").alias("total"), F.sum(off(F.col("n"))).alias("left"))
    # A word alone is as likely as the number of different words it follows.
    words = stage_copy(spark, counts.groupBy("lang", "word").agg(F.count("*").alias("follows")), workspace(spark, "words"))
    cut = _discount(words, "follows")(F.col("follows"))
    languages = words.groupBy("lang").agg(F.sum("follows").alias("all"), (F.sum(cut) / F.count("*")).alias("rest"))
    alone = words.join(F.broadcast(languages), "lang").select("lang", "word", ((F.col("follows") - cut + F.col("rest")) / F.col("all")).alias("alone"))
    model = counts.join(contexts, ["lang", "before"]).join(alone, ["lang", "word"])
    pair = F.xxhash64("lang", "before", "word").alias("pair")  # what is shuffled instead of the three
    model = model.select(pair, "n", "total", (F.col("left") / F.col("total") * F.col("alone")).alias("lower"))
    others = F.col("n") - F.col("times")
    surprise = -F.log((others - off(others)) / F.col("total") + F.col("lower"))
    found = pairs.select("text_name", pair, "times").join(model, "pair")
    return found.groupBy("text_name").agg((F.sum(F.col("times") * surprise) / F.sum("times")).alias("log_word_perplexity"))


def _repeats(words: list[bytes]) -> int:
    """Words in three-word windows that the text holds twice or more."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(runs)) == len(runs):
        return 0
    counts, covered, last = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if counts[run] > 1:
            covered += at + 3 - max(at, last)
            last = at + 3
    return covered


def measure(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Counts of every document, its language and its log perplexity there.

    A document whose language has no model takes the one of lowest perplexity.
    """
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, text_name long, band string, log_perplexity double"
    names = list(models.models)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(models.key, models.scores)
        for batch in slices(batches, "text"):
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            words = [text.split() for text in texts]
            sizes = np.array([len(x) for x in words])
            scores = np.zeros((len(texts), len(names) + 1))
            held = np.flatnonzero(sizes)
            if len(held):
                scores[held] = np.add.reduceat(table(words), (np.cumsum(sizes) - sizes)[held], dtype=np.float64)
            rows = []
            for doc_id, name, text, parts, lang, score in zip(
                *(batch.column(c).to_pylist() for c in ("doc_id", "text_name")), texts, words, batch.column("lang").to_pylist(), scores, strict=True
            ):
                lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
                inner = text.translate(None, SPACES)
                best = names.index(lang) if lang in names else int(score[:-1].argmin()) if names else None
                known = bool(parts) and best is not None
                rows.append((
                    doc_id, len(parts), len(inner.decode()), len(inner) - len(inner.translate(None, SYMBOLS)), len(lines) - len(set(lines)), _repeats(parts), name,
                    names[best] if known else None, float(score[best] / score[-1]) if known else None,
                ))
            kinds = [pa.int64()] * 7 + [pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], schema.replace(" long", "").replace(" string", "").replace(" double", "").split(", "))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_name(), F.col("text").cast("binary").alias("text"), _language())
    return rows.mapInArrow(describe, schema)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, perplexity and verdict of every document of ``docs`` (doc_id, text, lang).

    ``base_failed``: fewer than 50 words, or more than half of the words lie in
    repeated three-word windows.  ``kept``: not failed, the perplexity of spelling
    lies in the language's band from ``low`` to ``high``, and that of words is at
    most ``word_high``.  A null text is empty and fails, and a text of ASCII
    punctuation alone is not kept.  Documents without a language have models and
    a band of their own.  Rows that repeat an id are judged one by one.
    """
    spark = docs.sparkSession
    measured = measure(docs, train(docs)).join(word_perplexity(docs), "text_name", "left")
    measured = stage_copy(spark, measured, workspace(spark, "quality"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    q, w = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000), F.percentile_approx("log_word_perplexity", [0.5, 0.75], 10_000)
    reach = REACH * F.greatest(q[1] - q[0], F.lit(0.01))
    # Copies of a text make its words easy to predict, so only the upper half of the texts tells how far they spread.
    word_reach = 2 * REACH * F.greatest(w[1] - w[0], F.lit(0.01))
    bands = measured.where(~failed).groupBy("band").agg(F.exp(q[0] - reach).alias("low"), F.exp(q[1] + reach).alias("high"), F.exp(w[1] + word_reach).alias("word_high"))
    perplexity, of_words = F.exp("log_perplexity"), F.exp("log_word_perplexity")
    inside = F.coalesce((perplexity >= F.col("low")) & (perplexity <= F.col("high")) & (of_words <= F.col("word_high")), F.lit(False))
    # One row for each language, and the driver holds a model of each.
    return measured.join(F.broadcast(bands), "band", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & inside).alias("kept"),
        F.col("band").alias("language"), perplexity.alias("perplexity"), "low", "high", of_words.alias("word_perplexity"), "word_high",
    )


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """``judge_quality`` of ``<root>/documents.parquet``."""
    return judge_quality(spark.read.parquet(table_path(root, "documents")))
