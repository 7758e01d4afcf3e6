"""Language of documents and of their words by a linear-chain conditional random field.

A word is a run of letters; text without spaces is cut into short runs.  Each
word has features: the whole word, its affixes, its character n-grams and the
languages whose lexicon holds it.  Learned weights of these and learned
transitions between the languages of neighbouring words give each word's
probability of each language by forward-backward over the whole text, so that
texts that switch between languages are labelled word by word.  A document's
language is the one that most of its letters have.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.arrays import mix, slices, text_buffers
from tablekit.sources.tables import table_path

UNKNOWN = "und"
# The model is fitted on about this many labelled documents of each language; whole texts are used.
SAMPLE_DOCS = 250
LEXICON = 2_000
BUCKETS = 1 << 17
ROUNDS = 30
# Words of one training sequence, and of one stretch of a document within it.
SEQUENCE, STRETCH = 48, (3, 24)
# A run of letters is cut behind about so many bytes.
RUN_BYTES = 24
# Text whose features are computed at once; they take about a hundred times as much memory.
FEATURE_BYTES = 1 << 20
# Long texts are labelled in spans of so many words, each with so many of its neighbours; those further off have no influence left.
SPAN, CONTEXT = 1000, 32

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_EDGE = np.uint64(1)
_U = np.uint64


class Words:
    """The words of some lower-case texts and their hashed features."""

    def __init__(self, texts: Iterable[bytes | None]):
        texts = [(x or b"").decode("utf-8", "replace").lower() for x in texts]
        # Bytes beyond ASCII count as letters, so other signs there become spaces.
        signs = {ord(c): " " for c in set().union(*texts) if c >= "\x80" and not c.isalpha()}
        raw = [(x.translate(signs) if signs and not x.isascii() else x).encode() for x in texts]
        data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
        ends = np.cumsum([len(x) + 1 for x in raw], dtype=np.int64)
        letter = _LETTER[data]
        first = letter.copy()
        first[1:] &= ~letter[:-1]
        runs = np.flatnonzero(first)
        # Cut long runs at the first character behind each full stretch of bytes.
        heads = np.flatnonzero(letter & (data & 0xC0 != 0x80))
        run = np.searchsorted(runs, heads, side="right") - 1
        stretch = (heads - runs[run]) // RUN_BYTES if len(runs) else heads
        new = np.ones(len(heads), bool)
        new[1:] = (run[1:] != run[:-1]) | (stretch[1:] != stretch[:-1])
        self.starts = heads[new]
        at = np.flatnonzero(new)
        self.letters = np.diff(np.append(at, len(heads)))
        self.sizes = np.diff(np.append(0, np.searchsorted(self.starts, ends)))
        if not len(self.starts):
            self.names, self.flat, self.edges = np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(1, np.int64)
            return
        # Each word's bytes between two edges.
        inside = data[letter].astype(_U)
        lengths = np.diff(np.append(np.searchsorted(np.flatnonzero(letter), self.starts), len(inside)))
        self.edges = np.append(0, np.cumsum(lengths + 2))
        begin = self.edges[:-1]
        text = np.full(self.edges[-1] + 2, _EDGE)
        text[np.arange(len(inside)) + np.repeat(2 * np.arange(len(lengths)) + 1, lengths)] = inside
        grams = text[:-2] | text[1:-1] << _U(8) | text[2:] << _U(16)
        # The two last places of each word have no n-gram within it, and hold its prefix and suffix instead.
        place = np.arange(self.edges[-1]) - np.repeat(begin, lengths + 2)
        self.names = mix(np.add.reduceat(mix(text[:-2] << _U(16) | place.astype(_U)), begin))
        prefix = grams[begin] | text[np.minimum(begin + 3, self.edges[1:] - 1)] << _U(24) | _U(1 << 40)
        last = np.maximum(self.edges[1:] - 5, begin)
        suffix = grams[last] | text[last + 3] << _U(24) | _U(2 << 40)
        grams[self.edges[1:] - 2], grams[self.edges[1:] - 1] = prefix, suffix
        self.flat = (mix(grams) & _U(BUCKETS - 1)).astype(np.int64)


def marginals(scores: np.ndarray, sizes: np.ndarray, start: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once.

    ``scores``: log weights, a row for each word, of sequences that follow one
    another and hold ``sizes`` words.  Returns each word's probabilities, and
    the expected moves between labels summed over all sequences.
    """
    weights = np.exp(scores - scores.max(1, keepdims=True))
    order = np.argsort(-sizes, kind="stable")
    first, left = (np.cumsum(sizes) - sizes)[order], sizes[order]
    longest = int(left[0]) if len(left) else 0
    active = np.searchsorted(-left, -np.arange(longest), side="left")
    start, moves = np.exp(start), np.exp(moves)
    ahead, scale = np.empty_like(weights), np.ones(len(weights))
    state = None
    for t in range(longest):
        rows = first[: active[t]] + t
        state = (start if t == 0 else state[: active[t]] @ moves) * weights[rows]
        total = state.sum(1)
        state /= total[:, None]
        ahead[rows], scale[rows] = state, total
    out, expected = ahead, np.zeros_like(moves)
    behind = np.ones((len(left), len(moves)))
    for t in range(longest - 1, 0, -1):
        n = active[t]
        rows = first[:n] + t
        step = behind[:n] * weights[rows] / scale[rows][:, None]
        expected += ahead[rows - 1].T @ step
        behind[:n] = step @ moves.T
        out[rows - 1] *= behind[:n]
    return out / np.maximum(out.sum(1, keepdims=True), 1e-300), expected * moves


@dataclass
class Tagger:
    """A fitted model: languages, feature weights, start and transition weights, and the lexicons' words.

    ``lexicon`` has the sorted names of words, and ``listed`` a row for each
    that tells which languages list it.
    """

    languages: list[str]
    weights: np.ndarray
    start: np.ndarray
    moves: np.ndarray
    lexicon: np.ndarray
    listed: np.ndarray

    def own(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The feature that each whole word is, and the languages that list it."""
        place = np.minimum(np.searchsorted(self.lexicon, words.names), len(self.lexicon) - 1)
        return (words.names >> _U(20) & _U(BUCKETS - 1)).astype(np.int64), self.listed[place] * (self.lexicon[place] == words.names)[:, None]

    def scores(self, words: Words) -> np.ndarray:
        """Log weights of the languages for each word."""
        whole, listed = self.own(words)
        return np.add.reduceat(self.weights[words.flat], words.edges[:-1]) + self.weights[whole] + listed @ self.weights[BUCKETS:]


def _stretches(sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """All words in short stretches of their texts, in random order, so that neighbouring words switch languages."""
    cuts, at = [], 0
    for size in sizes.tolist():
        steps = np.cumsum(rng.integers(*STRETCH, size // STRETCH[0] + 1))
        cuts.append(at + np.append(0, steps[steps < size]))
        at += size
    cuts = np.concatenate(cuts)[: at or None]
    parts = np.split(np.arange(at), cuts[1:])
    return np.concatenate([parts[k] for k in rng.permutation(len(parts))])


def fit(texts: list[tuple[bytes, str]]) -> Tagger:
    """Fit a model to (text, language) pairs by gradient steps on the likelihood of the words' languages."""
    languages = sorted({lang for _, lang in texts})
    count = len(languages)
    words = Words(text for text, _ in texts)
    names, place, kind = np.unique(words.names, return_index=True, return_inverse=True)
    labels = np.repeat([languages.index(lang) for _, lang in texts], words.sizes).astype(np.int64)
    listed = np.zeros((len(names), count), np.float32)
    for k in range(count):
        often = np.bincount(kind[labels == k], minlength=len(names))
        common = np.argsort(-often, kind="stable")[:LEXICON]
        listed[common[often[common] > 0], k] = 1
    known = listed.any(1)
    model = Tagger(languages, np.zeros((BUCKETS + count, count), np.float32), np.zeros(count), np.zeros((count, count)), names[known], listed[known])
    if count < 2 or not len(names):
        model.lexicon, model.listed = np.zeros(1, _U), np.zeros((1, count), np.float32)
        return model
    order = _stretches(words.sizes, np.random.default_rng(11))
    order, labels = kind[order], labels[order]
    # Features of each distinct word once, with the whole word and its lexicons among them.
    length = np.diff(words.edges)[place]
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    whole = model.own(words)[0][place]
    of_lexicon = np.nonzero(listed)
    flat = np.concatenate([words.flat[np.repeat(words.edges[place], length) + within], whole, BUCKETS + of_lexicon[1]])
    owner = np.concatenate([np.repeat(np.arange(len(names)), length), np.arange(len(names)), of_lexicon[0]])
    sizes = np.diff(np.append(np.arange(0, len(order), SEQUENCE), len(order)))
    firsts = np.cumsum(sizes) - sizes
    truth = np.eye(count)[labels]
    inner = np.setdiff1d(np.arange(1, len(order)), firsts)
    seen = np.bincount(labels[inner - 1] * count + labels[inner], minlength=count * count).reshape(count, count)
    params = [model.weights, model.start, model.moves]
    first, second = [np.zeros(p.shape) for p in params], [np.zeros(p.shape) for p in params]
    for step in range(1, ROUNDS + 1):
        by_kind = np.stack([np.bincount(owner, model.weights[flat, k], len(names)) for k in range(count)], 1)
        found, expected = marginals(by_kind[order], sizes, model.start, model.moves)
        miss = truth - found
        miss_of_kind = np.stack([np.bincount(order, miss[:, k], len(names)) for k in range(count)], 1)
        gradients = [
            np.stack([np.bincount(flat, miss_of_kind[owner, k], len(model.weights)) for k in range(count)], 1) - 0.05 * model.weights,
            miss[firsts].sum(0),
            seen - expected,
        ]
        for p, g, m, v in zip(params, gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += (0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(p.dtype)
    return model


def fit_on_sample(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Tagger:
    """Fit on about ``sample_docs`` documents of each language of ``docs`` (doc_id, text, lang), chosen by a hash of id and text.

    The driver holds at most twice as many; equal rows beyond that are left out.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    place = F.pmod(F.xxhash64(F.lit(3), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for lang, count in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (place < sample_docs / count))
    rows = labelled.where(chosen).select(F.col("text").cast("binary").alias("text"), "lang", place.alias("place"))
    rows = rows.orderBy("place", "lang").limit(2 * sample_docs * len(counts) + 100).collect()
    return fit([(bytes(row["text"]), row["lang"]) for row in rows])


def _parts(texts: Iterable[bytes | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts in groups of about ``FEATURE_BYTES`` with their places; a longer text is cut between characters."""
    places, group, size = [], [], 0
    for k, text in enumerate(texts):
        text, at = text or b"", 0
        while True:
            end = at + FEATURE_BYTES
            while end < len(text) and text[end] & 0xC0 == 0x80:
                end += 1
            places.append(k)
            group.append(text[at:end])
            size, at = size + len(group[-1]), end
            if size >= FEATURE_BYTES:
                yield places, group
                places, group, size = [], [], 0
            if at >= len(text):
                break
    yield places, group


def label_words(model: Tagger, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's probabilities of the languages, its letters, and the number of words of each text."""
    sizes, scores, letters = np.zeros(len(texts), np.int64), [np.zeros((0, len(model.languages)))], [np.zeros(0, np.int64)]
    for places, group in _parts(texts):
        words = Words(group)
        np.add.at(sizes, places, words.sizes)
        if len(words.starts):
            scores.append(model.scores(words).astype(np.float64))
            letters.append(words.letters)
    scores, letters = np.concatenate(scores), np.concatenate(letters)
    last = np.cumsum(sizes)
    count = -(-sizes // SPAN)
    text = np.repeat(np.arange(len(sizes)), count)
    begin = (last - sizes)[text] + SPAN * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    end = np.minimum(begin + SPAN, last[text])
    low, high = np.maximum(begin - CONTEXT, (last - sizes)[text]), np.minimum(end + CONTEXT, last[text])
    length = high - low
    word = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length - low, length)
    found, _ = marginals(scores[word], length, model.start, model.moves)
    return found[(word >= np.repeat(begin, length)) & (word < np.repeat(end, length))], letters, sizes


def _predict(model: Tagger, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    data, offsets = text_buffers(texts)
    raw = data.tobytes()
    found, letters, sizes = label_words(model, [raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)])
    text = np.repeat(np.arange(len(sizes)), sizes)
    sums = np.stack([np.bincount(text, found[:, k] * letters, len(sizes)) for k in range(len(model.languages))], 1)
    total = np.bincount(text, letters, len(sizes))
    names = [model.languages[k] if n else UNKNOWN for k, n in zip(sums.argmax(1), total, strict=True)]
    return names, np.clip(sums.max(1) / np.maximum(total, 1), 0, 1)


def predict_languages(docs: DataFrame, model: Tagger) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of each row of ``docs``: the mean probability of that language over all letters.

    ``und`` with score 0 if a text is null or has no letter, or if nothing was
    learned.  Rows that repeat an id each get an answer.  Other columns are
    ignored, and an empty table gives no rows.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, scores = _predict(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    schema = docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double")
    return docs.select("doc_id", "text").mapInArrow(predict, schema)


def with_known_language(docs: DataFrame, model: Tagger) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has a language."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, _ = _predict(model, batch.column("text"))
            yield batch.filter(pa.array([name != UNKNOWN for name in names], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter, by a checksum of its id, and rows without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document of ``<root>/documents.parquet``, learned from those that are not held out."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = fit_on_sample(docs.where(~held_out()))
    return predict_languages(docs, model).select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "lang_pred", "score")
