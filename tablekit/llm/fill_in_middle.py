"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut twice.  Its three parts, each behind a marker, come out as
prefix, suffix, middle or as suffix, prefix, middle.  Cuts are drawn in words
or in characters, texts are stored as UTF-8 bytes, and lengths are reported in
characters.  ``CharacterIndex`` converts between the two: it records only the
characters of more than one byte, so plain ASCII text costs nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.arrays import SPACES, slices, text_buffers
from tablekit.sources.tables import balance_input, table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
# Percentage of documents that are rearranged, and of these the percentage whose suffix comes first.
RATE, SUFFIX_FIRST = 50, 80

_SPACE = np.zeros(256, bool)
_SPACE[list(SPACES)] = True


class CharacterIndex:
    """Converts places in UTF-8 ``data`` between bytes and characters.

    Holds the place of each character of several bytes and how many bytes the
    characters up to there take beyond one each.
    """

    def __init__(self, data: np.ndarray):
        self.places = np.flatnonzero(data >= 0xC0)
        lead = data[self.places]
        self.excess = np.append(0, np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)))
        # The character number of each recorded character.
        self.numbers = self.places - self.excess[:-1]

    def characters(self, places: np.ndarray) -> np.ndarray:
        """How many characters lie before each byte; the byte must begin a character or end the data."""
        return places - self.excess[np.searchsorted(self.places, places)]

    def bytes(self, characters: np.ndarray) -> np.ndarray:
        """The first byte of each numbered character."""
        return characters + self.excess[np.searchsorted(self.numbers, characters)]


def word_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word ends, with the white space before it, and the first word of each row (one more at the end).

    White space at the end of a text is a unit of its own.
    """
    space = _SPACE[data]
    ends = ~space
    ends[:-1] &= space[1:]
    ends[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    places = np.flatnonzero(ends)
    return places + 1, np.searchsorted(places, offsets)


def fill_in_middle(docs: DataFrame, by: str = "word", seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Rearrange ``rate`` percent of the documents (doc_id, text), cut between words or characters.

    Returns doc_id, n (units in the text), form, prefix_chars, middle_chars and
    output.  ``form`` is ``spm`` (suffix first), ``psm`` (prefix first) or
    ``plain``, whose text is unchanged and whose two lengths are null.  Texts
    that are null, empty or hold a marker are plain; null becomes empty.

    The draw depends on ``seed`` and ``doc_id`` alone, so repeated ids are cut
    at the same draw, and a null id draws like an empty one.  A part may be
    empty.  Other columns are ignored, and an empty table gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_buffers(batch.column("text"))
            index = CharacterIndex(data)
            h = [batch.column(f"h{k}").to_numpy() for k in range(1, 5)]
            if by == "word":
                ends, first = word_ends(data, offsets)
            else:
                first = index.characters(offsets)
            count = np.diff(first)
            cuts = np.sort([h[0] % (count + 1), h[1] % (count + 1)], axis=0)
            if by == "word":
                # Without a word before the cut, it lies where the row begins.
                places = [np.where(c > 0, np.append(ends, 0)[first[:-1] + c - 1], offsets[:-1]) for c in cuts]
            else:
                places = [index.bytes(first[:-1] + c) for c in cuts]
            at = [index.characters(x) for x in (offsets[:-1], *places)]
            raw, output, form = data.tobytes(), [], []
            for k, (a, b, c, d) in enumerate(zip(offsets[:-1].tolist(), *(x.tolist() for x in places), offsets[1:].tolist(), strict=True)):
                text = raw[a:d]
                if a == d or h[2][k] % 100 >= rate or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    form.append("plain")
                    output.append(text)
                    continue
                form.append("spm" if h[3][k] % 100 < suffix_first else "psm")
                parts = [PREFIX.encode() + raw[a:b], SUFFIX.encode() + raw[c:d]]
                output.append(b"".join([*(parts[::-1] if form[-1] == "spm" else parts), MIDDLE.encode(), raw[b:c]]))
            plain = np.array([x == "plain" for x in form], bool)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(count, pa.int64()),
                    pa.array(form, pa.string()),
                    pa.array(at[1] - at[0], pa.int64(), mask=plain),
                    pa.array(at[2] - at[1], pa.int64(), mask=plain),
                    pa.array(output, pa.binary()),
                ],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    texts = balance_input(docs.select("doc_id", F.col("text").cast("binary").alias("text"), *draws))
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    return texts.mapInArrow(rearrange, schema).withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""

    def part(mark: str) -> Column:
        text = F.split_part(output, F.lit(mark), F.lit(2))
        for end in (PREFIX, SUFFIX, MIDDLE):
            text = F.split_part(text, F.lit(end), F.lit(1))
        return text

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))


def corpus_middles(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange all documents by words and restore them; returns digests of both texts in place of the texts."""
    found = fill_in_middle(spark.read.parquet(table_path(root, "documents")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        *found.columns[:-1],
        digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
