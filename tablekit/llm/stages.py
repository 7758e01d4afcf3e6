"""Stages of a corpus pipeline: functions of (spark, docs, root) on tables with the columns of ``documents``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.exact_dedup import drop_exact_duplicates
from tablekit.llm.language_id import fit_on_sample, with_known_language
from tablekit.llm.minhash_dedup import drop_near_duplicates
from tablekit.llm.mixing import mix_sources
from tablekit.llm.packing import pack_documents
from tablekit.llm.tokenizing import vocabulary


def with_other_columns(docs: DataFrame, used: Sequence[str], operate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operate`` on ``docs``, which needs the columns ``used``; all others travel in one column, so none of their names can clash."""
    others = [name for name in docs.columns if name not in used]
    if not others:
        return operate(docs).select(*docs.columns)
    found = operate(docs.select(*used, F.struct(*others).alias("others")))
    return found.select(*(F.col("others").getField(name).alias(name) if name in others else name for name in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any language (no text, no letter)."""
    model = fit_on_sample(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return with_known_language(docs, model)


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return with_other_columns(docs, ["doc_id", "text"], drop_exact_duplicates)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, which have 80 % of their runs of words in common."""
    return with_other_columns(docs, ["doc_id", "text"], lambda part: drop_near_duplicates(part, 80))


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that large sources weigh less; as much text comes out as went in."""
    return with_other_columns(docs, ["doc_id", "text", "source"], mix_sources)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into token sequences, each document beside its neighbours."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))
