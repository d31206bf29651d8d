"""Preparation of a corpus for training: documents in, token ids out.

Every stage takes (spark, docs, folder of tables) and returns documents with the same columns; the last
one returns token ids. The documents between two stages are written and read again, so that a
failed stage starts from a finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm import bpe_automaton, mixing, near_dedup, quality_rules, substring_dedup
from pulseframe.llm.storage import documents, stored


def keep_good_form(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality_rules.judge(docs).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates (five-word shingles, 0.8)."""
    return near_dedup.keep_first(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of 20 words that also start earlier in the corpus."""
    return substring_dedup.cut_repeated_spans(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as a mix with source weights 1, 2, 3 does."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, as little-endian 32-bit integers."""
    return bpe_automaton.encode(docs)


STAGES = [
    ("quality rules", keep_good_form),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in a folder of tables."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
