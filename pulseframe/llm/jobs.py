"""Runnable corpus jobs: each applies one operator to a folder of tables and returns a report of its results.

Reports name documents by id and texts by digest, so that runs can be compared without moving text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm import (
    bpe_automaton,
    conversation_repair,
    fingerprints,
    language_id,
    license_scan,
    mixing,
    near_dedup,
    packing,
    page_text,
    quality_rules,
    substring_dedup,
    token_records,
    whitening,
)
from pulseframe.llm.storage import documents
from pulseframe.sources.tables import new_run_folder, table_location


def substring_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because a run of 20 words started earlier in the corpus."""
    kept = substring_dedup.remove_repeated_spans(documents(spark, folder), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, and how alike they are."""
    return fingerprints.compare_with_next(documents(spark, folder))


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes from each document."""
    docs = documents(spark, folder)
    sizes = docs.select(F.col("doc_id").alias("doc"), "source", mixing.count_words(F.col("text")).alias("size"))
    return mixing.mix_sources(sizes).withColumnRenamed("doc", "doc_id").drop("source")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form features of each document and whether the quality rules keep it."""
    return quality_rules.judge(documents(spark, folder).select("doc_id", "text", "lang")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = page_text.page_texts(spark.read.parquet(table_location(folder, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that has not seen the third of them that is held out."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def bpe_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of each document."""
    decoded = bpe_automaton.decode(bpe_automaton.encode(documents(spark, folder)))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a known licence or hold a known licence notice."""
    return license_scan.find_licenses(documents(spark, folder))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(documents(spark, folder), shingle_words=3, threshold=0.85)


def token_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token record files, then read every record back through the index."""
    records = new_run_folder(spark, "token-records")
    index = token_records.write_records(documents(spark, folder), records)
    read = token_records.read_records(token_records.with_starts(index), records)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation, its cheapest repair, and a digest of the repaired text."""
    found, turns = conversation_repair.repair(conversations)
    texts = conversation_repair.digests(turns).withColumnRenamed("conv_id", "own")
    sha256 = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return found.join(texts, F.col("conv_id").eqNullSafe(F.col("own")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", sha256
    )


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    pieces = packing.token_pieces(documents(spark, folder))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of every embedding, in fixed-point numbers of 1/1024, on eight principal components."""
    rows = spark.read.parquet(table_location(folder, "embeddings"))
    return whitening.whiten(whitening.fixed_point(rows.select("vec_id", "embedding")), components=8)
