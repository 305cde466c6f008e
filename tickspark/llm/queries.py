"""Corpus preparation jobs over a folder of tables, each of the form ``job(spark, base)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm import bpe, chat, decontaminate, jaccard, language, packing, personal, quality, simhash
from tickspark.sources.tables import read_table

SHARDS = 8


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the labelled documents.

    ``held_out`` marks the quarter that no training saw; ``accepted`` tells
    whether the score reaches the calibrated threshold.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = language.identify(docs, language.fit(docs.filter(~held)), carry=["doc_id"])
    return found.select("row.doc_id", "found").withColumn("held_out", held).select(
        "doc_id", "held_out", "found.lang_pred", "found.score", "found.accepted")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is taken from benchmark items, and from which."""
    found = decontaminate.find_benchmark_windows(read_table(spark, base, "documents"),
                                                 read_table(spark, base, "benchmark"), carry=["doc_id"])
    return found.select("row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        decontaminate.items_digest(F.col("found.items")).alias("items_sha256"),
                        decontaminate.contaminated(F.col("found")).alias("contaminated"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Put all documents into eight shards of near equal bytes; equal texts share a shard."""
    placed = packing.shard_documents(read_table(spark, base, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    found = quality.judge(read_table(spark, base, "documents"), carry=["doc_id"])
    return found.select("row.doc_id", *[f"found.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format all conversations and read turns and loss mask back from the output."""
    done = chat.format_conversations(chat.replies_in_order(rows)).select(
        F.col("conversation").alias("conv_id"), chat.formatted(F.col("segments")).alias("whole"),
        chat.learned_text(F.col("segments")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.withColumn("turns", chat.read_turns(F.col("whole"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("whole").cast("long").alias("formatted_chars"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates that it belongs to."""
    return simhash.near_duplicates(read_table(spark, base, "documents"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document, found by rules and by a tagger trained on labelled spans."""
    docs = read_table(spark, base, "documents")
    found = personal.find_personal_data(docs, personal.fit(docs), carry=["doc_id"])
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("row.doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(personal.KINDS)],
                        F.sha2(personal.written(F.col("found.base")), 256).alias("base_sha256"),
                        personal.written(F.col("found.spans")).alias("spans"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode the ids again."""
    path = tokenizer_path()
    ids = bpe.encode(read_table(spark, base, "documents"), path, carry=["doc_id"]).select("row.doc_id", "found.ids")
    counted = ids.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return bpe.decode(counted, path, carry=["doc_id", "n_tokens", "ids_sha256"]).select(
        "row.*", F.sha2("found.decoded", 256).alias("decoded_sha256"))


def overlapping_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by nine tenths or more."""
    return jaccard.overlapping_documents(read_table(spark, base, "documents"), words=3, percent=90)
