"""Turn raw documents into token ids for training: five stages, each written before the next one reads it."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm import bpe, decontaminate, personal, quality, queries, simhash
from tickspark.session import checkpoint_dir
from tickspark.sources.tables import read_table


def _with_text(found: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    """The documents in ``row`` with a new text and its length, if they keep one, in the columns of ``docs``."""
    new = found.select(*[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return new


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; the others lose the lines that their host repeats everywhere."""
    judged = quality.judge(docs).filter("found.kept")
    return _with_text(judged, quality.without_lines(F.col("row.text"), F.col("found.lost_lines")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, of equal ones the first stored.

    Rows without an id stay only if their group has no id at all.  ``docs`` is
    read from Parquet, so that each row has a lasting place: its file and its
    position there.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("at"))
    name = "place"
    while name in docs.columns:
        name += "_"
    placed = docs.withColumn(name, place)
    groups = simhash.near_duplicates(placed, key=name)
    kept = groups.filter(F.col(name) == F.col("component_id")).select(name)
    return placed.join(kept, name, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more."""
    found = decontaminate.find_benchmark_windows(docs, read_table(spark, sf_dir, "benchmark"))
    return found.filter(~decontaminate.contaminated(F.col("found"))).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    found = personal.redact(docs, personal.fit(docs), carry=[c for c in docs.columns if c != "text"])
    return _with_text(found, F.col("found.text"), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the columns that describe it."""
    kept = [c for c in docs.columns if c != "text"]
    return bpe.encode(docs, queries.tokenizer_path(), carry=kept).select("row.*", "found.ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are kept as Parquet in the shared checkpoint folder."""
    if not checkpoint_dir(spark):
        raise ValueError("set a checkpoint folder: spark.checkpoint.dir or SparkContext.setCheckpointDir")
    docs, folder = read_table(spark, sf_dir, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
