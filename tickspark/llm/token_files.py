"""Count documents and tokens in flat token files that have no index.

A token file is a run of fixed-width token ids in which an end-of-document id
follows each document.  Files are cut into blocks, the separators of each block
are found at once, and a prefix scan over the blocks joins the documents that
blocks have cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickspark.session import spread_groups

BLOCK_TOKENS = 1 << 20


def separators(data: bytes, separator: int, width: int) -> np.ndarray:
    """Places of the separator among the little-endian tokens in ``data``; a cut-off last token is left out."""
    return np.flatnonzero(np.frombuffer(data, f"<u{width}", len(data) // width) == separator)


def count_documents(spark: SparkSession, path: str, separator: int, width: int = 2,
                    block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Documents of all token files under ``path``: (file, document, start, n_tokens, ended).

    ``document`` counts from 0 in each file, ``start`` is the place of its
    first token, the separator isn't counted.  Two separators in a row enclose
    an empty document.  Tokens after the last separator are a document that
    has not ``ended``.  An empty file has no documents.

    In a file system that is mounted on all machines (``file:``), each task
    reads only the blocks it scans, so files can have any size.  Other stores
    are read with Spark's own file access, which loads whole files of up to
    2 GB.
    """
    size = block_tokens * width
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).filter("length > 0")
    mounted = all(f.startswith("file:") for f in files.inputFiles())
    blocks = files.select(F.col("path").alias("file"), *([] if mounted else ["content"]), F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("length") - 1) / size))).alias("block"))
    if mounted:
        blocks = spread_groups(blocks, "file", "block")
    else:
        blocks = blocks.select("file", "block", F.substring(
            "content", (F.col("block") * size + 1).cast("int"), F.lit(size)).alias("data"))

    def read(file: str, block: int) -> bytes:
        with open(file.removeprefix("file:"), "rb") as f:
            f.seek(block * size)
            return f.read(size)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (file, block) in enumerate(zip(batch["file"].to_pylist(), batch["block"].to_pylist())):
                data = read(file, block) if mounted else batch["data"][k].as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([file]), pa.array([block], pa.int64()), pa.array([len(data) // width], pa.int64()),
                    pa.array([separators(data, separator, width)], pa.list_(pa.int64()))],
                    names=["file", "block", "n", "ends"])

    found = blocks.mapInArrow(scan, "file string, block long, n long, ends array<long>")
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    base = F.col("block") * block_tokens
    # What each block must know of those before it: where the last separator was, and how many there were.
    scanned = found.select("file", "ends", base.alias("base"), F.coalesce(F.max(F.when(
        F.size("ends") > 0, base + F.element_at("ends", -1))).over(before), F.lit(-1)).alias("last"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("seen"),
        F.when(F.lead("block").over(order).isNull(), base + F.col("n")).alias("size"))
    ends = F.transform("ends", lambda e: e + F.col("base"))
    scanned = scanned.select("file", "seen", "last", "size", ends.alias("ends"))
    unended = F.when(F.col("size") > 1 + F.coalesce(F.try_element_at("ends", F.lit(-1)), F.col("last")),
                     F.array("size")).otherwise(F.array().cast("array<long>"))
    return scanned.select("file", "seen", "last", F.size("ends").alias("k"), F.concat("ends", unended).alias("ends")) \
        .select("*", F.posexplode("ends").alias("i", "end")).select(
        "file", (F.col("seen") + F.col("i")).alias("document"),
        (F.when(F.col("i") > 0, F.get("ends", F.col("i") - 1)).otherwise(F.col("last")) + 1).alias("start"),
        "end", (F.col("i") < F.col("k")).alias("ended")) \
        .select("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "ended")
