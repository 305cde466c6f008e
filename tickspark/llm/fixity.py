"""Fixity audit of web archives: hash trees over the records of two replicas, compared from the roots down."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BYTES = 1 << 18
FANOUT = 16


def warc_records(pages: DataFrame, per_file: int = 1000, page: str = "page_id", url: str = "url",
                 html: str = "html") -> DataFrame:
    """Index of the pages' WARC response records: (file, offset, record_id, hash).

    Consecutive ids share an archive file; records follow each other in the
    order of their ids.  Null urls and pages count as empty.  Records are
    hashed (SHA-256) where they are read, so that only the index is shuffled.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    payload = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(F.col(url), F.lit("")),
                       F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body,
                       F.lit("\r\n\r\n"))
    rows = pages.select(F.floor(F.coalesce(F.col(page), F.lit(0)) / per_file).alias("file"), F.col(page).alias(
        "record_id"), F.octet_length(payload).alias("size"), F.sha2(payload.cast("binary"), 256).alias("hash"))
    before = Window.partitionBy("file").orderBy("record_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"), "record_id", "hash")


@dataclass
class HashTree:
    """Record hashes, and for each level from the leaves up the hashes of its nodes (file, node, hash)."""

    records: DataFrame
    levels: list[DataFrame]


def hash_tree(records: DataFrame, height: int) -> HashTree:
    """Tree over the records of each file.

    Leaves hash the records that start in an offset range of ``RANGE_BYTES``,
    in order; a node hashes up to ``FANOUT`` neighbours below.  Each level is
    kept and built from the one below.
    """
    hashes = records.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES))
    together = lambda *parts: F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct(*parts)))), 256).alias("hash")
    level = hashes.groupBy("file", "node").agg(together("offset", "hash")).checkpoint()
    levels = [level]
    for _ in range(height):
        level = level.groupBy("file", F.floor(F.col("node") / FANOUT).alias("node")).agg(together(
            F.col("node").alias("below"), "hash")).checkpoint()
        levels.append(level)
    return HashTree(hashes, levels)


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    a, b = a.withColumnRenamed("hash", "expected"), b.withColumnRenamed("hash", "found")
    return a.join(b, keys, "full").filter(~F.col("expected").eqNullSafe(F.col("found")))


def _unmatched(records: DataFrame, others: DataFrame) -> DataFrame:
    """Records without an equal one, wherever it stands in the file; the rest are numbered within their id."""
    same = ["file", "name", "hash", "copy"]
    within = Window.partitionBy("file", "name").orderBy("offset")
    return records.join(others.select(*same), same, "left_anti").withColumn("nth", F.row_number().over(within))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs: (file, offset, record_id, status, expected, found).

    ``status`` is changed, missing or added; ``offset`` is that in the
    original, or in the replica for added records.  Both tables have file,
    offset, record_id and hash.  The roots of all files are compared first,
    then only the nodes below those that differ, down to the records.  A
    record that was lost or has another length moves those after it, so
    records of differing ranges are matched by id and hash: one that only
    moved is no difference.  Repeated ids are matched copy by copy, and null
    ids count as one id.  Equal replicas give no rows.
    """
    original, replica = original.checkpoint(), replica.checkpoint()
    top = max(t.agg(F.max("offset")).first()[0] or 0 for t in (original, replica)) // RANGE_BYTES
    height = 0
    while FANOUT ** height <= top:
        height += 1
    a, b = hash_tree(original, height), hash_tree(replica, height)
    suspects = _differing(a.levels[-1], b.levels[-1], ["file", "node"]).select("file", "node")
    for left, right in zip(a.levels[-2::-1], b.levels[-2::-1]):
        wanted = suspects.withColumnRenamed("node", "above")
        below = [t.withColumn("above", F.floor(F.col("node") / FANOUT)).join(wanted, ["file", "above"], "left_semi")
                 .select("file", "node", "hash") for t in (left, right)]
        suspects = _differing(*below, ["file", "node"]).select("file", "node")
    copies = Window.partitionBy("file", "name", "hash").orderBy("offset")
    left, right = (t.records.join(suspects, ["file", "node"], "left_semi")
                   .withColumn("name", F.to_json(F.struct("record_id")))
                   .withColumn("copy", F.row_number().over(copies)).checkpoint() for t in (a, b))
    only = [_unmatched(x, y).select("file", "name", "nth", F.struct("offset", "record_id").alias(f"at{k}"), "hash")
            for k, (x, y) in enumerate([(left, right), (right, left)])]
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return _differing(*only, ["file", "name", "nth"]).withColumn("at", F.coalesce("at0", "at1")).select(
        "file", "at.offset", "at.record_id", status.alias("status"), "expected", "found")
