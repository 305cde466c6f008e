"""SimHash fingerprints and the groups of documents whose fingerprints are close.

Two fingerprints that differ in at most d of 64 bits, cut into b blocks, agree
in at least b - d whole blocks.  Each fingerprint is therefore filed under every
choice of b - d blocks; only fingerprints filed under the same bits are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from tickspark.llm.components import connect
from tickspark.llm.rows import annotate

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 6
CHUNK = 2048
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_FOUND = T.StructType([T.StructField("fingerprint", T.LongType())])


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lowered, ASCII white space separates words, repeated shingles
    count each time.  A bit is set if it is set in over half of the hashes.
    """
    w = (text or b"").translate(_LOWER).split()
    if not w:
        return 0
    grams = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), grams), "<u8", max(1, len(w) - words + 1))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS,
                 carry: list[str] | None = None) -> DataFrame:
    """The fingerprint of every whole text as a signed 64-bit number: ``found.fingerprint`` beside ``row``."""
    def annotator():
        return lambda texts: {"fingerprint": np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)}
    return annotate(docs, text, annotator, _FOUND, carry=carry)


def block_masks(blocks: int, distance: int) -> list[int]:
    """Masks over every choice of ``blocks - distance`` of the 64 bits' blocks, as signed numbers."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [(m ^ 1 << 63) - (1 << 63) for m in map(sum, combinations(parts, blocks - distance))]


def close_pairs(prints: DataFrame, distance: int = MAX_BITS, blocks: int = BLOCKS, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` at ``distance`` bits or less.

    Every pair filed together is compared, but of the links only those that
    join two separate groups are returned, so a dense group of n gives about
    n links.  Fingerprints under very common bits are compared in chunks, a
    task for each pair of chunks.
    """
    masks = F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in block_masks(blocks, distance)])
    filed = prints.select("fp", F.posexplode(masks).alias("choice", "bits"))
    shared = filed.groupBy("choice", "bits").agg(F.count("*").alias("n")).filter("n > 1")
    chunks = F.ceil(F.col("n") / chunk).cast("int")
    own = F.pmod(F.xxhash64("fp"), chunks).cast("int")
    met = filed.join(shared, ["choice", "bits"]).select("fp", "choice", "bits", own.alias("own"), F.explode(
        F.sequence(F.lit(0), chunks - 1)).alias("other"))
    group = F.xxhash64("choice", "bits", F.least("own", "other"), F.greatest("own", "other"))
    return met.select("fp", group.alias("g")).repartition("g").sortWithinPartitions("g") \
        .mapInArrow(partial(_compare, distance=distance), "a long, b long").distinct()


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with one group; a run may go on in the next batch."""
    rest = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([np.asarray(batch.column("fp")), np.asarray(batch.column("g"))])], 1)
        cut = int(np.searchsorted(rows[1], rows[1, -1])) if rows.shape[1] else 0
        rest = rows[:, cut:]
        yield _links(rows[0, :cut], rows[1, :cut], distance)
    yield _links(rest[0], rest[1], distance)


def _links(prints: np.ndarray, groups: np.ndarray, distance: int) -> pa.RecordBatch:
    bits, label, out = prints.view(np.uint64), np.arange(len(prints)), []
    left = np.arange(len(prints))
    for step in range(1, len(prints)):
        left = left[left + step < len(prints)]
        left = left[groups[left] == groups[left + step]]
        if not len(left):
            break
        near = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= distance]
        for i in near[label[near] != label[near + step]].tolist():
            a, b = label[i], label[i + step]
            if a != b:
                first, last = np.searchsorted(groups, groups[i]), np.searchsorted(groups, groups[i], "right")
                part = label[first:last]
                part[part == max(a, b)] = min(a, b)
                out.append((i, i + step))
    pairs = np.array(out, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(prints[pairs[:, 0]]), pa.array(prints[pairs[:, 1]])], names=["a", "b"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    distance: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked at ``distance`` bits or less, also through others.

    Returns ``key``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key of the group.  A document without close
    others is its own group; texts without words (null, empty) share
    fingerprint zero and so a group.  Rows with a null key keep their row and
    count for a group's links, but never name it unless all its keys are null.
    """
    rows = fingerprints(docs, text, words, carry=[key]).select(F.col(f"row.`{key}`").alias("key"),
                                                               F.col("found.fingerprint").alias("fp")).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("key").alias("key")).checkpoint()
    roots = connect(close_pairs(prints.select("fp"), distance)).withColumnRenamed("node", "fp")
    joined = prints.join(roots, "fp", "left").select("fp", "key", F.coalesce("root", "fp").alias("root")).checkpoint()
    groups = joined.groupBy("root").agg(F.min("key").alias("component_id"))
    named = joined.join(groups, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0"))
                                         .alias("fingerprint"), "component_id")
