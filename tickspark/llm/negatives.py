"""Hard negatives: rows of another label that are close to an anchor, but not as close as its positives.

Rows are packed into R-trees by sorting and tiling coordinate after
coordinate.  A node's smallest and largest coordinates bound the inner product
of any vector with the rows below it, so a best-first search leaves out nodes
that miss the wanted scores or can't improve on the results found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.llm.rows import small_batches
from tickspark.session import balance_groups, spread_groups

POSITIVES, NEGATIVES = 5, 10
# Scores of negatives in percent of the positive's.
LEAST, MOST = 30, 90
SCALE = 256
BLOCK, LEAF, FAN, QUERIES = 2048, 32, 8, 1024


def whole_vectors(rows: DataFrame, key: str, vector: str, label: str, scale: int = SCALE) -> DataFrame:
    """Rows as (id, label, vector) with components rounded down to whole numbers after scaling.

    Rows with a null label, vector or component, or one that isn't finite, are
    left out.  Vectors shorter than the longest count as padded with zeros.
    """
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = rows.filter(F.col(label).isNotNull() & F.col(vector).isNotNull() & ~odd).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")).checkpoint()
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("vector"))
    return kept.withColumn("vector", F.concat("vector", zeros))


def tiles(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Order in which each run of ``leaf`` rows is one tile of a sort-tile-recursive packing."""
    dims = vectors.shape[1]

    def tile(rows: np.ndarray, k: int) -> list[np.ndarray]:
        count = -(-len(rows) // leaf)
        if count < 2 or k == dims:
            return [rows]
        rows = rows[np.argsort(vectors[rows, k], kind="stable")]
        slab = -(-count // int(np.ceil(count ** (1 / (dims - k))))) * leaf
        return [t for i in range(0, len(rows), slab) for t in tile(rows[i:i + slab], k + 1)]

    return np.concatenate(tile(np.arange(len(vectors)), 0))


class BoxTree:
    """R-tree over one block of packed rows; node 0 is the root, leaves come last."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        at = np.arange(0, len(ids), LEAF)
        level = [np.minimum.reduceat(vectors, at), np.maximum.reduceat(vectors, at), np.minimum.reduceat(labels, at),
                 np.maximum.reduceat(labels, at), np.minimum.reduceat(ids, at)]
        levels = [level]
        while len(level[0]) > 1:
            at = np.arange(0, len(level[0]), FAN)
            level = [f.reduceat(part, at) for f, part in zip(
                (np.minimum, np.maximum, np.minimum, np.maximum, np.minimum), level)]
            levels.append(level)
        levels.reverse()
        self.low, self.high, self.label_low, self.label_high, self.first_id = map(np.concatenate, zip(*levels))
        starts = np.cumsum([0, *[len(lv[0]) for lv in levels]])
        self.leaves = int(starts[-2])
        self.below = [range(int(starts[d + 1]) + i * FAN, int(min(starts[d + 1] + (i + 1) * FAN, starts[d + 2])))
                      for d in range(len(levels) - 1) for i in range(len(levels[d][0]))]


class Search:
    """Searches of one anchor in one tree; scores of a leaf are computed once."""

    def __init__(self, tree: BoxTree, anchor: int, label: int, vector: np.ndarray) -> None:
        self.tree, self.anchor, self.label, self.vector, self.scores = tree, anchor, label, vector, {}
        up = vector > 0
        self.least = (np.where(up, tree.low, tree.high) @ vector).tolist()
        self.most = (np.where(up, tree.high, tree.low) @ vector).tolist()
        self.same = ((tree.label_low <= label) & (label <= tree.label_high)).tolist()
        self.other = ((tree.label_low != label) | (tree.label_high != label)).tolist()

    def rows(self, leaf: int) -> tuple[np.ndarray, slice]:
        if leaf not in self.scores:
            at = slice((leaf - self.tree.leaves) * LEAF, (leaf - self.tree.leaves + 1) * LEAF)
            self.scores[leaf] = self.tree.vectors[at] @ self.vector, at
        return self.scores[leaf]

    def best(self, k: int, same: bool, low: int | None = None, high: int | None = None) -> list[tuple[int, int]]:
        """The ``k`` rows (score, -id) of the same or of other labels that score highest from ``low`` to ``high``."""
        tree, fits, found = self.tree, self.same if same else self.other, []
        queue = [(-self.most[0], int(tree.first_id[0]), 0)]
        while queue:
            most, first, node = heappop(queue)
            if len(found) == k and (-most, -first) <= found[0]:
                break
            if node < tree.leaves:
                for i in tree.below[node]:
                    if fits[i] and (low is None or self.most[i] >= low and self.least[i] <= high):
                        heappush(queue, (-self.most[i], int(tree.first_id[i]), i))
                continue
            scores, at = self.rows(node)
            good = (tree.labels[at] == self.label) == same
            if same:
                good &= tree.ids[at] != self.anchor
            if low is not None:
                good &= (scores >= low) & (scores <= high)
            for one in zip(scores[good].tolist(), (-tree.ids[at][good]).tolist()):
                if len(found) < k:
                    heappush(found, one)
                elif one > found[0]:
                    heapreplace(found, one)
        return found


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``BLOCK`` rows in packed order."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= BLOCK:
            table = pa.Table.from_batches(waiting)
            whole = table.num_rows // BLOCK * BLOCK
            yield from (_block(table.slice(i, BLOCK)) for i in range(0, whole, BLOCK))
            waiting = table.slice(whole).to_batches()
    if sum(b.num_rows for b in waiting):
        yield _block(pa.Table.from_batches(waiting))


def _block(table: pa.Table) -> pa.RecordBatch:
    ids, labels = (np.asarray(table.column(c)) for c in ("id", "label"))
    vectors = np.asarray(table.column("vector").combine_chunks().flatten()).reshape(len(ids), -1)
    order = tiles(vectors)
    return pa.RecordBatch.from_arrays([pa.array([x[order].astype(np.int64).tobytes()], pa.binary())
                                       for x in (ids, labels, vectors)], names=["ids", "labels", "vectors"])


def index(rows: DataFrame) -> DataFrame:
    """Blocks of packed rows: (slot, ids, labels, vectors).

    Rows are range-partitioned by label, first coordinate and id, so a common
    label or vector is spread over several blocks.  The blocks of one
    partition share a slot, so all slots have about equally many rows.
    """
    small_batches(rows.sparkSession)
    keyed = rows.withColumn("x", F.get("vector", F.lit(0)))
    blocks = balance_groups(keyed, "label", "x", "id").select("id", "label", "vector").mapInArrow(
        _pack, "ids binary, labels binary, vectors binary")
    return blocks.withColumn("slot", F.spark_partition_id()).checkpoint()


def _search(batches: Iterator[pa.RecordBatch], k: int, same: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, labels, vectors = (np.frombuffer(batch.column(c)[i].as_buffer(), np.int64)
                                    for c in ("ids", "labels", "vectors"))
            tree, out = BoxTree(ids, labels, vectors.reshape(len(ids), -1)), []
            for q in batch.column("asked")[i].as_py():
                search = Search(tree, q["id"], q["label"], np.array(q["vector"], np.int64))
                for w in q["windows"] or [{"positive": None, "score": None, "low": None, "high": None}]:
                    out += [(q["id"], w["positive"], w["score"], s, -n)
                            for s, n in search.best(k, same, w["low"], w["high"])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 5,
                                             names=["anchor_id", "positive_id", "positive_score", "score", "found"])


def _meet(blocks: DataFrame, anchors: DataFrame) -> DataFrame:
    """Each block beside all anchors, about ``QUERIES`` at a time.

    Slots are dealt out to tasks in turn, as each takes about equally long.
    """
    parts, slots = max(1, -(-anchors.count() // QUERIES)), (blocks.agg(F.max("slot")).first()[0] or 0) + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pair = (F.col("part") * slots + F.col("slot")).cast("int").alias("pair")
    asked = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")).agg(
        F.collect_list(F.struct("id", "label", "vector", "windows")).alias("asked")).withColumn("slot", every(slots))
    placed = blocks.withColumn("part", every(parts)).select(pair, "ids", "labels", "vectors")
    return spread_groups(placed, "pair", numbered=True).join(
        spread_groups(asked.select(pair, "asked"), "pair", numbered=True), "pair").drop("pair")


def _best(blocks: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows for each anchor and window over all blocks, ranked from 1."""
    found = _meet(blocks, anchors).mapInArrow(
        partial(_search, k=k, same=same),
        "anchor_id long, positive_id long, positive_score long, score long, found long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, most: int = MOST) -> DataFrame:
    """Mine negatives for each anchor and positive: (anchor_id, positive_id, rank, negative_id, both scores).

    ``rows`` and ``anchors`` are from :func:`whole_vectors`.  Scores are inner
    products; equal ones are ranked by the smaller id.  An anchor's positives
    are its ``positives`` best other rows of the same label.  Negatives have
    another label and from ``least`` to ``most`` percent of the positive's
    score; the best ``negatives`` are returned.  An anchor id that is repeated
    counts once, with its smallest label and vector; repeated rows are found
    each time.
    """
    blocks = index(rows)
    one = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*").checkpoint()
    window = "array<struct<positive:long,score:long,low:long,high:long>>"
    near = _best(blocks, one.withColumn("windows", F.lit(None).cast(window)), positives, same=True)
    score = F.col("score")
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        F.col("found").alias("positive"), score, F.ceil(least * score / 100).alias("low"),
        F.floor(most * score / 100).alias("high"))).cast(window).alias("windows"))
    windows = windows.withColumn("windows", F.filter("windows", lambda w: w["low"] <= w["high"])).filter(
        F.size("windows") > 0)
    return _best(blocks, one.join(windows, "id").checkpoint(), negatives, same=False).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
