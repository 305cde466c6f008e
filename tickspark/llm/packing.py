"""Sharding by best-fit-decreasing bin packing of groups that must stay together."""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.llm.rows import numbered


class _Node:
    __slots__ = ("key", "rank", "left", "right")

    def __init__(self, key: tuple[int, int], rank: float) -> None:
        self.key, self.rank, self.left, self.right = key, rank, None, None


class RoomTree:
    """Bins in a balanced search tree (a treap) by the room they have left."""

    def __init__(self) -> None:
        self.root, self.random = None, random.Random(1)

    def add(self, room: int, bin: int) -> None:
        low, high = self._split(self.root, (room, bin))
        self.root = self._join(self._join(low, _Node((room, bin), self.random.random())), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``; the first of equal ones."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        first = high
        while first.left:
            first = first.left
        _, rest = self._split(high, (first.key[0], first.key[1] + 1))
        self.root = self._join(low, rest)
        return first.key

    def _split(self, node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
        if node is None:
            return None, None
        if node.key < key:
            node.right, high = self._split(node.right, key)
            return node, high
        low, node.left = self._split(node.left, key)
        return low, node

    def _join(self, low: _Node | None, high: _Node | None) -> _Node | None:
        if low is None or high is None:
            return low or high
        if low.rank < high.rank:
            low.right = self._join(low.right, high)
            return low
        high.left = self._join(low, high.left)
        return high


@dataclass(frozen=True)
class Run:
    """Groups of one size that go to the same bin: those numbered from ``start`` to before ``stop``."""

    size: int
    start: int
    stop: int
    bin: int


def pack_counts(counts: Sequence[tuple[int, int]], capacity: int) -> list[Run]:
    """Pack groups given as (size, number of groups), from the largest size down.

    Each group enters the fullest bin that has room, else a new one; one larger
    than the capacity fills a bin of its own.  A bin that took a group stays
    the fullest with room for the next of that size as long as it has any, so
    it takes as many as fit at once.
    """
    tree, bins, runs = RoomTree(), 0, []
    for size, count in sorted(counts, reverse=True):
        start = 0
        while start < count:
            found = tree.take(size)
            room, bin = found or (max(capacity, size), bins)
            bins += found is None
            stop = min(count, start + room // size) if size else count
            runs.append(Run(size, start, stop, bin))
            tree.add(room - size * (stop - start), bin)
            start = stop
    return runs


def into_bins(counts: Sequence[tuple[int, int]], bins: int) -> list[Run]:
    """Pack into at most ``bins`` bins of the smallest capacity for which that succeeds, within a ten-thousandth."""
    used = lambda runs: max((r.bin for r in runs), default=-1) + 1
    low = max(-(-sum(s * n for s, n in counts) // bins), max((s for s, _ in counts), default=0))
    high, best = low, pack_counts(counts, low)
    while used(best) > bins:
        low, high = high + 1, high + max(1, high // 8)
        best = pack_counts(counts, high)
    while high - low > high // 10_000:
        middle = (low + high) // 2
        tried = pack_counts(counts, middle)
        low, high, best = (low, middle, tried) if used(tried) <= bins else (middle + 1, high, best)
    return best


def plan_shards(rows: DataFrame, group: str, size: str, shards: int | None = None,
                capacity: int | None = None) -> DataFrame:
    """Pack whole groups into ``shards`` shards of near equal size, or into as few of ``capacity`` as possible.

    Returns the shard of every group.  The driver packs the number of groups of
    each size; a table of ``b`` bytes has at most the square root of ``2 b``
    different sizes.  Groups then take their places by their number within
    their size.
    """
    groups = rows.groupBy(group).agg(F.sum(size).alias("_size")).checkpoint()
    counts = [tuple(r) for r in groups.groupBy("_size").count().collect()]
    runs = pack_counts(counts, capacity) if capacity else into_bins(counts, shards)
    places = rows.sparkSession.createDataFrame([(r.size, r.start, r.stop, r.bin) for r in runs],
                                               "_size long, _start long, _stop long, shard int")
    return numbered(groups, "_size", [group]).join(places, "_size").filter(
        (F.col("pos") >= F.col("_start")) & (F.col("pos") < F.col("_stop"))).select(group, "shard")


def sizes_of(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """What sharding needs of each document: ``key``, size, text_crc32, the group of equal texts and a row number.

    The size is the text's UTF-8 bytes plus one; null has none, no checksum,
    and all nulls are one group.
    """
    data = F.col(text).cast("string")
    return docs.select(key, (F.coalesce(F.octet_length(data), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(data.cast("binary")).alias("text_crc32"), F.xxhash64(data).alias("group"),
                       F.monotonically_increasing_id().alias("at")).checkpoint()


def with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without a gap, in the order of ``at``.

    The upper bits of ``at`` name the part that a row was read in: rows are
    numbered within their part, and parts start after the rows of those before.
    """
    placed = placed.withColumn("part", F.shiftright("at", 33))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("at")) - 1
    return placed.withColumn("within", within).join(starts, ["shard", "part"]) \
        .withColumn("slot", (F.col("start") + F.col("within")).cast("long")).drop("part", "start", "within")


def shard_documents(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Shard and slot of every document: equal texts stay together, shards are near equal in bytes."""
    rows = sizes_of(docs, text, key)
    return with_slots(rows.join(plan_shards(rows, "group", "size", shards), "group")).drop("group", "at")
