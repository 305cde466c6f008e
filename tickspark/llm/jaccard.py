"""Groups of documents whose sets of word n-grams overlap, found by vertical partitioning.

All n-grams stand in one global order, roughly from rare to common.  Two sets
that overlap enough share an n-gram among the first few of each, so only sets
that meet there can be linked.  Short sketches of the sets tell most of the
others apart.  To compare what is left, the order is cut into
fragments: the overlaps within each fragment are counted apart, also those of
one pair in different tasks, and summed for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest, xxh64_intdigest

from tickspark.llm.components import connect
from tickspark.llm.rows import annotate, small_batches, stored

WORDS = 5
PERCENT = 80
FRAGMENTS = 8
# N-grams are counted by the first 20 bits of their hash, 2**14 counters to a row.
BITS, PIECE = 20, 14
# Length of a set's sketch in 64-bit words.
SKETCH = 8
CELL = 256
# N-grams that at most this many sets share at their heads: those of them that can't overlap enough are left out early.
FEW = 32
# Rounds at most in which each set is compared with one other, before all that remain are.
SEARCHES = 2
# How many times as many sets meet all others under their n-gram in each round after that.
GROWTH = 32
BROADCAST_PAIRS = 100_000
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_LONGS = T.ArrayType(T.LongType())
_HEAD = T.StructType([T.StructField("size", T.LongType()), T.StructField("digest", T.BinaryType()),
                      T.StructField("head", _LONGS), T.StructField("sketch", _LONGS)])


def ngrams(text: bytes | None, words: int) -> np.ndarray:
    """Hashes of a text's distinct word n-grams in ascending order.

    A-Z are lowered, ASCII white space separates words; fewer words than
    ``words`` are one n-gram, none give none.
    """
    w = (text or b"").translate(_LOWER).split()
    if not w:
        return np.zeros(0, np.uint64)
    grams = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    return np.unique(np.fromiter(map(xxh64_intdigest, grams), np.uint64, max(1, len(w) - words + 1)))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of a set's n-grams falls on each bit, as 64-bit words.

    Two sets differ in at least as many n-grams as their sketches do in bits.
    """
    odd = np.bincount((hashes % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch], words: int | None) -> Iterator[pa.RecordBatch]:
    """Counts of a task's n-grams (of texts), or of given hashes if ``words`` is None."""
    counts = np.zeros(1 << BITS, np.int64)
    for batch in batches:
        values = batch.column(0)
        if words is None:
            counts += np.bincount(_slot(np.asarray(values).view(np.uint64)), minlength=1 << BITS)
        else:
            hashes = [np.zeros(0, np.uint64), *[ngrams(t.as_py(), words) for t in values]]
            counts += np.bincount(_slot(np.concatenate(hashes)), minlength=1 << BITS)
    pieces = counts.reshape(-1, 1 << PIECE)
    used = np.flatnonzero(pieces.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([pieces[i].astype("<u4").tobytes() for i in used],
                                                               pa.binary())], names=["piece", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the counts of each piece; the rows of a piece follow each other."""
    last, total = None, None
    for batch in batches:
        for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts")):
            if piece != last:
                if last is not None:
                    yield _piece(last, total)
                last, total = piece, np.zeros(1 << PIECE, np.int64)
            total += np.frombuffer(counts.as_buffer(), "<u4")
    if last is not None:
        yield _piece(last, total)


def _piece(piece: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([total.tobytes()], pa.binary())],
                                      names=["piece", "counts"])


def tally(column: DataFrame, words: int | None = None) -> np.ndarray:
    """How often each of the 2**20 leading bit patterns occurs among all hashes of a one-column table.

    The result has the same size for any table.
    """
    small_batches(column.sparkSession)
    schema, out = "piece long, counts binary", np.zeros((1 << BITS - PIECE, 1 << PIECE), np.int64)
    parts = column.mapInArrow(partial(_count, words=words), schema)
    for piece, counts in parts.repartition("piece").sortWithinPartitions("piece").mapInArrow(_add, schema).collect():
        out[piece] = np.frombuffer(counts, np.int64)
    return out.ravel()


class GlobalOrder:
    """N-grams by how common their leading bits are, then by hash, cut into fragments of equal weight."""

    def __init__(self, counts: np.ndarray, fragments: int = FRAGMENTS) -> None:
        order = np.argsort(counts, kind="stable")
        self.rank = np.empty(len(counts), np.int32)
        self.rank[order] = np.arange(len(counts), dtype=np.int32)
        upto = np.cumsum(counts[order])
        self.cuts = np.searchsorted(upto, upto[-1] * np.arange(1, fragments) / fragments)

    def head(self, hashes: np.ndarray, percent: int) -> np.ndarray:
        """The first n-grams of a set: any set that overlaps enough has one of them among its own first."""
        n = len(hashes)
        return hashes[np.lexsort((hashes, self.rank[_slot(hashes)]))[:n - -(-percent * n // 100) + 1]]

    def parts(self, hashes: np.ndarray) -> list[np.ndarray]:
        """The n-grams of a set in each fragment."""
        of = np.searchsorted(self.cuts, self.rank[_slot(hashes)])
        return [hashes[of == f].view(np.int64) for f in range(len(self.cuts) + 1)]


def _heads(docs: DataFrame, text: str, key: str, words: int, percent: int, order: GlobalOrder) -> DataFrame:
    def annotator():
        def work(texts):
            sets = [ngrams(t, words) for t in texts]
            return {"size": [len(s) for s in sets], "digest": [xxh3_128_digest(s) for s in sets],
                    "head": [order.head(s, percent).view(np.int64) for s in sets],
                    "sketch": [sketch(s) for s in sets]}
        return work
    found = annotate(docs, text, annotator, _HEAD, carry=[key])
    return found.select(F.monotonically_increasing_id().alias("id"), F.col(f"row.`{key}`").alias("key"),
                        F.xxhash64(F.col(f"row.`{key}`")).alias("mark"), "found.*").checkpoint()


def _fragments(docs: DataFrame, text: str, key: str, words: int, wanted: DataFrame, order: GlobalOrder) -> DataFrame:
    """The wanted sets' n-grams as (id, fragment, grams).

    ``wanted`` has each set's id, its digest and the mark of a document that
    has it.  Texts without a wanted mark are left out before they move, as far
    as the marks' leading bits tell.
    """
    known = tally(wanted.select("mark")) > 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(known[_slot(np.asarray(batch.column("mark")).view(np.uint64))]))
            sets = [ngrams(t.as_py(), words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("mark"), pa.array([xxh3_128_digest(s) for s in sets], pa.binary()),
                 pa.array([order.parts(s) for s in sets], pa.list_(pa.list_(pa.int64())))],
                names=["mark", "digest", "parts"])

    texts = docs.select(F.xxhash64(F.col(f"`{key}`")).alias("mark"),
                        F.col(f"`{text}`").cast("string").cast("binary").alias("text"))
    return stored(texts.mapInArrow(cut, "mark long, digest binary, parts array<array<long>>") \
        .join(wanted, ["mark", "digest"]).select("id", F.posexplode("parts").alias("fragment", "grams")) \
        .filter(F.size("grams") > 0))


def _may_overlap(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets can overlap enough, by their sketches and if the n-gram they are filed under is the first they share."""
    differ = sum((F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in range(SKETCH)), F.lit(0))
    return (a["id"] != b["id"]) & (a["size"] <= b["reach"]) & (b["size"] <= a["reach"]) & (
        (100 + percent) * differ <= (100 - percent) * (a["size"] + b["size"]))


def _filed(rows: DataFrame, percent: int) -> DataFrame:
    """Sets (id, size, reach, sketch) under each n-gram of their heads that they may share with others.

    ``reach`` is the largest size of another set with which the rest of this
    one, from that n-gram on, can overlap enough.
    """
    filed = rows.select("id", "size", F.posexplode("head").alias("at", "gram")).select("gram", "id", "size", F.floor(
        (100 + percent) * (F.col("size") - F.col("at")) / percent - F.col("size")).alias("reach")).repartition("gram")
    # Counted from the same columns as are joined, so that the sets move to their n-grams once.
    common = filed.groupBy("gram").agg(F.count("*").alias("n"), F.min("id").alias("l"), F.max("id").alias("h"),
                                       F.max(F.col("reach") >= F.col("size")).alias("any")) \
        .filter("l < h and any").select("gram", "n")
    shared = stored(stored(filed.join(common, "gram")).join(rows.select("id", "sketch"), "id"))
    few = shared.filter(F.col("n") <= FEW).groupBy("gram").agg(
        F.collect_list(F.struct("id", "size", "reach", "sketch")).alias("s"))
    few = few.select("gram", F.explode(F.filter("s", lambda a: F.exists(
        "s", lambda b: _may_overlap(a, b, percent)))).alias("s"))
    return stored(shared.filter(F.col("n") > FEW).select("gram", "id", "size", "reach", "sketch").unionByName(
        few.select("gram", "s.*")))


def _linked(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that overlap enough; a set a with many partners is compared in cells of some each."""
    pairs = stored(pairs)
    many = pairs.groupBy("a").agg(F.ceil(F.count("*") / CELL).alias("cells"))
    pairs = stored(pairs.join(many, "a").withColumn("cell", F.pmod(F.xxhash64("b"), "cells")).drop("cells"))
    sided = F.broadcast if pairs.count() <= BROADCAST_PAIRS else (lambda t: t)
    members = fragments.withColumnRenamed("id", "b").join(sided(pairs), "b")
    hubs = fragments.select(F.col("id").alias("a"), "fragment", F.col("grams").alias("own")).join(
        sided(pairs.select("a", "cell").distinct()), "a")
    common = F.size(F.array_intersect("own", "grams"))
    # A repeated document has its fragments twice; each fragment counts once.
    parts = [F.coalesce(F.max(F.when(F.col("fragment") == f, common)), F.lit(0)) for f in range(FRAGMENTS)]
    return members.join(hubs, ["a", "cell", "fragment"]).groupBy("a", "b", "a_size", "size").agg(
        sum(parts[1:], parts[0]).alias("n")).filter(
        100 * F.col("n") >= percent * (F.col("a_size") + F.col("size") - F.col("n"))).select("a", "b")


def _links(shared: DataFrame, fragments: DataFrame, percent: int) -> DataFrame | None:
    """Links that connect all sets which overlap enough, also through others.

    ``shared`` files sets (id, size, reach, sketch) under the n-grams of their heads.  At
    first each set is compared with one other at a time, always with one that
    many choose, which connects dense groups by few comparisons.  Then what no
    link connects yet is compared to the end: under each n-gram, some sets
    meet all others there and are done; their number grows ``GROWTH``-fold each time.
    """
    links, roots, pivots, turn, searching = None, None, 1, 0, True
    label = shared.withColumn("label", F.col("id"))
    while True:
        mixed = label.groupBy("gram").agg(F.min("label").alias("l"), F.max("label").alias("h"),
                                          (F.count("*") <= pivots).alias("all")).filter("l < h")
        left = stored(label.join(mixed.select("gram", "all"), "gram"))
        if left.isEmpty():
            return links
        order = lambda id: F.xxhash64(id, F.lit(turn))
        slot = F.when(F.col("all"), F.col("id")).otherwise(F.pmod(F.xxhash64("id"), F.lit(pivots)))
        chosen = stored(left.groupBy("gram", slot.alias("slot")).agg(
            F.min_by(F.struct("id", "size", "reach", "sketch", "label"), order("id")).alias("p")).select("gram", "p"))
        # Where all sets are chosen, each pair is needed in one direction only.
        pairs = left.withColumn("q", F.struct("id", "size", "reach", "sketch")).join(chosen, "gram").filter(
            (F.col("label") != F.col("p.label")) & _may_overlap(F.col("p"), F.col("q"), percent)
            & (~F.col("all") | (F.col("p.id") < F.col("id")))).select(
            F.col("p.id").alias("a"), F.col("q.id").alias("b"), F.col("p.size").alias("a_size"), "size")
        one = F.min_by(F.struct("a", "a_size", "size"), order("a")).alias("p")
        pairs = pairs.groupBy("b").agg(one).select("b", "p.*") if searching else pairs.distinct()
        new = stored(_linked(pairs, fragments, percent))
        found = not new.isEmpty()
        if found or links is None:
            links = new if links is None else stored(links.unionByName(new))
            roots = stored(connect(links).withColumnRenamed("node", "id"))
        label = left.drop("label", "all")
        if not searching:
            label = label.join(chosen.select("gram", F.col("p.id").alias("id")), ["gram", "id"], "left_anti")
        label = label.join(roots, "id", "left").withColumn("label", F.coalesce("root", "id")).drop("root")
        turn += 1
        searching = searching and turn < SEARCHES and found
        pivots = pivots if searching else GROWTH * pivots


def overlapping_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                          percent: int = PERCENT) -> DataFrame:
    """Group documents whose n-gram sets share at least ``percent`` of their union, also through others.

    Returns ``key``, ``n_shingles`` (size of the set) and ``component_id``, the
    smallest key of the group.  A text without words (null, empty) has no
    n-grams and is a group of its own.  Repeated rows stay, in one group; a
    null key never names a group unless it has no other.  N-grams are compared
    by a 64-bit hash.
    """
    order = GlobalOrder(tally(docs.select(F.col(f"`{text}`").cast("string").cast("binary").alias("text")), words))
    rows = _heads(docs, text, key, words, percent, order)
    sets = rows.filter("size > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.min("key").alias("key"), F.min("mark").alias("mark")).checkpoint()
    shared = _filed(rows.join(sets.select("id"), "id", "left_semi"), percent)
    wanted = sets.join(shared.select("id").distinct(), "id").select("id", "digest", "mark")
    links = _links(shared, _fragments(docs, text, key, words, wanted.checkpoint(), order), percent)
    grouped = sets.withColumn("root", F.col("id"))
    if links is not None:
        grouped = sets.join(connect(links).withColumnRenamed("node", "id"), "id", "left").withColumn(
            "root", F.coalesce("root", "id"))
    names = grouped.groupBy("root").agg(F.min("key").alias("component_id"))
    named = grouped.join(names, "root").select("digest", "component_id")
    return rows.join(named, "digest", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("key")).otherwise(F.col("component_id")).alias("component_id"))
