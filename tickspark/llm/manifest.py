"""Merkle manifest of a table: every row can be proved to belong to one root hash.

Rows of a group (a language, say) are the leaves of a binary hash tree; the
groups' roots are the leaves of a second one, whose root stands for the whole
table.  Only every eighth level (``STEP``) is kept, as blocks of up to 256
neighbouring nodes.  A proof needs the levels between as well: each block
computes those above itself again, hands out the siblings and forgets them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickspark.llm.rows import numbered, small_batches

STEP = 8
_PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
_SIDES = pa.struct([("before", pa.string()), ("after", pa.string())])


def row_hash(*columns: Column) -> Column:
    """SHA-256 of a row: for each value its length in bytes, a colon and its text, or ``-`` if it is null."""
    written = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")),
                          F.lit("-")) for c in columns]
    return F.sha2(F.concat(*written), 256)


@dataclass
class Tree:
    """One tree for each group: its stored levels from the leaves up, and where each group's root is."""

    levels: list[DataFrame]
    roots: DataFrame
    step: int


@dataclass
class Manifest:
    """Trees over the rows of each group, and the tree over the groups' roots."""

    rows: Tree
    groups: Tree


def _above(nodes: list[str], n: int, step: int) -> list[list[str]]:
    """A block's nodes and the levels above them, up to the next stored one or the group's root.

    A node hashes two neighbours below, or one at an odd end.  ``n`` counts the
    group's nodes on the block's level.
    """
    levels = [nodes]
    while n > 1 and len(levels) <= step:
        below, n = levels[-1], -(-n // 2)
        levels.append([sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _blocks(batches: Iterator[pa.RecordBatch],
            step: int) -> Iterator[tuple[pa.RecordBatch, pa.StructArray, list[list[str]]]]:
    for batch in batches:
        for i in range(batch.num_rows):
            one = batch.slice(i, 1)
            nodes = one.column("nodes").flatten()
            yield one, nodes, _above(nodes.field("hash").to_pylist(), one.column("n")[0].as_py(), step)


def _tops(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
    """The node above each whole block."""
    for one, _, levels in _blocks(batches, step):
        n = -(-one.column("n")[0].as_py() // 2 ** step)
        yield pa.RecordBatch.from_arrays([one.column("grp"), pa.array([n]), one.column("block"),
                                          pa.array(levels[-1])], names=["grp", "n", "pos", "hash"])


def _tree(leaves: DataFrame, step: int) -> Tree:
    """Store every ``step``-th level above numbered leaves."""
    small_batches(leaves.sparkSession)
    levels, roots, nodes = [], [], leaves
    while nodes is leaves or not nodes.isEmpty():
        one = F.struct("pos", "hash", "row") if nodes is leaves else F.struct("pos", "hash")
        levels.append(nodes.groupBy("grp", "n", F.shiftright("pos", step).alias("block")).agg(
            F.sort_array(F.collect_list(one)).alias("nodes")).checkpoint())
        above = levels[-1].mapInArrow(partial(_tops, step=step), "grp string, n long, pos long, hash string").checkpoint()
        roots.append(above.filter("n = 1").select("grp", F.lit(len(levels)).alias("level"), "hash"))
        nodes = above.filter("n > 1")
    top = roots[0]
    for more in roots[1:]:
        top = top.unionByName(more)
    return Tree(levels, top, step)


def build(rows: DataFrame, group: str, order: Sequence[str], leaf: str, carry: Sequence[str],
          step: int = STEP) -> Manifest:
    """Build the manifest of ``rows``, whose hashes are in the column ``leaf``.

    Within a group, leaves follow ``order``, then their hash; null groups come
    first, the others in byte order.  Proofs name their row by the columns
    ``carry``.  Repeated rows are leaves of their own.  Every ``step``-th level
    is stored.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    keys = [f"o{i}" for i in range(len(order))]
    leaves = rows.select(name.alias("grp"), *[F.col(f"`{c}`").alias(k) for c, k in zip(order, keys)],
                         F.col(f"`{leaf}`").alias("hash"), F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"))
    below = _tree(numbered(leaves.checkpoint(), "grp", [*keys, "hash"]), step)
    tops = below.roots.select(F.lit("").alias("grp"), F.col("grp").alias("o0"), "hash",
                              F.struct("grp", "level", "hash").alias("row"))
    return Manifest(below, _tree(numbered(tops.checkpoint(), "grp", ["o0"]), step))


def _siblings(levels: list[list[str]], above: list[dict]) -> pa.ListArray:
    """For each node of a block the siblings on its way to the root, those above the block last."""
    n, own = len(levels[0]), np.arange(len(levels[0]))
    steps = len(levels) - 1 + len(above)
    sides, pool = np.zeros((2, n, steps), np.int64), [""]
    for k, level in enumerate(levels[:-1]):
        at = own >> k
        index = np.where((at ^ 1) < len(level), len(pool) + (at ^ 1), 0)
        sides[0, :, k], sides[1, :, k] = np.where(at & 1, index, 0), np.where(at & 1, 0, index)
        pool += level
    for k, step in enumerate(above, len(levels) - 1):
        sides[:, :, k] = [[len(pool)], [len(pool) + 1]]
        pool += [step["before"], step["after"]]
    values = pa.array(pool, pa.string())
    pairs = pa.StructArray.from_arrays([values.take(pa.array(s.ravel())) for s in sides], fields=list(_SIDES))
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * steps), pairs)


def _unfold(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
    """A row for each node of each block, with its proof."""
    for one, nodes, levels in _blocks(batches, step):
        same = pa.array(np.zeros(len(nodes), np.int64))
        kept = [one.column(c).take(same) for c in ("grp", "subroot", "root")]
        names = [f.name for f in nodes.type]
        yield pa.RecordBatch.from_arrays(
            [*kept, *[nodes.field(c) for c in names], _siblings(levels, one.column("above")[0].as_py())],
            names=["grp", "subroot", "root", *names, "proof"])


def _proofs(tree: Tree, roots: DataFrame) -> DataFrame:
    """Proofs of a tree's leaves, from the top down; ``roots`` has the proof of each group's root."""
    nodes = None
    for k in reversed(range(len(tree.levels))):
        known = roots.filter(F.col("level") == k + 1).select("grp", F.lit(0).cast("long").alias("block"), "subroot",
                                                             "root", F.col("proof").alias("above"))
        if nodes is not None:
            known = known.unionByName(nodes.select("grp", F.col("pos").alias("block"), "subroot", "root",
                                                   F.col("proof").alias("above")))
        blocks = tree.levels[k]
        kinds = blocks.schema["nodes"].dataType.elementType.fields
        names = [T.StructField(c, T.StringType()) for c in ("grp", "subroot", "root")]
        nodes = blocks.join(known, ["grp", "block"]).mapInArrow(
            partial(_unfold, step=tree.step), T.StructType([*names, *kinds, T.StructField("proof", _PROOF)]))
    return nodes


def prove(manifest: Manifest) -> DataFrame:
    """A proof for every row: (row, leaf, subroot, root, proof).

    ``proof`` lists the steps from the leaf to the root; each has the hashes
    that stand ``before`` and ``after`` the row's own node, empty where the
    node has no such sibling.
    """
    none = F.lit(None).cast("string")
    top = manifest.groups.roots.select("grp", "level", none.alias("subroot"), F.col("hash").alias("root"),
                                       F.array().cast(_PROOF).alias("proof"))
    groups = _proofs(manifest.groups, top).select("row.grp", "row.level", F.col("hash").alias("subroot"), "root", "proof")
    return _proofs(manifest.rows, groups).select("row", F.col("hash").alias("leaf"), "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)
