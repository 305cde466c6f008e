"""Proofs of the manifest against a plain hash tree held in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tickspark.llm import manifest

SCHEMA = "id long, lang string, text string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain(leaves):
    """Root and each leaf's siblings of a binary tree."""
    level, at, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, a in enumerate(at):
            if a ^ 1 < len(level):
                proofs[i].append(level[a ^ 1])
            at[i] = a // 2
        level = [h(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], proofs


def proved(spark, rows, step=8):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    hashed = table.withColumn("leaf", manifest.row_hash(*[F.col(c) for c in table.columns]))
    return manifest.prove(manifest.build(hashed, "lang", ["id"], "leaf", ["id", "lang"], step))


def expected(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(*r))):
        groups.setdefault(r[1], []).append(r)
    trees = {g: plain([leaf(*r) for r in of]) for g, of in groups.items()}
    root, above = plain([t[0] for t in trees.values()])
    return sorted((str(r[0]), leaf(*r), trees[g][0], root, h(*siblings, *up))
                  for (g, of), up in zip(groups.items(), above) for r, siblings in zip(of, trees[g][1]))


@pytest.mark.parametrize("step", [1, 2, 8])
def test_proofs_equal_plain_tree(spark, step):
    rows = [(i, "en", f"text {i}") for i in range(21)] + [(i, None, "ünï") for i in range(30, 37)] \
        + [(50, "de", None), (51, "", ""), (52, "fr", "x" * 70_000), (52, "fr", "tie"), (52, "fr", "tie"), (None, "fr", "y")]
    done = proved(spark, rows, step).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).withColumn(
        "digest", manifest.siblings_digest(F.col("proof"))).collect()
    assert all(r.folded == r.root for r in done)
    assert sorted((str(r.row.id), r.leaf, r.subroot, r.root, r.digest) for r in done) == expected(rows)


def test_changed_row_does_not_fold_to_root(spark):
    rows = [(i, "en", "a") for i in range(300)]
    done = proved(spark, rows).withColumn("folded", manifest.fold(F.sha2(F.col("leaf"), 256), F.col("proof")))
    assert done.filter("folded = root").count() == 0


def test_one_row_and_empty_table(spark):
    only = proved(spark, [(1, None, None)]).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in only] == [(leaf(1, None, None),) * 3 + ([],)]
    assert proved(spark, []).count() == 0
