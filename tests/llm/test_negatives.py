"""Hard negatives against a plain search over all rows."""

import math
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from tickspark.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, every, positives=5, wanted=10, least=30, most=90):
    usable = [(i, lab, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, lab in rows
              if lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, lab, q in sorted(usable, key=lambda r: r[0]):
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, b) for i, b, v in usable)
        for ps, p, _ in [s for s in scored if s[2] == lab and s[1] != a][:positives]:
            fit = [(s, i) for s, i, b in scored if b != lab and least * -ps <= 100 * -s <= most * -ps][:wanted]
            out += [(a, p, r, i, -ps, -s) for r, (s, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("dims,count", [(3, 700), (16, 2500)])
def test_equals_plain_search(spark, monkeypatch, dims, count):
    rnd = random.Random(dims)
    rows = [(i, [rnd.gauss(0.1, 0.3) for _ in range(dims)], rnd.choice([0, 0, 0, 1, 2])) for i in range(count)]
    rows += [(count + i, rows[5][1], i % 2) for i in range(150)]  # many equal vectors
    rows += [(9000, None, 1), (9001, [0.1] * dims, None), (9002, [None] + [0.1] * (dims - 1), 1),
             (9003, [float("nan")] * dims, 1), (9004, [float("inf")] * dims, 1), (9005, [0.0] * dims, 7)]
    monkeypatch.setattr(negatives, "QUERIES", 7)
    table = spark.createDataFrame(rows, SCHEMA).repartition(6)
    whole = negatives.whole_vectors(table, "vec_id", "embedding", "label")
    got = negatives.hard_negatives(whole, whole.filter("id % 50 = 0"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == brute(rows, 50)


def test_tasks_search_equally_many_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 100)
    rows = spark.range(4000).select("id", F.when(F.col("id") < 1000, 1).otherwise(F.col("id") % 9).cast("long").alias("label"),
                                    F.array(F.col("id") % 7, F.lit(1)).alias("vector"))
    anchors = rows.filter("id % 100 = 0").withColumn("windows", F.lit(None).cast("array<int>"))
    met = negatives._meet(negatives.index(rows), anchors)
    shares = [r[1] for r in met.groupBy(F.spark_partition_id()).agg(F.sum(F.length("ids") / 8)).collect()]
    assert len(shares) == 8 and sum(shares) == 4000 and max(shares) < 1.5 * min(shares)


def test_tiles_keep_every_row():
    vectors = np.random.default_rng(1).integers(-9, 9, (1001, 5))
    assert sorted(negatives.tiles(vectors)) == list(range(1001))


def test_empty_table(spark):
    whole = negatives.whole_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "embedding", "label")
    assert negatives.hard_negatives(whole, whole).count() == 0
