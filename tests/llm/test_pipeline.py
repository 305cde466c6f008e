"""Each stage of the corpus pipeline on small made-up documents with repeated, null and empty rows."""

import os
import random

import pytest

import corpus_pipeline as pipeline
from tickspark.llm import bpe, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string"
STAGES = dict(pipeline.STAGES)


def prose(seed, words=120):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 9))) for _ in range(words))


@pytest.fixture
def run(spark, tmp_path):
    """Store rows as the stage before would, and apply one stage."""
    def apply(stage, rows, base=""):
        path = str(tmp_path / "docs")
        table = [(i, t, "en", source, None if t is None else len(t), "kept") for i, t, source in rows]
        spark.createDataFrame(table, SCHEMA).repartition(3).write.parquet(path)
        docs = spark.read.parquet(path)
        done = STAGES[stage](spark, docs, base)
        assert stage == "token ids" or done.columns == docs.columns
        assert {r.place for r in done.select("place").distinct().collect()} <= {"kept"}
        return done.collect()
    return apply


def test_quality_rules(run):
    line = "this line stands on every page of the site"
    rows = [(i, f"{prose(i)}\n{line}", "site") for i in range(20)]
    rows += [(3, rows[3][1], "site"), (None, prose(90), None), (50, None, "a"), (51, "", "a"), (52, "too short", "a")]
    done = run("quality rules", rows)
    assert sorted(str(r.doc_id) for r in done) == sorted([*map(str, range(20)), "3", "None"])
    # One text of the site keeps the line; its copy is the same text.
    assert sum(line in r.text for r in done) <= 2 and all(r.n_chars == len(r.text) for r in done)


def test_near_duplicates(run):
    near = prose(1, 400)
    rows = [(1, near, "a"), (1, near, "a"), (2, near, "b"), (None, near, "c"), (7, prose(2), "a"), (None, prose(3), "a"),
            (None, prose(3), "a"), (8, None, "a"), (9, "", "a"), (9, "", "a")]
    done = run("near duplicates", rows)
    assert sorted((str(r.doc_id), r.text) for r in done) == sorted(
        [("1", near), ("7", prose(2)), ("None", prose(3)), ("8", None)], key=lambda r: (r[0], r[1] or ""))


def test_benchmark_decontamination(spark, run, tmp_path):
    item = prose(5, 40)
    spark.createDataFrame([("q1", item), (None, None)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    rows = [(1, prose(6), "a"), (2, f"{prose(7, 60)} {item}", "a"), (2, f"{prose(7, 60)} {item}", "a"), (3, None, "a"),
            (None, "", "a")]
    assert sorted(str(r.doc_id) for r in run("benchmark decontamination", rows, str(tmp_path))) == ["1", "3", "None"]


def test_personal_data(run):
    rows = [(1, "write to jo@example.com now", "a"), (1, "write to jo@example.com now", "a"), (None, prose(8), "a"),
            (2, None, "a"), (3, "", "a")]
    done = sorted(((r.doc_id or 0, r.text, r.n_chars) for r in run("personal data", rows)), key=str)
    assert [t for i, t, _ in done if i == 1] == ["write to [EMAIL] now"] * 2
    assert [(t, n) for i, t, n in done if i in (0, 3)] == [(prose(8), len(prose(8))), ("", 0)]
    assert all(n == (None if t is None else len(t)) for _, t, n in done)


def test_token_ids(run):
    rows = [(1, "two words", "a"), (1, "two words", "a"), (None, "", "a"), (2, None, "a")]
    vocabulary = bpe.load(queries.tokenizer_path())
    done = run("token ids", rows)
    assert sorted((str(r.doc_id), vocabulary.decode(bpe.np.array(r.ids, "i4")).decode()) for r in done) == [
        ("1", "two words"), ("1", "two words"), ("2", ""), ("None", "")]
    assert "text" not in done[0] and os.environ["TOKENIZER_DIR"]
