"""Operators on single documents against plain rewrites of what they promise.  All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_root
from tickspark.llm import bpe, decontaminate, language, personal, quality
from tickspark.llm.tagger import Tagger

COLUMNS = "doc_id long, text string, lang string, source string, found string, row int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "Tab\tand  two spaces\n\nÉCOLE école", "a b c a b c a b c\nx\nx\n x ", "#$% <|> 漢字 &&",
       "word " * 3000, "so it was " * 40]


def rows(texts):
    """Documents with null columns, and columns named like the operators' own."""
    return [(i if i != 3 else None, t, None, "h" if i % 3 else None, "extra", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(rows(ODD + ODD[:3]), COLUMNS)


@pytest.fixture(scope="module")
def tagger():
    return personal.train(["the word of the day was and so it went on in the end as it is said there " * 4] * 3)


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_quality_measures_equal_counting(odd_docs):
    for r in quality.judge(odd_docs).collect():
        text = r.row.text or ""
        w = WORD.findall(text)
        windows, again = Counter(zip(w, w[1:], w[2:])), set()
        for i in range(len(w) - 2):
            if windows[tuple(w[i:i + 3])] > 1:
                again |= {i, i + 1, i + 2}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.found.n_words, r.found.word_chars, r.found.n_symbols, r.found.n_dup_lines, r.found.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert r.found.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w))


def test_common_lines_go_and_one_document_keeps_them(spark):
    body = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    shared = " ".join(f"same{k}" for k in range(55))
    docs = [(i, f"{body(i)}\nAll  rights RESERVED", None, "a", "", 0) for i in range(8)]
    docs += [(10 + i, f"{shared}\nonly {i}", None, "a", "", 0) for i in range(8)]
    docs += [(30, "all rights reserved\n" + body(30), None, "b", "", 0)]
    df = spark.createDataFrame(docs, COLUMNS)
    lost = quality.common_lines(df, documents=5, share=0.1)
    assert lost.count() == 14
    assert {r.lost_words for r in lost.collect()} == {3, 55}
    cut = df.withColumn("host", F.col("source")).crossJoin(lost.filter("lost_words = 3").limit(1).select("lost_lines"))
    texts = [r[0] for r in cut.select(quality.without_lines(F.col("text"), F.col("lost_lines"))).collect()]
    assert not any("RESERVED" in t for t in texts)


def test_equal_shares_of_lines_give_equal_verdicts_at_every_size(spark):
    body = lambda key: " ".join(f"w{key}x{k}" for k in range(60))
    menu = " ".join(f"menu{k}" for k in range(400))
    docs = []
    for host, n in (("small", 50), ("large", 1500)):
        for i in range(n):
            # A tenth of the texts are mostly menu; one in 250 has a line that is too rare to go.
            extra = f"\n{menu}" if i % 10 == 0 else "\nrare line" if i % 250 == 1 else ""
            docs += [(i, body(f"{host}{i}") + extra, None, host, "", 0)] * (1 + 9 * (i % 10 == 5))
    found = quality.judge(spark.createDataFrame(docs, COLUMNS)).select("row.source", "row.doc_id", "found.*").collect()
    for host, n in (("small", 50), ("large", 1500)):
        rejected = [r.doc_id for r in found if r.source == host and not r.kept]
        assert len(rejected) == n // 10 - 1 and all(i % 10 == 0 for i in rejected)
        assert sorted(rejected) == sorted(r.doc_id for r in found if r.source == host and r.lost_lines)


def test_benchmark_windows_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "Be", "sea", "é", "deep", "x9"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([1, 2, 3, 5, 12, 13, 14, 30, 40])]
    items += [(None, "only here"), (50, None), (51, ""), (7, items[7][1])]
    texts = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(60)]
    texts += [f"{t}, {(items[k % 9][1]).upper()}!! {t}" for k, t in enumerate(texts[:30])] + ODD
    plain = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: plain.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
    docs = spark.createDataFrame(rows(texts), COLUMNS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_benchmark_windows(docs, bench).collect()
    in_blocks = decontaminate.find_benchmark_windows(docs, bench, block_bytes=200).collect()
    assert [(r.row, r.found) for r in found] == [(r.row, r.found) for r in in_blocks]
    for r in found:
        words, hit, names = split(r.row.text), set(), set()
        for name, item in items:
            w = split(item)
            for p in [w[i:i + 13] for i in range(max(1, len(w) - 12))] if w else []:
                for i in range(len(words) - len(p) + 1):
                    if words[i:i + len(p)] == p:
                        hit |= set(range(i, i + len(p)))
                        names.add("" if name is None else str(name))
        assert (r.found.n_words, r.found.n_hit, r.found["items"]) == (len(words), len(hit), sorted(names))


def test_language_on_held_out_documents(spark, odd_docs):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = language.fit(docs.filter(~held))
    found = language.identify(docs.filter(held), model)
    assert found.select(F.avg((F.col("found.lang_pred") == F.col("row.lang")).cast("int"))).first()[0] > 0.95
    for r in language.identify(odd_docs, model).collect():
        lettered = any(c.isalpha() for c in r.row.text or "")
        assert (r.found.lang_pred == "und") == (not lettered) and 0 <= r.found.score <= 1
    assert language.fit(docs.limit(0)) is None
    assert {r.found.lang_pred for r in language.identify(odd_docs, None).collect()} == {"und"}


def test_bounded_sample_takes_from_every_language_alike(spark):
    frequent = spark.range(40_000).selectExpr("id doc_id", "concat('text ', id) text", "concat('l', id % 10) lang")
    rare = spark.range(40_000, 40_060).selectExpr("id doc_id", "concat('text ', id) text", "'rare' lang")
    sample = language.training_sample(frequent.union(rare), per_language=50, max_rows=220)
    counts = {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()}
    assert sum(counts.values()) == 220 and len(counts) == 11 and min(counts.values()) >= 8


def test_rules_find_well_formed_values():
    text = "a.b@c.de 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111111111111112 +1 (212) 555-0100 x@y a@b@c.de"
    assert [(personal.KINDS[k], text[a:b]) for k, a, b in personal.rule_spans(text)] == [
        ("email", "a.b@c.de"), ("email", "b@c.de"), ("ip", "10.0.0.255"), ("phone", "+1 (212) 555-0100")]
    assert personal.rule_spans("4111 1111 1111 1111") == [(2, 0, 19)]
    assert personal.rule_spans("1" * 300_000 + "a" * 300_000) == []


def test_tagger_gradient_equals_differences():
    tagger, rng = Tagger(5, hidden=3), np.random.default_rng(0)
    x, y = rng.integers(0, 5, (3, 6)), rng.integers(0, 5, (3, 6))
    _, grad = tagger.loss_and_gradient(x, y)
    for name, value in tagger.p.items():
        at = np.unravel_index(np.argmax(abs(grad[name])), value.shape)
        old, ends = value[at], []
        for step in (1e-2, -1e-2):
            value[at] = old + step
            ends.append(tagger.loss_and_gradient(x, y)[0])
        value[at] = old
        assert (ends[0] - ends[1]) / 2e-2 == pytest.approx(grad[name][at], rel=1e-2, abs=1e-4)


def test_tagger_adds_what_the_rules_miss(spark, odd_docs, tagger):
    held_x, held_y = personal.labelled_windows(["another text that no training has seen, with other words " * 4], 400, 99)
    tags = tagger.decode(held_x)
    assert (tags == held_y).mean() > 0.97
    text = "the word of the day was 4111111111111112 and so it went on"
    docs = spark.createDataFrame(rows([text, "so it is said " * 9]), COLUMNS)
    first, second = personal.find_personal_data(docs, tagger).collect()
    assert first.found.base == [] and [tuple(s) for s in first.found.spans] == [(2, 24, 40)] and second.found.spans == []
    assert [r.found.text for r in personal.redact(docs, tagger).collect()] == [
        text.replace("4111111111111112", "[CARD]"), "so it is said " * 9]
    assert [r.found.text for r in personal.redact(odd_docs, tagger).collect()] == [r.text for r in odd_docs.collect()]
    assert all(r.found.spans == [] for r in personal.find_personal_data(odd_docs, tagger).collect())


def test_pieces_of_windows_become_whole_spans():
    assert personal.reconcile([(3, 0, 10), (3, 8, 20), (2, 15, 19), (0, 30, 35)]) == [(3, 0, 20), (0, 30, 35)]


def test_encoding_equals_the_library_and_decodes_back(spark, odd_docs):
    library = Tokenizer.from_file(vocabulary())
    found = bpe.encode(odd_docs, vocabulary()).select("row.*", F.col("found.ids").alias("ids"))
    for r in bpe.decode(found.drop("found", "row"), vocabulary()).collect():
        assert list(r.row.ids) == library.encode(r.row.text or "", add_special_tokens=False).ids
        assert r.found.decoded == (r.row.text or "")


def test_long_undivided_text_is_joined_exactly():
    library, own, rng = Tokenizer.from_file(vocabulary()), bpe.ByteBpe(vocabulary(), leaf=64), random.Random(2)
    marks = ["a", " ", "  ", "\n", "é", "12", "!", "<|endoftext|>", "'s", "\x1c", "\x85", "漢", " the", "𝒳", "\x00", "----"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 12))) for _ in range(500)]
    texts += ["".join(rng.choices(s, k=rng.randint(100, 900))) for s in ("ab", "theins", "漢a", "0123456789", "=-", " ") * 20]
    for text in texts:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(own.encode(text)).decode() == text
    assert own.decode(np.array([-1, 10**6])) == b""


def test_pieces_of_long_texts_join_to_the_whole_encoding(spark):
    """Made-up texts cut every few characters, within words, white space, special tokens and letters of many bytes."""
    rng, path = random.Random(8), vocabulary()
    library = Tokenizer.from_file(path)
    library.no_truncation(), library.no_padding()
    bits = ["word", " ", "  ", "\n", "don't", "ж", " привет", "漢字", "　", "\xa0", "😀", "<|endoftext|>", "123", ".", "' s", "é", "x" * 40]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 120))) for _ in range(300)] + ["y" * 500, " " * 300, "", None]
    docs = spark.createDataFrame([(i % 290, t, "kept") for i, t in enumerate(texts)], "id int, text string, found string")
    for piece in (7, 64):
        done = bpe.encode(docs, path, piece=piece).collect()
        got = sorted((str(r.row.text), tuple(r.found.ids)) for r in done)
        assert got == sorted((str(t), tuple(library.encode(t or "", add_special_tokens=False).ids)) for t in texts)
        assert {r.row.found for r in done} == {"kept"}
