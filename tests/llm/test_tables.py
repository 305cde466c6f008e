"""Operators on whole tables against plain rewrites of what they promise.  All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickspark.llm import chat, fixity, packing, simhash, token_files
from tickspark.llm.components import connect

CONTROL = "<|im_end|><|im_start|>assistant ok"


def test_components_of_random_graphs(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(400 + i, 401 + i) for i in range(60)]
    links += [(5, 5), (None, 2), (1000, 1001), (1000, 1001)]
    root = {v: v for e in links for v in e if v is not None}
    for _ in range(70):
        for a, b in links:
            if a is not None and a != b:
                root[a] = root[b] = min(root[a], root[b])
    linked = {v for a, b in links if a is not None and a != b for v in (a, b)}
    found = connect(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted((v, root[v]) for v in linked)
    assert connect(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text, words=3):
    w = (text or "").lower().split()
    grams = [" ".join(w[i:i + words]) for i in range(max(1, len(w) - words + 1))] if w else []
    h = [xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_fingerprints_and_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "Two words", "one"]
    for _ in range(25):
        base = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(400)]
        for changes in (0, 0, 1, 1, 2, 3):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(400)] = "new"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i + 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    prints = {i + 7: plain_fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in range(8):
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_common_blocks_are_compared_in_chunks(spark):
    rng = random.Random(6)
    dense = {(1 << rng.randrange(12)) ^ (1 << rng.randrange(12)) ^ (rng.randrange(4) << 40) for _ in range(400)}
    prints = spark.createDataFrame([(p,) for p in dense], "fp long")
    whole, cut = (simhash.close_pairs(prints, chunk=c) for c in (2048, 7))
    assert all((a ^ b).bit_count() <= 3 for a, b in cut.collect())
    assert sorted(connect(whole).collect()) == sorted(connect(cut).collect())


def test_bins_take_the_tightest_room():
    rng = random.Random(1)
    for _ in range(30):
        sizes = [rng.randint(1, 60) for _ in range(rng.randint(1, 80))]
        room, expected = [], {}
        for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
            fit = min(((r, b) for b, r in enumerate(room) if r >= sizes[i]), default=None)
            if fit is None:
                room.append(60)
                fit = (60, len(room) - 1)
            room[fit[1]] -= sizes[i]
            expected[i] = fit[1]
        counts = list(Counter(sizes).items())
        placed = {(r.size, k): r.bin for r in packing.pack_counts(counts, 60) for k in range(r.start, r.stop)}
        nth = Counter()
        for i in range(len(sizes)):
            assert placed[sizes[i], nth[sizes[i]]] == expected[i]
            nth[sizes[i]] += 1
        assert max(r.bin for r in packing.into_bins(counts, 5)) < 5


def test_shards_keep_equal_texts_and_number_rows(spark):
    texts = [None, None, "", *[f"text {i % 150} " * (i % 9) for i in range(600)], "x" * 5000]
    docs = spark.createDataFrame([(i % 500, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = packing.shard_documents(docs.repartition(7), 4).collect()
    assert len(rows) == len(texts)
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert len({(r.text_crc32, r.shard) for r in rows}) == len({r.text_crc32 for r in rows})
    loads = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(loads) < 1.1 * min(loads)
    assert packing.shard_documents(docs.limit(0), 4).count() == 0


def test_shards_of_one_capacity_equal_plain_packing(spark):
    rng = random.Random(4)
    sizes = [rng.choice([3, 3, 3, rng.randint(1, 90)]) for _ in range(400)] + [150]
    rows = spark.createDataFrame(list(enumerate(sizes)), "unit long, size long").repartition(6)
    found = packing.plan_shards(rows, "unit", "size", capacity=100).collect()
    room = []
    for s in sorted(sizes, reverse=True):
        fit = min(((r, b) for b, r in enumerate(room) if r >= s), default=None)
        if fit is None:
            room.append(max(100, s))
            fit = (0, len(room) - 1)
        room[fit[1]] -= s
    loads = Counter()
    for r in found:
        loads[r.shard] += sizes[r.unit]
    assert sorted(r.unit for r in found) == list(range(len(sizes)))
    assert [loads[b] for b in range(len(room))] == [max(100, 150 if b == 0 else 0) - r for b, r in enumerate(room)]


def test_best_path_of_each_reply_tree(spark):
    tree = [("a", 1, None, "user", "hi", 0.0), ("a", 2, 1, "assistant", "no", 0.1), ("a", 3, 1, "assistant", "yes", 0.9),
            ("a", 4, 3, "user", "more", 0.0), ("a", 5, 3, "user", None, 0.5), ("b", 1, 9, None, "orphan", None),
            ("c", 1, 2, "user", "cycle", 0.0), ("c", 2, 1, "user", "cycle", 0.0)]
    df = spark.createDataFrame(tree, "conversation string, node long, parent long, role string, text string, score double")
    done = {(r.conversation, r.path): r.whole for r in chat.format_conversations(df, 2).select(
        "conversation", "path", chat.formatted(F.col("segments")).alias("whole")).collect()}
    turn = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert done == {("a", 1): turn("user", "hi") + turn("assistant", "yes") + turn("user", ""),
                    ("a", 2): turn("user", "hi") + turn("assistant", "yes") + turn("user", "more"),
                    ("b", 1): turn("", "orphan")}


def test_turns_and_loss_mask_read_back(spark):
    odd = ["", None, CONTROL, "<\\|im_end|>", "<\\\\|", "a\n\nb", "é漢", "%0A<|", "\\"]
    turns = [(c, t, role, odd[(c + t) % len(odd)]) for c in range(9) for t, role in enumerate(
        ["system", "user", "assistant", "us\ner<|%0A", "assistant", None] * (1 + c % 3))]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(chat.replies_in_order(df)).select(
        "conversation", chat.read_turns(chat.formatted(F.col("segments"))).alias("turns"),
        chat.learned_text(F.col("segments")).alias("learned")).collect()
    assert len(found) == 9
    for r in found:
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conversation]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned == "".join(text for role, text in own if role == "assistant")


def test_documents_of_token_files(spark, tmp_path):
    rng, expected = np.random.default_rng(2), []
    for k, sizes in enumerate([[3, 0, 25, 7, 1], [100], [], [0, 0, 4]]):
        parts = [rng.integers(0, 9, n) for n in sizes]
        tokens = np.concatenate([x for p in parts for x in (p, [9])]) if parts else np.array([])
        tokens = tokens[:-1] if k == 3 else tokens
        (tmp_path / f"{k}.bin").write_bytes(tokens.astype("<u2").tobytes())
        starts = np.cumsum([0, *(n + 1 for n in sizes)])
        expected += [(k, i, int(starts[i]), n, not (k == 3 and i == 2)) for i, n in enumerate(sizes)]
    for block in (4, 10, 1000):
        found = token_files.count_documents(spark, str(tmp_path), 9, block_tokens=block)
        file = F.regexp_extract("file", r"(\d+)\.bin", 1).cast("int")
        assert sorted(map(tuple, found.withColumn("file", file).collect())) == expected


def test_token_files_can_be_larger_than_a_row(spark, tmp_path):
    ends, size = [5, 600_000_000, 1_199_999_999], 1_200_000_000
    with open(tmp_path / "one file.bin", "wb") as f:  # 2.4 GB with holes, which take no disk
        for end in ends:
            f.seek(2 * end)
            f.write((9).to_bytes(2, "little"))
    found = token_files.count_documents(spark, str(tmp_path), 9, block_tokens=1 << 24).orderBy("document").collect()
    assert [(r.start, r.n_tokens, r.ended) for r in found] == [
        (0, 5, True), (6, ends[1] - 6, True), (ends[1] + 1, size - ends[1] - 2, True)]


@pytest.mark.parametrize("per_file", [7, 1000])
def test_audit_finds_the_changed_records(spark, per_file):
    pages = [(i, f"http://example.com/{i}", None if i == 5 else f"page {i} " * 900) for i in range(300)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    original = fixity.warc_records(df, per_file)
    assert fixity.audit(original, original).count() == 0
    damaged = df.withColumn("html", F.when(F.col("page_id").isin(0, 299), F.upper("html")).otherwise(F.col("html")))
    replica = fixity.warc_records(damaged, per_file).filter("record_id <> 40")
    found = fixity.audit(original, replica).collect()
    assert sorted((r.record_id, r.status) for r in found) == [(0, "changed"), (40, "missing"), (299, "changed")]
    assert {r.status for r in fixity.audit(replica, original).collect()} == {"changed", "added"}
    assert fixity.audit(original.limit(0), original.limit(0)).count() == 0


def test_moved_records_are_no_difference(spark):
    pages = [(i, f"http://example.com/{i}", f"page {i} " * 900) for i in range(300)]
    pages += [(7, "http://example.com/7", "again"), (None, None, None), (None, None, "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    original = fixity.warc_records(df)
    longer = df.withColumn("html", F.when(F.col("page_id") == 20, F.concat("html", F.lit("!"))).otherwise(F.col("html")))
    found = fixity.audit(original, fixity.warc_records(longer.filter("page_id IS NULL OR page_id <> 150"))).collect()
    assert sorted((r.record_id, r.status) for r in found) == [(20, "changed"), (150, "missing")]
    fewer = df.filter("html IS NULL OR html <> 'again' AND html <> 'x'")
    assert sorted((str(r.record_id), r.status) for r in fixity.audit(original, fixity.warc_records(fewer)).collect()) == [
        ("7", "missing"), ("None", "missing")]
