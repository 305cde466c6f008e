"""The corpus queries' columns and digests against plain Python over one small table."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tickspark.llm import queries

SPACED = "[^\x20\x09-\x0d]+"
STORY = " ".join(f"word{i * i % 97}" for i in range(120))
# Invented texts: copies, a near copy, a benchmark passage, made-up personal data, symbols, repeats and nothing at all.
TEXTS = [STORY, STORY, STORY.replace("word49", "other", 1), None, "", " \n\t ", "Alpha beta\nalpha beta\n\nAlpha beta\n# * $",
         "Mail jo.doe@example.org or +254 700 123 456, host 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111.",
         "the quick brown fox jumps over the lazy dog while the old cat sleeps " * 2, "naïve 漢字 ａ <|endoftext|> 1,250.00",
         "spam " * 200]
ITEMS = [("b1", "The QUICK brown fox, jumps over the lazy dog while the old cat sleeps"), ("a2", "漢字"), ("c3", None)]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", f"host{i % 2}", None if t is None else len(t)) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def groups(linked):
    """Smallest reachable index of every text, by repeated relabelling."""
    label = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, b in combinations(range(len(TEXTS)), 2):
            if linked(a, b):
                label[a] = label[b] = min(label[a], label[b])
    return label


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = re.findall(SPACED, lowered(text))
    return [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []


def test_contamination(spark, base):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    found = by_id(queries.benchmark_contamination(spark, base))
    for i, text in enumerate(TEXTS):
        doc, hit, items = words(text), set(), set()
        for item, passage in ITEMS:
            w = words(passage)
            for window in {tuple(w[k:k + 13]) for k in range(max(1, len(w) - 12))} if w else ():
                for at in range(len(doc)):
                    if tuple(doc[at:at + len(window)]) == window:
                        items.add(item)
                        hit.update(range(at, at + len(window)))
        assert tuple(found[i])[1:6] == (len(doc), len(hit), len(items), digest(",".join(sorted(items))),
                                        bool(hit) and 20 * len(hit) >= len(doc)), text


def test_shards(spark, base):
    found = by_id(queries.document_shards(spark, base))
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        assert (found[i].size, found[i].text_crc32, found[i].grown_shard) == (
            len(data) + 1, None if text is None else crc32(data), None)
    assert found[0].shard == found[1].shard
    for shard in {r.shard for r in found.values()}:
        slots = sorted(r.slot for r in found.values() if r.shard == shard)
        assert 0 <= shard < 8 and slots == list(range(len(slots)))


def test_quality_measures(spark, base):
    found = by_id(queries.document_quality(spark, base))
    for i, text in enumerate(TEXTS):
        words, lines = re.findall(SPACED, text or ""), (text or "").split("\n")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        doubled = sum(bool(re.search(SPACED, x)) and x in lines[:k] for k, x in enumerate(lines))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(found[i])[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                        doubled, len(repeated), failed), text
        assert not (failed and found[i].kept)


def test_fingerprints(spark, base):
    prints = []
    for text in TEXTS:
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles(text)]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    label = groups(lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = by_id(queries.near_duplicate_documents(spark, base))
    assert [(found[i].fingerprint, found[i].component_id) for i in found] == \
        [(f"{prints[i]:016x}", label[i]) for i in found]


def test_overlapping_sets(spark, base):
    sets = [set(shingles(t)) for t in TEXTS]
    label = groups(lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]))
    found = by_id(queries.overlapping_documents(spark, base))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == \
        {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert label[2] == 0


def test_personal_data(spark, base):
    found = by_id(queries.personal_data(spark, base))
    text, spans = TEXTS[7], []
    for kind, value in (("email", "jo.doe@example.org"), ("ip", "10.0.0.25,"), ("card", "4111 1111 1111 1111"),
                        ("phone", "+254 700 123 456")):
        at, value = text.index(value), value.rstrip(",")
        spans.append(f"{kind}:{at}:{at + len(value)}")
    assert tuple(found[7])[1:6] == (1, 1, 1, 1, digest(",".join(spans)))
    assert set(spans) <= set(found[7].spans.split(","))
    assert tuple(found[3])[1:6] == (0, 0, 0, 0, digest(""))


def test_tokens(spark, base):
    library = Tokenizer.from_file(queries.tokenizer_path())
    library.no_truncation()
    library.no_padding()
    found = by_id(queries.document_tokens(spark, base))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert tuple(found[i])[1:] == (len(ids), digest(",".join(map(str, ids))),
                                       digest(library.decode(ids, skip_special_tokens=False))), text
