"""Overlap groups against brute force over all pairs."""

import random

import pytest

from tickspark.llm import jaccard


def grams(text, words):
    w = [x for x in (text or "").translate(str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})).split()]
    return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def brute(rows, words, percent):
    sets, root = [grams(t, words) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and 100 * both >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    members = {}
    for i, (k, _) in enumerate(rows):
        members.setdefault(find(i), []).append(k)
    least = {r: min((k for k in ks if k is not None), default=None) for r, ks in members.items()}
    return sorted(((k, len(s), least[find(i)]) for i, ((k, _), s) in enumerate(zip(rows, sets))), key=str)


def corpus(seed):
    """Made-up texts: chains of edits around a few bases, shared passages, tiny and odd texts."""
    rnd = random.Random(seed)
    word = lambda: "w%d" % rnd.randrange(3000)
    passage = [word() for _ in range(40)]
    texts = []
    for base in range(6):
        now = [word() for _ in range(rnd.choice([9, 12, 40, 200]))] + passage * (base % 2)
        for _ in range(rnd.choice([3, 25])):
            now = list(now)
            now[rnd.randrange(len(now))] = word()
            texts.append(" ".join(now))
    texts += [texts[0]] * 5 + [texts[0].upper(), None, "", " \t", "one", "One", "one two", "a b c", "a b c d", "a a a a a"]
    ids = list(range(100, 100 + len(texts)))
    rnd.shuffle(ids)
    return list(zip(ids, texts)) + [(None, texts[0]), (None, "alone and without an id"), (ids[0], texts[0])]


@pytest.mark.parametrize("seed,words,percent", [(1, 3, 90), (2, 5, 80)])
def test_groups_equal_brute_force(spark, seed, words, percent):
    rows = corpus(seed)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = jaccard.overlapping_documents(table, words=words, percent=percent)
    assert sorted(map(tuple, got.collect()), key=str) == brute(rows, words, percent)


def test_empty_table(spark):
    assert jaccard.overlapping_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sets_that_differ_too_much_are_not_compared(spark, monkeypatch):
    # Made-up passages in a ring: each text shares one half with the text before it and one with the next.
    rnd = random.Random(3)
    halves = [" ".join("w%d" % rnd.randrange(10**6) for _ in range(60)) for _ in range(24)]
    table = spark.createDataFrame([(i, f"{halves[i - 1]} {halves[i]}") for i in range(24)], "doc_id long, text string")
    compared, linked = [], jaccard._linked
    monkeypatch.setattr(jaccard, "_linked", lambda pairs, *rest: compared.extend(pairs.collect()) or linked(pairs, *rest))
    got = jaccard.overlapping_documents(table, words=3, percent=90).collect()
    assert not compared and all(r.component_id == r.doc_id for r in got)
