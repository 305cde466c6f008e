"""Language identification with averaged hashed subword embeddings.

A document is the mean of the embeddings of its hashed subwords (3 and 4 byte
pieces of words, word ends included); a linear softmax turns the mean into
language probabilities.  Embeddings and softmax are trained together by
stochastic gradient descent on a bounded sample of labelled documents.  A part
of the sample is set aside to calibrate the probabilities and to find the score
below which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickspark.llm.rows import annotate

UNKNOWN = "und"
BUCKET_BITS = 16
ORDERS = (3, 4)
_FOUND = T.StructType([T.StructField("class", T.IntegerType()), T.StructField("score", T.DoubleType())])

# Letters stay, every other ASCII byte separates words; texts arrive in lower case.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Languages, the subwords' contributions to each language's logit, bias, temperature and threshold."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0


def subwords(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subwords of all texts in a row, and where each text's subwords begin (one more entry at the end)."""
    joined = b" ".join([b"", *(t or b"" for t in texts), b"    "])
    data = _LETTERS[np.frombuffer(joined, np.uint8)].astype(np.uint32)
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    n = int(bounds[-1])
    inner = data[1:] == 32
    pieces, ok = data[:n] | data[1:n + 1] << 8 | data[2:n + 2] << 16, ~inner[:n]
    hashed, valid = [], []
    for order in ORDERS:
        if order == 4:
            pieces, ok = pieces | data[3:n + 3] << 24, ok & ~inner[1:n + 1]
        hashed.append((pieces * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS))
        valid.append(ok)
    rows = np.stack(hashed, 1)[np.stack(valid, 1)]
    counts = np.concatenate([[0], np.cumsum(valid[0].astype(np.int64) + valid[1])])
    return rows, counts[bounds]


def train(texts: list[bytes], labels: list[str], dim: int = 16, epochs: int = 6, rate: float = 0.5,
          target: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the sample and calibrate on the rest.

    The temperature minimises the log loss of the calibration part; the
    threshold is the lowest score from which accepted predictions are right
    at the rate ``target``.
    """
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    rows, at = subwords(texts)
    bags = []
    for i in range(len(texts)):
        ids, counts = np.unique(rows[at[i]:at[i + 1]], return_counts=True)
        bags.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    order = rng.permutation(len(texts))
    held = order[:len(order) // 5]
    fit = order[len(order) // 5:]
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, dim)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dim, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, done = epochs * len(fit), 0
    for _ in range(epochs):
        for i in rng.permutation(fit):
            ids, share = bags[i]
            step = np.float32(rate * (1 - done / steps))
            mean = share @ embeddings[ids]
            error = _softmax(mean @ weights + bias)
            error[y[i]] -= 1
            # Sharing the document's gradient over its subwords makes steps tiny; scale by their number.
            embeddings[ids] -= np.float32(10) * step * np.outer(share / max(share.max(), 1e-9), weights @ error)
            weights -= step * np.outer(mean, error)
            bias -= np.float32(0.1) * step * error
            done += 1
    model = LanguageModel(languages, (embeddings @ weights).astype(np.float32), bias)
    if len(held):
        raw = np.stack([bags[i][1] @ model.logits[bags[i][0]] + bias for i in held])
        grid = np.geomspace(0.1, 20, 60)
        model.temperature = float(min(grid, key=lambda t: -np.log(
            _softmax(raw / t)[np.arange(len(held)), y[held]] + 1e-9).mean()))
        p = _softmax(raw / model.temperature)
        best = np.argsort(-p.max(1), kind="stable")
        right = np.cumsum(p.argmax(1)[best] == y[held][best]) / np.arange(1, len(best) + 1)
        good = np.flatnonzero(right >= target)
        model.threshold = float(p.max(1)[best[good[-1]]]) if len(good) else 1.0
    return model


def predict(model: LanguageModel, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Most probable language (index) of each text and its calibrated probability."""
    rows, at = subwords(texts)
    sums = np.zeros((len(texts), len(model.languages)), np.float64)
    filled = np.flatnonzero(at[1:] > at[:-1])
    if len(filled):
        # take() of one language at a time keeps the lookup table in cache.
        for k in range(len(model.languages)):
            sums[filled, k] = np.add.reduceat(np.ascontiguousarray(model.logits[:, k]).take(rows), at[filled],
                                              dtype=np.float64)
    p = _softmax((sums / np.maximum(1, np.diff(at))[:, None] + model.bias) / model.temperature)
    return p.argmax(1), p.max(1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def training_sample(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    per_language: int = 500, max_rows: int = 4000, max_languages: int = 200,
                    max_bytes: int = 20_000) -> DataFrame:
    """A bounded sample: about ``per_language`` rows of each of the most frequent languages.

    At most ``max_rows`` rows in all, none over ``max_bytes``; where that
    leaves fewer rows, it takes from every language alike.  Rows are chosen by
    a hash of their key, so the sample is the same in each run.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"),
                           (F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / (1 << 30)).alias("u")) \
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    seen = labelled.groupBy(F.col(lang).cast("string").alias("lang")).count() \
        .filter("lang is not null").orderBy(F.desc("count"), "lang").limit(max_languages)
    # In a language's own order this is about the row's rank, however frequent the language is.
    rank = F.col("u") * F.col("count")
    return rows.filter(F.octet_length("text") <= max_bytes).join(F.broadcast(seen), "lang") \
        .filter(rank < per_language).orderBy(rank, "text").limit(max_rows).select("text", "lang")


def fit(labelled: DataFrame, **sample: object) -> LanguageModel | None:
    """Train on a bounded sample of labelled rows; None if no row has a label and a letter."""
    rows = training_sample(labelled, **sample).withColumn("text", F.lower("text")).collect()
    return train([r.text.encode() for r in rows], [r.lang for r in rows]) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text",
             carry: list[str] | None = None) -> DataFrame:
    """Predict the language of every whole text.

    Adds struct ``found`` beside the carried columns in ``row``: ``lang_pred``,
    ``score`` (calibrated, 0 to 1) and ``accepted`` (the score reaches the
    calibrated threshold).  A null text, one without a letter, and any text
    when nothing could be learned get ``und``, score 0, not accepted.
    """
    model = model or LanguageModel([UNKNOWN], np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros(1, np.float32))
    names, threshold = F.array(*map(F.lit, model.languages)), model.threshold
    known = model.languages != [UNKNOWN]

    def annotator():
        def work(texts: list) -> dict:
            best, score = predict(model, texts)
            return {"class": best.astype(np.int32), "score": score}
        return work

    kept = docs.columns if carry is None else list(carry)
    lettered = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False)) & F.lit(known)
    ready = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("kept"), lettered.alias("lettered"),
                        F.lower(f"`{text}`").alias("text"))
    out = annotate(ready, "text", annotator, _FOUND, carry=["kept", "lettered"])
    lettered, score = F.col("row.lettered"), F.col("found.score")
    return out.select(F.col("row.kept").alias("row"), F.struct(
        F.when(lettered, F.get(names, F.col("found.class"))).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(lettered, score).otherwise(0.0).alias("score"),
        (lettered & (score >= threshold)).alias("accepted")).alias("found"))
