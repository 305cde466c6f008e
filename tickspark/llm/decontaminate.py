"""Benchmark decontamination by Wu-Manber multi-pattern search.

The patterns are the benchmark items' windows of consecutive words.  A window
slides over the text by the shift that the block of bytes at its end allows;
only where the shift is zero do the patterns in the block's hash bucket get
compared.  Texts are cut into lanes that advance together, so that numpy does
each step for thousands of positions at once.
"""

from __future__ import annotations


from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickspark.llm.rows import annotate

WINDOW_WORDS = 13
ITEM_BLOCK_BYTES = 16 << 20
_PAD = 8
_LANE = 1024
_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType()))])

# A-Z become a-z; ASCII bytes other than letters and digits separate words.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                for c in range(256))


class _Table:
    """Shifts and suffix buckets of patterns of similar length."""

    def __init__(self, patterns: list[bytes]) -> None:
        self.least = min(map(len, patterns))
        self.block = min(8, self.least)
        self.bits = min(22, max(12, int(np.log2(len(patterns) * self.least)) + 4))
        self.shift = np.full(1 << self.bits, self.least - self.block + 1, np.int32)
        self.buckets: dict[int, list[bytes]] = defaultdict(list)
        heads = np.frombuffer(b"".join(p[:self.least] for p in patterns) + bytes(_PAD), np.uint8)
        blocks = np.ndarray(len(heads) - _PAD, "<u8", heads, strides=(1,))
        starts = np.arange(len(patterns)) * self.least
        for back in range(self.least - self.block, -1, -1):
            key = self.hash(blocks[starts + self.least - self.block - back])
            np.minimum.at(self.shift, key, back)
        for p, k in zip(patterns, self.mask(blocks[starts + self.least - self.block]).tolist()):
            self.buckets[k].append(p)
        self.suffixes = np.array(sorted(self.buckets), np.uint64)

    def mask(self, block: np.ndarray) -> np.ndarray:
        return block & np.uint64((1 << 8 * self.block) - 1)

    def hash(self, block: np.ndarray) -> np.ndarray:
        return (self.mask(block) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def search(self, data: bytes, size: int) -> Iterable[tuple[int, bytes]]:
        """Positions in ``data[:size]`` where a pattern occurs (``data`` has 8 more bytes)."""
        blocks = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))
        last = size - self.least
        at = np.arange(0, last + 1, _LANE)
        stop, offset = np.minimum(at + _LANE, last + 1), self.least - self.block
        while len(at):
            block = blocks[at + offset]
            step = self.shift[self.hash(block)]
            zero = step == 0
            if zero.any():
                here, block = at[zero], self.mask(block[zero])
                found = np.minimum(np.searchsorted(self.suffixes, block), len(self.suffixes) - 1)
                same = self.suffixes[found] == block
                for start, key in zip(here[same].tolist(), block[same].tolist()):
                    for p in self.buckets[key]:
                        if data.startswith(p, start):
                            yield start, p
                step[zero] = 1
            at = at + step
            going = at < stop
            at, stop = at[going], stop[going]


class WindowSearch:
    """Finds the windows of benchmark items in texts."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> None:
        self.owners: dict[bytes, set[str]] = defaultdict(set)
        for name, text in items:
            words = (text or "").encode().translate(_NORMAL).split()
            for i in range(max(1, len(words) - window + 1) if words else 0):
                self.owners[b" ".join(words[i:i + window])].add("" if name is None else str(name))
        classes: dict[int, list[bytes]] = defaultdict(list)
        for p in sorted(self.owners):
            classes[min(5, len(p).bit_length())].append(p)
        self.tables = [_Table(p) for p in classes.values()]

    def __call__(self, texts: list[bytes | None]) -> dict:
        """Words of each text, the word ranges covered by windows (flat: start, end, ...) and the items they are from."""
        joined = np.frombuffer(b"\n".join([b"", *((t or b"").translate(_NORMAL) for t in texts), b""]), np.uint8)
        # One space between words: drop a space after any separator.
        drop = np.zeros(len(joined), bool)
        np.logical_and(joined[1:] == 32, joined[:-1] <= 32, out=drop[1:])
        flat = joined[~drop]
        gap = flat <= 32
        words = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        bounds = np.searchsorted(words, np.flatnonzero(flat == 10))
        size, data = len(flat), flat.tobytes() + bytes(_PAD)
        spans: dict[int, set] = defaultdict(set)
        items: dict[int, set] = defaultdict(set)
        for table in self.tables:
            for start, p in table.search(data, size):
                if data[start - 1] <= 32 and data[start + len(p)] <= 32:
                    first = int(np.searchsorted(words, start))
                    doc = int(np.searchsorted(bounds, first, "right")) - 1
                    first -= int(bounds[doc])
                    spans[doc].add((first, first + p.count(b" ") + 1))
                    items[doc] |= self.owners[p]
        n = range(len(texts))
        return {"n_words": np.diff(bounds), "spans": [_union(spans[i]) if i in spans else [] for i in n],
                "items": [sorted(items[i]) if i in items else [] for i in n]}


def _union(spans: Iterable[tuple[int, int]]) -> list[int]:
    out: list[int] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def item_blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> list[DataFrame]:
    """The benchmark in blocks of about ``limit`` bytes each, by a hash of the items."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // limit) or 1
    return [rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i) for i in range(n)]


def find_benchmark_windows(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                           item_text: str = "text", window: int = WINDOW_WORDS, carry: list[str] | None = None,
                           block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """Find every benchmark window in every whole document.

    A window is ``window`` consecutive words of an item, or the whole item if
    it is shorter.  Returns the carried columns in ``row`` and, in ``found``:
    ``n_words``; ``n_hit``, the words inside any occurrence; ``items``, the
    items' ids as sorted strings (a null id gives an empty one, repeated ids
    count once); ``spans``, the covered word ranges (start, end, start, ...).
    Null and empty texts have no words and no hits.  The benchmark is searched
    in blocks of bounded size, one pass over the documents for all blocks.
    """
    kept = docs.columns if carry is None else list(carry)
    blocks = item_blocks(benchmark, item, item_text, block_bytes)
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    apart = text not in kept
    found = docs.select(row, F.col(f"`{text}`").alias("text")) if apart else docs.select(row)
    for k, rows in enumerate(blocks):
        items = [tuple(r) for r in rows.collect()]
        out = annotate(found, "text" if apart else ("row", text), lambda items=items: WindowSearch(items, window), _FOUND,
                       carry=found.columns if k < len(blocks) - 1 else [c for c in found.columns if c != "text"])
        found = out.select("row.*", F.col("found").alias(f"found{k}"))
    parts = [F.col(f"found{k}") for k in range(len(blocks))]
    items = F.array_sort(F.array_distinct(F.concat(*[p["items"] for p in parts])))
    spans = parts[0]["spans"] if len(parts) == 1 else _merged(F.concat(*[p["spans"] for p in parts]))
    signed = F.transform("spans", lambda at, i: F.when(i % 2 == 1, at).otherwise(-at))
    hit = F.aggregate(signed, F.lit(0).cast("long"), lambda a, x: a + x)
    return found.select("row", parts[0]["n_words"].alias("n_words"), items.alias("items"), spans.alias("spans")) \
        .select("row", F.struct("n_words", hit.alias("n_hit"), "items",
                                "spans").alias("found"))


def _merged(flat: F.Column) -> F.Column:
    """Union of word ranges that several searches have found."""
    return F.udf(lambda x: _union(zip(x[::2], x[1::2])), T.ArrayType(T.LongType()))(flat)


def contaminated(found: F.Column) -> F.Column:
    """True where benchmark windows cover at least a twentieth of the document's words."""
    return (found["n_hit"] > 0) & (found["n_hit"] * 20 >= found["n_words"])


def items_digest(items: F.Column) -> F.Column:
    return F.sha2(F.array_join(items, ","), 256)


def brute_force(text: str | None, items: list[tuple[str, str]], window: int = WINDOW_WORDS) -> tuple[int, int, list]:
    """Words, hit words and items of one text by comparing every window with every position."""
    words = (text or "").encode().translate(_NORMAL).split()
    hit, names = set(), set()
    for name, item in items:
        w = (item or "").encode().translate(_NORMAL).split()
        for p in [w[i:i + window] for i in range(max(1, len(w) - window + 1))] if w else []:
            for i in range(len(words) - len(p) + 1):
                if words[i:i + len(p)] == p:
                    hit |= set(range(i, i + len(p)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)
