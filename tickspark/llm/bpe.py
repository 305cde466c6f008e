"""Byte-level BPE encoding and decoding with a vocabulary in the tokenizers library's JSON format.

Long texts are cut into pieces that are encoded in parallel and joined as a
tree: around each join, a window grows until both of its ends stand where the
tokens can't depend on what lies beyond, and is encoded again.  A stretch that
the split pattern leaves whole (a long run of letters, say) is joined in the
same way from leaves; there the window grows until its first and last token
agree with those already there.

Text splits into units that encode independently, and units repeat, so each
task keeps the units it has seen.
"""

from __future__ import annotations

import copy
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tickspark.llm.rows import annotate
from tickspark.session import spread_groups

# How a byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEAF_BYTES = 4096
# Characters to a piece; texts of more bytes are cut.
PIECE = 1 << 14
CACHE_UNITS = 100_000
_IDS = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))])
_TEXT = T.StructType([T.StructField("decoded", T.StringType())])


def _alphabet() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str, leaf: int = LEAF_BYTES) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.leaf, self.letters = leaf, _alphabet()
        byte = {c: b for b, c in enumerate(self.letters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.model = Tokenizer.from_file(path).model
        self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if self.special else None
        self.tokens = [b""] * (1 + max([*ranks.values(), *self.special.values()]))
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = token
        self.seen = _Units(self)
        # Tokens that begin with a space and a visible character, and those that end in one.
        self.opens = np.array([t[:1] == b" " and _visible(t[1:], 0) for t in self.tokens])
        self.closes = np.array([_visible(t, -1) for t in self.tokens])
        # For decoding, tokens are cut into parts of 8 bytes.
        self.parts = np.array([max(1, -(-len(t) // 8)) for t in self.tokens] + [1])
        self.first = np.concatenate([[0], np.cumsum(self.parts)[:-1]])
        padded = b"".join(t.ljust(8 * n, b"\0") for t, n in zip([*self.tokens, b""], self.parts.tolist()))
        self.bytes = np.frombuffer(padded, np.uint8).reshape(-1, 8)
        sizes = np.array([*map(len, self.tokens), 0])
        within = np.arange(len(self.bytes)) - np.repeat(self.first, self.parts)
        self.fill = np.arange(8) < np.clip(np.repeat(sizes, self.parts) - 8 * within, 0, 8)[:, None]

    def for_task(self) -> ByteBpe:
        """The same vocabulary with its own units, which go when the task drops it."""
        own = copy.copy(self)
        own.seen = _Units(self)
        return own

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        if self.marks is None:
            return np.frombuffer(self._plain(text), np.int32)
        return np.frombuffer(b"".join(
            np.int32(self.special[part]).tobytes() if k % 2 else self._plain(part)
            for k, part in enumerate(self.marks.split(text)) if part), np.int32)

    def _plain(self, text: str) -> bytes:
        # A single space between two other characters always begins a new unit.
        if re.search(r"\s | \s", text):
            first, *units = re.split(r"(?<=\S) (?=\S)", text)
        else:
            first, *units = text.split(" ")
        return self.unit(first) + b"".join(map(self.seen.__getitem__, units))

    def unit(self, text: str) -> bytes:
        """Ids of a unit as packed 32-bit numbers."""
        if len(text) * 4 <= self.leaf:
            ids = self.encoding.encode_ordinary(text)
        else:
            ids = []
            for piece in regex.findall(SPLIT, text):
                data = piece.encode()
                ids += self.unsplit(data) if len(data) > self.leaf else self.encoding.encode_ordinary(piece)
        return array("i", ids).tobytes()

    def merge(self, data: bytes) -> list[int]:
        """BPE of bytes that the split pattern doesn't divide."""
        return [t.id for t in self.model.tokenize("".join(map(self.letters.__getitem__, data)))]

    def unsplit(self, data: bytes) -> list[int]:
        """BPE of long undivided bytes: leaves first, then pairs of neighbours up to the root."""
        level = [self.merge(data[i:i + self.leaf]) for i in range(0, len(data), self.leaf)]
        while len(level) > 1:
            level = [self.join(*level[i:i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        return level[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of two neighbours' concatenation.

        A sequence of tokens is the encoding of its bytes exactly when each
        two neighbours in it are.  So the window is right as soon as its outer
        tokens are the ones that stood there before.
        """
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            window = self.merge(b"".join(self.tokens[i] for i in a + b))
            if (width >= len(left) or window[0] == a[0]) and (width >= len(right) or window[-1] == b[-1]):
                return left[:-width] + window + right[width:]
            width *= 2

    def meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the concatenation of two texts, from the ids of each.

        A single space between visible characters always begins a new unit.
        Around the join, the window grows to the nearest such place on either
        side, or to the end of the text.
        """
        def starts(ids: np.ndarray) -> np.ndarray:
            return np.flatnonzero(self.opens[ids[1:]] & self.closes[ids[:-1]]) + 1

        width = 16
        while not len(found := starts(left[-width:])) and width < len(left):
            width *= 2
        first = max(0, len(left) - width) + int(found[-1]) if len(found) else 0
        width = 16
        while not len(found := starts(right[:width])) and width < len(right):
            width *= 2
        last = int(found[0]) if len(found) else len(right)
        window = self.encode(self.decode(np.concatenate([left[first:], right[:last]])).decode())
        return np.concatenate([left[:first], window, right[last:]])

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """Ids of a text from those of its pieces: neighbours are joined in pairs, then the pairs, up to the whole."""
        while len(parts) > 1:
            parts = [self.meet(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of token ids; ids outside the vocabulary give nothing."""
        known = np.where((ids >= 0) & (ids < len(self.tokens)), ids, len(self.tokens))
        count, at = self.parts[known], self.first[known]
        if len(at) and count.max() > 1:
            ends = np.cumsum(count)
            at = np.repeat(at - ends + count, count) + np.arange(ends[-1])
        return self.bytes[at][self.fill[at]].tobytes()


def _visible(data: bytes, at: int) -> bool:
    """Whether the first (0) or last (-1) character of some bytes is whole and no white space."""
    text = data.decode("utf-8", "replace")
    return bool(text) and text[at] != "\ufffd" and not text[at].isspace()


class _Units(dict):
    """Ids of the units seen so far, with the space before them."""

    def __init__(self, bpe: ByteBpe) -> None:
        super().__init__()
        self.bpe = bpe

    def __missing__(self, unit: str) -> bytes:
        ids = self.bpe.unit(" " + unit)
        if len(self) < CACHE_UNITS and len(unit) <= 64:
            self[unit] = ids
        return ids


_LOADED: dict[str, ByteBpe] = {}


def load(path: str) -> ByteBpe:
    """The vocabulary at ``path``, read once in each Python process."""
    if path not in _LOADED:
        _LOADED[path] = ByteBpe(path)
    return _LOADED[path]


def encode(docs: DataFrame, path: str, text: str = "text", carry: list[str] | None = None,
           piece: int = PIECE) -> DataFrame:
    """Encode every whole text: ``found.ids`` beside the carried columns in ``row``.

    Special tokens written in a text become their ids.  A null text counts as
    empty and has no ids.  Texts of more than ``piece`` bytes are cut into
    pieces of so many characters, which are encoded in separate rows; only
    these texts are shuffled.  ``path`` must be readable on every executor.
    """
    def annotator():
        bpe = load(path).for_task()
        return lambda texts: {"ids": [bpe.encode((t or b"").decode()) for t in texts]}

    long = F.coalesce(F.octet_length(F.col(f"`{text}`").cast("string")) > piece, F.lit(False))
    short = annotate(docs.filter(~long), text, annotator, _IDS, carry=carry)
    row, ids = short.schema["row"], short.schema["found"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                whole, one = batch.column("text")[i].as_py(), batch.slice(i, 1)
                parts = [whole[k:k + piece] for k in range(0, len(whole), piece)]
                # Only the first piece takes the other columns along.
                rows = one.column("row").take(pa.array([0] + [None] * (len(parts) - 1), pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [rows, one.column("id").take(pa.array([0] * len(parts))), pa.array(range(len(parts)), pa.int64()),
                     pa.array(parts, pa.string())], names=["row", "id", "k", "text"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path).for_task()
        for batch in batches:
            for i in range(batch.num_rows):
                parts = batch.column("parts")[i].values.field("ids")
                whole = bpe.join_all([x.values.to_numpy() for x in parts])
                found = pa.StructArray.from_arrays([pa.array([whole], pa.list_(pa.int32()))], names=["ids"])
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(i, 1), found], names=["row", "found"])

    kept = docs.columns if carry is None else carry
    packed = docs.filter(long).select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row") if kept else F.struct(F.lit(1).alias("_")).alias("row"),
        F.monotonically_increasing_id().alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    pieces = packed.mapInArrow(cut, T.StructType([
        T.StructField("row", row.dataType), *[T.StructField(c, T.LongType()) for c in ("id", "k")],
        T.StructField("text", T.StringType())]))
    done = annotate(spread_groups(pieces, "id", "k"), "text", annotator, _IDS, carry=["row", "id", "k"])
    joined = spread_groups(done.select("row.*", "found.ids"), "id").groupBy("id").agg(
        F.first("row", ignorenulls=True).alias("row"), F.sort_array(F.collect_list(F.struct("k", "ids"))).alias("parts"))
    return short.unionByName(joined.select("row", "parts").mapInArrow(join, T.StructType([
        T.StructField("row", row.dataType), ids])))


def decode(docs: DataFrame, path: str, ids: str = "ids", carry: list[str] | None = None) -> DataFrame:
    """Decode every list of ids: ``found.decoded`` beside ``row``.

    Special tokens are written out; bytes that are no UTF-8 become U+FFFD; a
    null list counts as empty.
    """
    def annotator():
        bpe = load(path)
        return lambda lists: {"decoded": [bpe.decode(np.asarray(x, np.int32)).decode("utf-8", "replace")
                                          for x in lists]}
    return annotate(docs, ids, annotator, _TEXT, carry=carry)
