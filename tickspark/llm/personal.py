"""Personal data in texts: rules for well-formed cases, a trained tagger for the others.

The rules find e-mail addresses, IP addresses, payment card numbers and phone
numbers that pass their checks.  The tagger (a character-level BiLSTM with a CRF)
learns the same four kinds from labelled spans and adds what the rules miss, such
as card numbers with a wrong digit and phone numbers without a country code.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickspark.llm.rows import annotate
from tickspark.llm.tagger import PADDING, Tagger, classes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
Span = tuple[int, int, int]

_LOCAL = re.compile(r"([A-Za-z0-9._%+-]++)(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_SPAN = T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("start", T.LongType()),
                      T.StructField("end", T.LongType())])
_FOUND = T.StructType([T.StructField("base", T.ArrayType(_SPAN)), T.StructField("spans", T.ArrayType(_SPAN))])


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) that the rules find, by kind and start.

    Matches of a kind are taken from the left without overlap; one that fails
    its check is dropped and not tried again in part.  Every pattern runs in
    time proportional to the text.
    """
    found = []
    if "@" in text:
        found += [(0, *m.span()) for m in _LOCAL.finditer(text) if m[2]]
    found += [(1, *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def labelled_windows(contexts: Iterable[str], n: int = 4000, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Training windows: snippets of real text around invented values whose spans are known.

    Half of the windows hold personal data in many spellings; the others hold
    look-alikes (dates, versions, amounts, hexadecimal keys) or nothing.
    """
    rng = np.random.default_rng(seed)
    pick = lambda *options: options[rng.integers(len(options))]
    # Few different digits now and then, as in test numbers such as 4111 1111.
    digits = lambda k: "".join(map(str, rng.choice(rng.integers(0, 10, pick(2, 10, 10)), k)))
    word = lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, 9)))
    number = lambda: str(rng.integers(0, 256))
    personal = [
        lambda: word() + pick(".", "_", "", "-") + pick(word(), digits(2)) + "@" + word() + pick("", digits(1)) + "."
        + pick("example.", "") + pick("com", "org", "net", "de"),
        lambda: ".".join(number() for _ in range(4)),
        lambda: pick("", " ", "-", "").join([digits(4), digits(4), digits(4), digits(pick(4, 4, 4, 7))]),
        lambda: pick(f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}",
                     f"{digits(3)}-{digits(3)}-{digits(4)}", f"+{digits(2)} {digits(2)} {digits(7)}",
                     f"+{digits(2)}{digits(9)}")]
    harmless = [lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}", lambda: f"{digits(1)}.{digits(1)}",
                lambda: f"v{digits(1)}.{digits(1)}.{digits(1)}", lambda: digits(int(rng.integers(1, 9))),
                lambda: f"{digits(2)}:{digits(2)}", lambda: f"{digits(3)},{digits(3)}.{digits(2)}",
                lambda: 'token = "' + "".join(f"{v:x}" for v in rng.integers(0, 16, 40)) + '"',
                lambda: "".join(f"{v:x}" for v in rng.integers(0, 16, 30)), lambda: "@" + word(), lambda: ""]
    texts = [re.sub(r"[0-9@]", "", c) for c in contexts]
    texts = [c for c in texts if len(c) > 2 * WINDOW] or ["so it is said and then it was so " * 8]
    x, y = np.full((n, WINDOW), PADDING), np.zeros((n, WINDOW), np.int64)
    for row in range(n):
        kind = int(rng.integers(4)) if rng.random() < 0.5 else None
        value = personal[kind]() if kind is not None else pick(*harmless)()
        text = texts[rng.integers(len(texts))]
        cut = int(rng.integers(0, len(text) - WINDOW))
        # The value may begin before the window or end after it, as when a window cuts a text.
        at = int(rng.integers(-8, WINDOW - 4))
        left = text[cut:cut + max(0, at)]
        left = left[:-1] + pick(" ", " ", " ", "(", "\n", ":") if left else left
        right = pick(" ", " ", ". ", ", ", "!! ", ")", "\n", "### ", " | ")
        whole = (left + value[max(0, -at):] + right + text[cut + WINDOW // 2:])[:WINDOW]
        x[row, :len(whole)] = classes(np.frombuffer(whole.encode("utf-32-le"), np.uint32))
        if kind is not None:
            end = min(WINDOW, len(left) + len(value[max(0, -at):]))
            y[row, len(left):end] = 2 + 2 * kind
            if at >= 0 and end > len(left):
                y[row, len(left)] = 1 + 2 * kind
    return x, y


def train(contexts: Iterable[str], steps: int = 300) -> Tagger:
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.fit(*labelled_windows(contexts), steps=steps)
    return tagger


def fit(docs: DataFrame, text: str = "text", key: str = "doc_id", max_rows: int = 300,
        max_bytes: int = 20_000) -> Tagger:
    """Train a tagger; its context comes from at most ``max_rows`` texts.

    They are those with the smallest hashes of their keys, without texts of
    over ``max_bytes``.  The hashes are ranked first, so that no other texts
    leave their tasks.
    """
    hashed = F.xxhash64(F.lit("context"), key)
    ranked = docs.select(hashed.alias("h")).orderBy("h").limit(max_rows)
    last = ranked.agg(F.max("h")).first()[0]
    rows = docs.filter((hashed <= F.lit(last)) & (F.octet_length(text) <= max_bytes))
    return train([r.text for r in rows.select(hashed.alias("h"), F.col(text).alias("text"))
                  .orderBy("h", "text").limit(max_rows).collect()])


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Windows overlap by half, so that each character is decoded twice.  Every
    kind needs a digit or an @; windows without one are passed over.  Pieces of
    one kind that overlap or touch across windows are one span; where kinds
    compete, the longest span stays.
    """
    owner, start, rows = [], [], []
    for k, text in enumerate(texts):
        codes = None
        grid = sorted({w for m in _HINT.finditer(text)
                       for w in (m.start() // STRIDE * STRIDE, m.start() // STRIDE * STRIDE - STRIDE) if w >= 0})
        for w in grid:
            if codes is None:
                codes = classes(np.frombuffer(text.encode("utf-32-le"), np.uint32))
            part = codes[w:w + WINDOW]
            rows.append(part if len(part) == WINDOW else np.pad(part, (0, WINDOW - len(part)), constant_values=PADDING))
            owner.append(k)
            start.append(w)
    pieces: list[set[Span]] = [set() for _ in texts]
    for i in range(0, len(rows), 4096):
        tags = tagger.decode(np.stack(rows[i:i + 4096]))
        kind = (tags + 1) // 2
        begin = (kind > 0) & ((tags % 2 == 1) | (np.pad(kind, ((0, 0), (1, 0)))[:, :-1] != kind))
        for r, a in zip(*(v.tolist() for v in np.nonzero(begin))):
            same = (kind[r, a + 1:] == kind[r, a]) & ~begin[r, a + 1:]
            b = a + 1 + (len(same) if same.all() else int(np.argmin(same)))
            w, k = start[i + r], owner[i + r]
            value = texts[k][w + a:w + b]
            first = w + a + len(value) - len(value.lstrip())
            pieces[k].add((int(kind[r, a]) - 1, first, first + len(value.strip())))
    return [reconcile(p) for p in pieces]


def reconcile(pieces: Iterable[Span]) -> list[Span]:
    """Join the overlapping pieces of each kind, then keep the longest of overlapping spans."""
    joined: list[list[int]] = []
    for kind, a, b in sorted(p for p in pieces if p[1] < p[2]):
        if joined and joined[-1][0] == kind and a < joined[-1][2]:
            joined[-1][2] = max(joined[-1][2], b)
        else:
            joined.append([kind, a, b])
    return free_of([], sorted(map(tuple, joined), key=lambda s: (s[1] - s[2], s)))


def free_of(taken: list[Span], more: Iterable[Span]) -> list[Span]:
    """The spans of ``more``, first come first served, that overlap neither ``taken`` nor each other."""
    held, out = sorted((a, b) for _, a, b in taken), []
    reach = max((b - a for a, b in held), default=0)
    for kind, a, b in more:
        at = bisect_left(held, (a - max(reach, b - a), 0))
        clear = True
        while at < len(held) and held[at][0] < b:
            clear = clear and held[at][1] <= a
            at += 1
        if clear:
            insort(held, (a, b))
            reach = max(reach, b - a)
            out.append((kind, a, b))
    return out


def plausible(text: str, kind: int, start: int, end: int) -> bool:
    """Whether a tagged span has what its kind needs and isn't part of a longer word or number."""
    value = text[start:end]
    digits = sum(map(str.isdigit, value))
    if text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum():
        return False
    return (re.search(r"\w@\w", value) is not None, digits >= 4 and value.count(".") == 3, 13 <= digits <= 19,
            7 <= digits <= 15)[kind]


def spans_of(tagger: Tagger, texts: list[bytes | None]) -> tuple[list[list[Span]], list[list[Span]]]:
    """For each text, the rules' spans, and these with the tagger's that don't overlap them."""
    base: list[list[Span]] = [[] for _ in texts]
    spans = list(base)
    some = [i for i, t in enumerate(texts) if t and re.search(rb"[0-9@]", t)]
    whole = [texts[i].decode() for i in some]
    for i, t, more in zip(some, whole, tagged_spans(tagger, whole)):
        base[i] = rule_spans(t)
        spans[i] = sorted(base[i] + free_of(base[i], [s for s in more if plausible(t, *s)]))
    return base, spans


def find_personal_data(docs: DataFrame, tagger: Tagger, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Find personal data in every whole text: ``found`` beside the carried columns in ``row``.

    ``found.base`` has the rules' spans and ``found.spans`` these and the
    tagger's that don't overlap them, both as (kind, start, end) by kind and
    start; kind indexes ``KINDS``, positions count code points, the end is
    exclusive.  Null and empty texts have no spans.
    """
    def annotator():
        def work(texts: list) -> dict:
            return {k: [[dict(zip(("kind", "start", "end"), s)) for s in row] for row in v]
                    for k, v in zip(("base", "spans"), spans_of(tagger, texts))}
        return work
    return annotate(docs, text, annotator, _FOUND, carry=carry)


def redacted(text: str, spans: Iterable[Span]) -> str:
    """The text with each span replaced by its kind in brackets, such as [EMAIL].  Overlapping spans count as one."""
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], s[2], s[0])):
        if a >= at:
            out += [text[at:a], f"[{KINDS[kind].upper()}]"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, tagger: Tagger, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Every whole text without its personal data: ``found.text`` beside the carried columns in ``row``.

    Texts without personal data, null and empty ones stay as they are.
    """
    def annotator():
        return lambda texts: {"text": [redacted(t.decode(), s) if s else t
                                       for t, s in zip(texts, spans_of(tagger, texts)[1])]}
    return annotate(docs, text, annotator, T.StructType([T.StructField("text", T.StringType())]), carry=carry)


def written(spans: F.Column) -> F.Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])),
                        ",")
