"""Quality rules: measures of each document and the frequency of its lines in other documents of its host.

Only built-in functions are used, and for the long arrays of words those that
work on a whole array at once, so that everything runs in compiled JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LINE_DOCUMENTS = 4
LINE_SHARE = 0.01
DEPLETED_SHARE = 0.2
# Characters that count as symbols.
SYMBOLS = r"[#*$%&|<>]+"
# ASCII white space, which separates words.
SPACE = r"[ \t-\r]+"


def with_measures(docs: DataFrame, text: str, carry: list[str]) -> DataFrame:
    """``carry`` and the measures of every whole text; null has no words.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words inside 3-word windows that the text has twice or
    more.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    base = docs.select(*carry, F.array_remove(F.split(value, SPACE), "").alias("_w"), lines.alias("_l"),
                       (F.char_length(value) - F.char_length(F.regexp_replace(value, SYMBOLS, ""))).alias("n_symbols"))
    n = F.greatest(F.size("_w") - 2, F.lit(0))
    windows = F.arrays_zip(*[F.slice("_w", F.lit(i), n) for i in (1, 2, 3)]).cast("array<string>")
    base = base.select(*carry, F.size("_w").cast("long").alias("n_words"),
                       F.char_length(F.array_join("_w", "")).cast("long").alias("word_chars"),
                       F.col("n_symbols").cast("long"),
                       (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
                       windows.alias("_g"))
    kept = [c for c in base.columns if c != "_g"]
    # Sorted with their positions, equal windows are neighbours.
    placed = F.arrays_zip(F.col("_g").alias("g"), F.sequence(F.lit(0), F.size("_g") - 1).alias("i"))
    base = base.select(*kept, F.when(F.size("_g") > F.size(F.array_distinct("_g")), F.sort_array(placed)).alias("_s"))
    same = F.filter("_s", lambda s, j: (s["g"] == F.get("_s", j - 1)["g"]) | (s["g"] == F.get("_s", j + 1)["g"]))
    base = base.select(*kept, F.sort_array(same["i"]).alias("_i"))
    # A window adds three words, or as many as lie before the next repeated window.
    steps = F.zip_with(F.slice("_i", 2, 1 << 30), "_i", lambda after, at: F.least(F.lit(3), after - at))
    return base.select(*kept, F.coalesce(F.aggregate(steps, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(3))),
                                         F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """True for a document that is too short or mostly repeats itself."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def normal_line(line: Column) -> Column:
    """A line in lower case with single spaces, as it is compared between documents."""
    return F.trim(F.regexp_replace(F.lower(line), SPACE, " "))


def text_key(text: str) -> Column:
    return F.xxhash64(F.col(text).cast("string"))


def common_lines(docs: DataFrame, text: str = "text", host: str = "source", documents: int = LINE_DOCUMENTS,
                 share: float = LINE_SHARE) -> DataFrame:
    """For each text (``_host``, ``_text``) that loses lines: their hashes and number of words.

    A line is removed if more than ``share`` of its host's different texts
    have it, so that the verdict doesn't depend on the host's size; lines of
    ``documents`` texts or fewer stay, as they can be chance.  One text of the
    host (that with the smallest hash) keeps the line, so that no content is
    lost altogether.  Texts without a line don't count, and documents without
    a host share one.
    """
    lines = F.filter(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    hashed = F.transform(F.transform(lines, normal_line), lambda x: F.struct(
        F.xxhash64(x).alias("line"), (F.char_length(x) - F.char_length(F.replace(x, F.lit(" "), F.lit(""))) + 1)
        .alias("words")))
    texts = docs.select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host"), text_key(text).alias("_text"),
                        hashed.alias("lines")).groupBy("_host", "_text").agg(F.any_value("lines").alias("lines"))
    held = texts.select("_host", "_text", F.posexplode("lines").alias("at", "l")).groupBy("_host", "_text", "l.line") \
        .agg(F.sum("l.words").alias("words"), (F.min("at") == 0).alias("first")).checkpoint()
    # Every text has one first line.
    hosts = held.groupBy("_host").agg(F.count_if("first").alias("all"))
    common = held.groupBy("_host", "line").agg(F.count("*").alias("n"), F.min("_text").alias("keeper")) \
        .filter(F.col("n") > documents).join(hosts, "_host").filter(F.col("n") > share * F.col("all"))
    return held.join(common, ["_host", "line"]).filter("_text <> keeper").groupBy("_host", "_text") \
        .agg(F.sum("words").alias("lost_words"), F.collect_list("line").alias("lost_lines"))


def judge(docs: DataFrame, text: str = "text", host: str = "source", carry: list[str] | None = None) -> DataFrame:
    """Measures, losses and verdict of every document: ``found`` beside the carried columns in ``row``.

    ``kept`` is false if the base rules fail (``base_failed``), or if removing
    the host's common lines leaves under a fifth of the words.  ``lost_lines``
    has the hashes of the lines to remove (null: none).  Null and empty texts
    have no words and fail.
    """
    columns = docs.columns if carry is None else carry
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(f"`{text}`").alias("text"),
                       F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("_host"))
    rows = rows.withColumn("_text", text_key("text"))
    lost = common_lines(docs, text, host)
    whole = with_measures(rows, "text", ["row", "_host", "_text"]).join(lost, ["_host", "_text"], "left") \
        .withColumn("base_failed", base_failed())
    depleted = F.col("n_words") - F.coalesce("lost_words", F.lit(0)) < DEPLETED_SHARE * F.col("n_words")
    # A filter on the verdict must not move below the measures: it would compute the windows anew for each of them.
    # A row number (never negative) in the verdict holds it here.
    kept = ~F.col("base_failed") & ~depleted & (F.monotonically_increasing_id() >= 0)
    return whole.select("row", F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                        "base_failed", kept.alias("kept"), "lost_lines").alias("found"))


def without_lines(text: Column, lost: Column) -> Column:
    """The text without the lines whose hashes are in ``lost``."""
    return F.when(F.size(lost) > 0, F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(
        lost, F.xxhash64(normal_line(x)))), "\n")).otherwise(text)
