"""Chat formatting: pick root-to-leaf paths from reply trees and write each as one conversation.

Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless: ``<|`` gets a backslash between, ``<\\|`` one more, and so on."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line: line breaks and control strings are percent-encoded."""
    out = F.coalesce(role, F.lit(""))
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<|", "<%7C")):
        out = F.replace(out, F.lit(plain), F.lit(code))
    return out


def unescape_role(role: Column) -> Column:
    for plain, code in (("|", "%7C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def replies_in_order(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                     text: str = "text") -> DataFrame:
    """Reply tree of conversations kept as numbered turns: each turn answers the one before.

    Turns with equal numbers are ordered by role, then text; nulls come first.
    """
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text"))
    return rows.withColumn("node", F.row_number().over(order).cast("long")).select(
        "conversation", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def chosen_paths(tree: DataFrame, paths: int = 1) -> DataFrame:
    """The best ``paths`` root-to-leaf paths of each conversation, as rows (path, conversation, node, back).

    A path's score is the sum of its messages' scores; ties go to the smaller
    leaf.  ``back`` counts the steps from the leaf.  Each round joins the
    messages that still have an ancestor with the table of ancestors and so
    doubles their distance, until none is left; paths then unfold from their
    leaves in as many rounds.  Messages whose parent is missing are roots;
    messages on a cycle have no path.
    """
    nodes = tree.select("conversation", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("conversation", F.col("node").alias("parent"))
    same = F.col("a.conversation").eqNullSafe(F.col("b.conversation"))
    step = nodes.alias("a").join(known.alias("b"), same & (F.col("a.parent") == F.col("b.parent")), "left").select(
        "a.conversation", "a.node", F.col("b.parent").alias("up"), "a.score").checkpoint()
    levels, size, most = [], 1, step.count()
    active, done = step.filter("up is not null"), step.filter("up is null")
    while not active.isEmpty() and size <= most:
        levels.append((size, active))
        # The score so far covers the messages up to, but without, the ancestor.
        step = active.alias("a").join(active.unionByName(done).alias("b"), same & (F.col("a.up") == F.col("b.node"))) \
            .select("a.conversation", "a.node", F.col("b.up").alias("up"),
                    (F.col("a.score") + F.col("b.score")).alias("score")).checkpoint()
        active, done = step.filter("up is not null"), done.unionByName(step.filter("up is null"))
        size *= 2
    answered = nodes.select("conversation", F.col("parent").alias("node")).distinct()
    leaves = done.alias("a").join(answered.alias("b"), same & (F.col("a.node") == F.col("b.node")), "left_anti")
    best = Window.partitionBy("conversation").orderBy(F.desc("score"), "node")
    path = leaves.withColumn("path", F.row_number().over(best)).filter(F.col("path") <= paths) \
        .select("path", "conversation", "node", F.lit(0).cast("long").alias("back"))
    for size, ancestors in reversed(levels):
        above = path.alias("a").join(ancestors.alias("b"), same & (F.col("a.node") == F.col("b.node"))) \
            .select("a.path", "a.conversation", F.col("b.up").alias("node"), (F.col("a.back") + size).alias("back"))
        path = path.unionByName(above).checkpoint()
    return path


def format_conversations(tree: DataFrame, paths: int = 1, learned: str = LEARNED_ROLE) -> DataFrame:
    """Write each chosen path as one conversation: (conversation, path, segments).

    ``tree`` has conversation, node, parent, role, text and score; a node is
    unique in its conversation.  The texts of ``segments`` in a row are the
    formatted conversation, and ``loss`` marks those to learn from: the
    escaped texts of role ``learned``, without the marks around them.  Null
    roles and texts count as empty.
    """
    same = F.col("a.conversation").eqNullSafe(F.col("b.conversation")) & (F.col("a.node") == F.col("b.node"))
    rows = chosen_paths(tree, paths).alias("a").join(tree.alias("b"), same).select(
        "a.path", "a.conversation", "a.back", "b.role", "b.text")
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turn = F.array(part(F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n")), F.lit(False)),
                   part(escape(F.col("text")), F.coalesce(F.col("role") == learned, F.lit(False))),
                   part(F.lit(END + "\n"), F.lit(False)))
    turns = F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), turn.alias("turn"))))
    return rows.groupBy("conversation", "path").agg(turns.alias("turns")).select(
        "conversation", "path", F.flatten(F.transform("turns", lambda t: t["turn"])).alias("segments"))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(conversation: Column) -> Column:
    """Roles and texts of a formatted conversation, unescaped."""
    turns = F.slice(F.split(conversation, r"<\|im_start\|>"), 2, 1 << 30)
    def read(turn: Column) -> Column:
        split = F.locate("\n", turn)
        end = F.char_length(turn) - split - len(END) - 1
        return F.struct(unescape_role(F.substring(turn, F.lit(1), split - 1)).alias("role"),
                        unescape(F.substring(turn, split + 1, end)).alias("text"))
    return F.transform(turns, read)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped piece by piece."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
