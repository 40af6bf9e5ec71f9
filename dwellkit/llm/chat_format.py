"""Chat formatting: root-to-leaf paths of reply trees as training conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.sources.storage import durable

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"

#: Control strings of this and other common templates: an opening sign and the rest.
_OPENING = r"([<\[])"
_REST = r"(?:\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash into control strings; existing ones get one more, so it is reversible."""
    return F.regexp_replace(text, rf"{_OPENING}(?=\\*{_REST})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"{_OPENING}\\(?=\\*{_REST})", "$1")


def _ancestors(nodes: DataFrame) -> list[DataFrame]:
    """Tables ``(tree, node, above, gained)`` of the 1st, 2nd, 4th, ... ancestor of each node.

    Each table is the previous one joined with itself; ``gained`` sums the scores
    of the ancestors passed.  Replies in a cycle keep an ancestor for ever: the
    loop ends when a table stops shrinking.
    """
    known = nodes.select("tree", F.col("node").alias("above"), F.col("score").alias("gained"))
    step = durable(nodes.select("tree", "node", F.col("parent").alias("above")).join(known, ["tree", "above"])
                   .select("tree", "node", "above", "gained"))
    levels, size, before = [], step.count(), None
    while size and size != before:
        levels.append(step)
        onward = step.select("tree", F.col("node").alias("above"), F.col("above").alias("top"),
                             F.col("gained").alias("more"))
        step = durable(step.join(onward, ["tree", "above"])
                       .select("tree", "node", F.col("top").alias("above"), (F.col("gained") + F.col("more")).alias("gained")))
        before, size = size, step.count()
    return levels


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The highest-scoring root-to-leaf paths of every reply tree.

    ``messages`` has ``tree, node, parent, score``.  Returns ``tree, branch`` (1 is
    best), ``node`` and ``depth`` (0 is the root).  A path's score is the sum over
    its messages; equal paths rank by the smaller leaf.  Paths are enumerated by
    joining nodes with their 2**k-th ancestors, so a chain of n replies takes
    log2(n) joins, and only chosen paths are expanded.
    """
    nodes = durable(messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")))
    levels = _ancestors(nodes)
    parents = nodes.select("tree", F.col("parent").alias("node")).where("node IS NOT NULL").distinct()
    paths = (nodes.join(parents, ["tree", "node"], "left_anti")
             .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up"), F.col("score").alias("total")))
    tops = paths
    for k, level in reversed(list(enumerate(levels))):  # the farthest ancestor of a leaf is its root
        tops = (tops.join(level, ["tree", "node"], "left")
                .select("tree", "leaf", F.coalesce("above", "node").alias("node"),
                        (F.col("up") + F.when(F.col("above").isNotNull(), 1 << k).otherwise(0)).alias("up"),
                        (F.col("total") + F.coalesce("gained", F.lit(0.0))).alias("total")))
    roots = nodes.where("parent IS NULL").select("tree", "node")
    tops = tops.join(roots, ["tree", "node"], "left_semi")  # not so for replies to a circle
    order = Window.partitionBy("tree").orderBy(F.desc("total"), "leaf")
    chosen = durable(tops.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
                     .select("tree", "branch", "leaf", F.col("up").alias("height")))
    members = chosen.select("tree", "branch", "height", F.col("leaf").alias("node"), F.lit(0).alias("up"))
    for k, level in reversed(list(enumerate(levels))):
        above = F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("node"), (F.col("up") + (1 << k)).alias("up")))
        members = (members.join(level, ["tree", "node"], "left")
                   .select("tree", "branch", "height", F.explode(F.array_compact(F.array(F.struct("node", "up"), above))).alias("at"))
                   .select("tree", "branch", "height", "at.node", "at.up"))
    return members.select("tree", "branch", "node", (F.col("height") - F.col("up")).alias("depth"))


def format_conversations(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """Format the best paths of reply trees, one conversation per row.

    ``messages`` has ``tree, node, parent, score, role, text``.  Returns ``tree``,
    ``branch``, ``text`` and ``loss``: the character ranges (``start``, ``length``) of
    ``text`` that training learns from, one per message of ``trained_role``.

    Of rows with the same tree and node, such as messages delivered twice, the one with
    the smallest parent, score, role and text counts (compared in this order, NULL
    first).  Rows without a tree or node are left out.  An empty table gives no rows.

    Roles and texts are escaped, so no message can imitate the template.  NULL
    roles and texts count as empty.  A reply whose parent is missing starts a
    conversation of its own; replies that only answer each other in a circle have
    no root and belong to none.  A conversation is one row, so it must fit one.
    """
    fields = F.struct("parent", "score", "role", "text")
    messages = (messages.where("tree IS NOT NULL AND node IS NOT NULL").groupBy("tree", "node")
                .agg(F.min(fields).alias("said")).select("tree", "node", "said.*"))
    rooted = messages.join(messages.select("tree", F.col("node").alias("parent"), F.lit(True).alias("_known")),
                           ["tree", "parent"], "left").withColumn("parent", F.when(F.col("_known"), F.col("parent")))
    said = messages.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("said"))
    turns = (best_paths(rooted, branches).join(said, ["tree", "node"])
             .select("tree", "branch", "depth", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY)).alias("head"),
                     escape(F.col("said")).alias("body"), (F.col("role") == trained_role).alias("trained"))
             .groupBy("tree", "branch").agg(F.sort_array(F.collect_list(F.struct("depth", "head", "body", "trained"))).alias("turns")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def advance(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["head"])
        length = F.length(turn["body"])
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct((begin + length + len(END)).alias("at"),
                        F.when(turn["trained"], F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    return turns.select("tree", "branch",
                        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
                        F.aggregate("turns", start, advance, lambda s: s["loss"]).alias("loss"))


def read_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted conversation."""
    turns = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.regexp_extract(t, r"(?s)^<\|turn\|>(.*?)<\|text\|>", 1)).alias("role"),
        unescape(F.regexp_extract(t, r"(?s)<\|text\|>(.*)$", 1)).alias("text")))


def read_loss(text: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped.

    Slices are taken from a fixed-width encoding, where each costs its own length.
    The blank before each keeps a first U+FEFF from being read as a byte order mark.
    """
    blank = F.encode(F.lit(" "), "UTF-32")
    parts = F.transform(F.array(F.encode(text, "UTF-32")), lambda wide: F.transform(loss, lambda s: unescape(F.substring(
        F.decode(F.concat(blank, wide.substr(s["start"] * 4 + 1, s["length"] * 4)), "UTF-32"), 2, 1 << 30))))
    return F.array_join(F.flatten(parts), "")


def linear_threads(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """Plain conversations as reply trees: every turn answers the one before it.

    Turns with equal or NULL numbers follow each other by role (users first) and text.
    Turns without a conversation id belong to no conversation: :func:`format_conversations`
    leaves them out.
    """
    order = Window.partitionBy("tree").orderBy("turn", F.desc("role"), "text")
    return (turns.select(F.col(conversation).alias("tree"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
            .withColumn("node", F.row_number().over(order))
            .select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text"))
