"""Conversations from reply trees: the best-ranked root-to-leaf paths as training text.

Messages that answer the same message are branches.  A path runs from a message that
answers nothing down to one that nobody answered.  Ancestors are found by self-joins
that double their reach each time, so a thread of a thousand replies takes ten.

Formatted turns look like ``### role: text</turn>`` and a line break.  The marks that
the template uses are escaped inside roles and texts, so a message that quotes them
can't end its own turn, and every text can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.llm.texts import stored

OPEN, ROLE_END, CLOSE = "### ", ": ", "</turn>\n"
# Control strings and what stands for them; the backslash itself goes first.
ESCAPES = {"\\": "\\s", "###": "\\h", "</turn>": "\\e"}
ROLE_ESCAPES = ESCAPES | {":": "\\c"}
LEARNED_ROLE = "assistant"


def escaped(text: Column, marks: dict[str, str] = ESCAPES) -> Column:
    for plain, code in marks.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column, marks: dict[str, str] = ESCAPES) -> Column:
    for plain, code in reversed(marks.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """(leaf, node, up): every message on the path of every leaf, ``up`` steps above it.

    ``messages`` has ``node`` and ``parent``, which may be structs.  A parent that is
    missing makes its answer a root.  Messages that answer each other in a circle have
    no root, so no path runs through them.
    """
    links = messages.select("node", "parent").where("parent is not null").distinct()
    known = messages.select(F.col("node").alias("parent")).distinct()
    hop = stored(links.join(known, "parent", "left_semi").select("node", "parent"), "replies")
    hops, most = [], messages.count()
    while not hop.isEmpty() and 1 << len(hops) <= most:
        hops.append(hop)
        further = hop.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        hop = stored(
            hop.join(further, "parent").select("node", F.col("above").alias("parent")), "replies"
        )
    answered = hops[0].select(F.col("parent").alias("node")) if hops else links.select("node")
    leaves = messages.select("node").distinct().join(answered, "node", "left_anti")
    leaves = leaves.join(hop.select("node"), "node", "left_anti")  # left over: circles
    paths = stored(leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).alias("up")), "paths")
    for power in reversed(range(len(hops))):
        higher = paths.join(hops[power], "node").select(
            "leaf", F.col("parent").alias("node"), (F.col("up") + (1 << power)).alias("up")
        )
        paths = stored(paths.union(higher), "paths")  # else the plan doubles each time
    return paths


def best_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` best paths of each tree as (tree, leaf, rank, turns).

    ``messages`` has tree, node, parent, role, text and score.  Paths rank by their
    mean score (null counts as zero), then by leaf.  ``turns`` is an array of (role,
    text) from the root down; null roles and texts are empty.  Only repeated rows of a
    node are repeated turns.
    """
    paths = root_to_leaf_paths(messages)
    scored = paths.join(messages.select("node", "tree", "score"), "node")
    ranked = scored.groupBy("leaf").agg(
        F.min("tree").alias("tree"), F.avg(F.coalesce("score", F.lit(0.0))).alias("mean")
    )
    order = Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")
    chosen = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_tree)
    said = F.struct(
        (-F.col("up")).alias("at"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = (
        paths.join(chosen.select("leaf"), "leaf", "left_semi")
        .join(messages.select("node", "role", "text"), "node")
        .groupBy("leaf")
        .agg(F.sort_array(F.collect_list(said)).alias("turns"))
    )
    return chosen.join(turns, "leaf").select(
        "tree", "leaf", "rank", F.transform("turns", lambda t: t.dropFields("at")).alias("turns")
    )


def formatted(conversations: DataFrame) -> DataFrame:
    """``conversations`` with ``formatted`` text and ``loss``: the spans to learn from.

    A span is the (start, length) in characters of an assistant's escaped text.
    """
    turn = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(OPEN), escaped(t["role"], ROLE_ESCAPES), F.lit(ROLE_END)).alias("head"),
            escaped(t["text"]).alias("body"),
            (t["role"] == LEARNED_ROLE).alias("learned"),
        ),
    )
    pieces = conversations.withColumn("pieces", turn)
    start = F.struct(
        F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans")
    )

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["head"])
        length = F.length(piece["body"])
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        spans = F.when(piece["learned"], F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((begin + length + len(CLOSE)).alias("at"), spans.alias("spans"))

    text = F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE)))
    return pieces.select(
        *conversations.columns,
        F.array_join(text, "").alias("formatted"),
        F.aggregate("pieces", start, step)["spans"].alias("loss"),
    )


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.split(text, CLOSE)
    head = len(OPEN) + 1

    def turn(part: Column) -> Column:
        end = F.locate(ROLE_END, part)
        role = F.substring(part, F.lit(head), end - head)
        return F.struct(
            unescaped(role, ROLE_ESCAPES).alias("role"),
            unescaped(F.substring(part, end + len(ROLE_END), F.length(part))).alias("text"),
        )

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learned_text(text: Column, loss: Column) -> Column:
    """All text under the loss spans, unescaped, one after another."""
    parts = F.transform(
        loss, lambda span: unescaped(F.substring(text, span["start"] + 1, span["length"]))
    )
    return F.array_join(parts, "")


def threads(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations, where every turn answers the one before.

    ``turns`` has conv_id, turn, role and text; equal turn numbers follow by role, then text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("at"))
    return numbered.select(
        F.col("conv_id").alias("tree"),
        F.struct("conv_id", "at").alias("node"),
        F.when(F.col("at") > 1, F.struct("conv_id", (F.col("at") - 1).alias("at"))).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and digest what can be read back from the output."""
    output = stored(formatted(best_conversations(stored(threads(turns), "messages"))), "chats")
    read = read_turns(F.col("formatted"))
    said = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return output.select(
        F.col("tree").alias("conv_id"),
        "formatted",
        read.alias("read"),
        learned_text(F.col("formatted"), F.col("loss")).alias("learned"),
    ).select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
