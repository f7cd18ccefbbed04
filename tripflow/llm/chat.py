"""Turn reply trees into training conversations.

Messages point to the message they answer. Self-joins that double the distance
each time find every message's root and the score of its whole branch; each
tree's best branches are then unrolled by the same joins and formatted, one
conversation each. The number of joins grows with the logarithm of the longest
branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import stored

START, BODY, END = "<|start|>", "<|message|>", "<|end|>"
#: Strings that chat models give a meaning to; inside a text they are broken by a backslash.
CONTROL = [START, BODY, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]


def escaped(text: Column) -> Column:
    """``text`` without control strings: backslashes are doubled and one is put into each control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for c in CONTROL:
        text = F.replace(text, F.lit(c), F.lit(c[0] + "\\" + c[1:]))
    return text


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def threads(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each a reply to the one before.

    Turns with equal or null numbers follow each other by role and text; null
    turns come first. Rows without a conv_id form one conversation.
    """
    n = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    name = lambda n: F.concat_ws("/", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), n.cast("string"))
    return turns.select("conv_id", "role", "text", n.alias("n")).select(
        "conv_id", "role", "text", name(F.col("n")).alias("message_id"),
        F.when(F.col("n") > 1, name(F.col("n") - 1)).alias("parent_id"), F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on each tree's best root-to-leaf paths: leaf, back (steps from the leaf), node.

    ``messages`` has message_id, parent_id and score. A branch's score is the
    sum over its messages (null: 0); ties go to the longer branch, then to the
    smaller leaf id. A message whose parent is missing is a root. Messages that
    answer each other in a circle have no root and are left out.
    """
    known = messages.select(F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    up = F.when(F.col("known"), F.col("parent_id"))
    at = stored(messages.join(known.distinct(), "parent_id", "left").select(
        F.col("message_id").alias("node"), up.alias("up"), F.when(up.isNull(), F.col("message_id")).alias("root"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).cast("long").alias("depth")), "replies")
    leaves = at.select("node").join(at.select(F.col("up").alias("node")), "node", "left_anti")
    hops, open_before = [], None
    while (still := at.where("up is not null").count()) and still != open_before:
        hops.append(at.select("node", "up"))
        far = at.select(F.col("node").alias("up"), *[F.col(c).alias(f"_{c}") for c in ("up", "root", "total", "depth")])
        # messages that know their root already take no part in the join
        climbed = at.where("up is not null").join(far, "up", "left").select(
            "node", F.col("_up").alias("up"), F.coalesce("root", "_root").alias("root"),
            (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"))
        at = stored(at.where("up is null").select(*climbed.columns).union(climbed), "replies")
        open_before = still
    rank = F.row_number().over(Window.partitionBy("root").orderBy(F.desc("total"), F.desc("depth"), "node"))
    path = (at.where("root is not null").join(leaves, "node", "left_semi").withColumn("rank", rank)
            .where(F.col("rank") <= branches).select(F.col("node").alias("leaf"), F.lit(0).alias("back"), "node"))
    for k, hop in enumerate(hops):
        further = path.join(hop.where("up is not null"), "node").select("leaf", (F.col("back") + (1 << k)).alias("back"), F.col("up").alias("node"))
        path = stored(path.union(further), "paths")
    return path


def format_branches(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """One formatted conversation for each of a tree's best branches: conv_id, leaf, formatted, loss_mask.

    ``messages`` has conv_id, message_id (unique), parent_id, score, role and
    text; null roles and texts count as empty. Every turn is
    ``<|start|>role<|message|>text<|end|>``, with control strings in roles and
    texts escaped. ``loss_mask`` lists the (start, length) of the parts of
    ``formatted``, in characters, that a model should learn: the texts of the
    role ``learn``.
    """
    turn = F.struct(F.negative("back").alias("at"), escaped(F.coalesce("role", F.lit(""))).alias("role"),
                    escaped(F.coalesce("text", F.lit(""))).alias("text"), (F.col("role") == learn).alias("learn"))
    joined = best_branches(messages, branches).join(messages.withColumnRenamed("message_id", "node"), "node")
    turns = joined.groupBy("leaf").agg(F.first("conv_id").alias("conv_id"), F.sort_array(F.collect_list(turn)).alias("turns"))
    frame = F.lit(len(START + BODY))
    mask = F.aggregate(
        "turns", F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start: int, length: int>>").alias("mask")),
        lambda a, t: F.struct(
            (a["end"] + frame + F.length(t["role"]) + F.length(t["text"]) + len(END)).alias("end"),
            F.when(t["learn"], F.array_append(a["mask"], F.struct(
                (a["end"] + frame + F.length(t["role"])).alias("start"), F.length(t["text"]).alias("length"))))
            .otherwise(a["mask"]).alias("mask")),
        lambda a: a["mask"])
    text = F.array_join(F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit(BODY), t["text"], F.lit(END))), "")
    return turns.select("conv_id", "leaf", text.alias("formatted"), mask.alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    return F.transform(parts, lambda t: F.struct(
        unescaped(F.substring_index(F.substring(t, len(START) + 1, 2**31 - 1), BODY, 1)).alias("role"),
        unescaped(F.substring_index(t, BODY, -1)).alias("text")))


def describe_conversations(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from their text and loss mask."""
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss_mask", lambda m: unescaped(F.substring(F.col("formatted"), m["start"] + 1, m["length"]))), "")
    return formatted.select(
        "conv_id", F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
