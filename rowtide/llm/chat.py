"""Chat formatting of reply trees.

Replies name their parent message. Self-joins that double their reach enumerate the paths from
each leaf to its root; branches are ranked by mean score, and each chosen path becomes one
formatted conversation. A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Inside texts, a backslash breaks up every string that could pass for a control
string of this or another common template; reading the format takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.storage import same, stored

TURN, END = "<|im_start|>", "<|im_end|>\n"
_LINE_BREAK = "<|br|>"
# rest of a control string after its first character: <s> </s> <|...|> [INST] [/INST]
_CONTROL_REST = r"(/?s>|\||/?INST\])"


def escape(text: Column) -> Column:
    """Add a backslash within every control string, also within already escaped ones."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_REST, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_REST, "$1$2$3")


def reply_paths(messages: DataFrame) -> DataFrame:
    """``tree_id``, ``leaf``, ``msg_id`` and ``height`` above the leaf for every root-to-leaf path.

    ``messages`` has tree_id, msg_id (unique in its tree) and parent_id. A message whose parent is
    null or missing is a root. Messages whose parents run in a circle reach no root and are on no path.
    """
    ids = messages.select("tree_id", "msg_id", "parent_id")
    parents = ids.select(F.col("tree_id").alias("t"), F.col("msg_id").alias("above"))
    jump = stored(ids.join(parents, same(ids["tree_id"], parents["t"]) & (ids["parent_id"] == parents["above"]))
                  .select("tree_id", "msg_id", "above"), "reply-jumps")
    jumps, most, n_jumps = [jump], ids.count().bit_length(), jump.count()
    while n_jumps and len(jumps) <= most:
        further = jump.select(F.col("tree_id").alias("t"), F.col("msg_id").alias("via"), F.col("above").alias("top"))
        jump = stored(jump.join(further, same(jump["tree_id"], further["t"]) & (jump["above"] == further["via"]))
                      .select("tree_id", "msg_id", F.col("top").alias("above")), "reply-jumps")
        jumps.append(jump)
        n_jumps = jump.count()
    replied = jumps[0].select(F.col("tree_id").alias("t"), F.col("above").alias("m"))
    endless = jumps[-1].select(F.col("tree_id").alias("t"), F.col("msg_id").alias("m"))
    no_leaf = replied.union(endless)
    leaves = ids.join(no_leaf, same(ids["tree_id"], no_leaf["t"]) & (ids["msg_id"] == no_leaf["m"]), "left_anti")
    paths = leaves.select("tree_id", F.col("msg_id").alias("leaf"), "msg_id", F.lit(0).cast("long").alias("height"))
    for k, jump in enumerate(jumps[:-1]):
        step = jump.select(F.col("tree_id").alias("t"), F.col("msg_id").alias("m"), "above")
        higher = paths.join(step, same(paths["tree_id"], step["t"]) & (paths["msg_id"] == step["m"])).select(
            "tree_id", "leaf", F.col("above").alias("msg_id"), F.col("height") + (1 << k))
        paths = stored(paths.union(higher), "reply-paths")
    return paths


def format_conversations(messages: DataFrame, best: int | None = None, loss_role: str = "assistant") -> DataFrame:
    """Format the ``best`` branches (default: all) of every tree of ``messages``, one row each.

    ``messages`` has tree_id, msg_id, parent_id, role, text and score. Branches rank by the mean
    score of their messages, then by length, then by leaf. Returns ``tree_id``, ``leaf``,
    ``formatted`` and ``loss_mask``: start and length, in characters of ``formatted``, of the texts
    of ``loss_role``. Null roles and texts are empty, null scores 0; rows without a tree_id form a
    tree of their own.
    """
    paths = reply_paths(messages).withColumnsRenamed({"tree_id": "t", "msg_id": "m"})
    on_path = same(messages["tree_id"], paths["t"]) & (messages["msg_id"] == paths["m"])
    if best is not None:
        scored = paths.join(messages.select("tree_id", "msg_id", "score"), on_path).groupBy("tree_id", "leaf").agg(
            F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"), F.count(F.lit(1)).alias("n"))
        rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("mean"), F.desc("n"), "leaf"))
        chosen = scored.withColumn("rank", rank).where(F.col("rank") <= best).select(
            F.col("tree_id").alias("ct"), F.col("leaf").alias("cl"))
        paths = paths.join(chosen, same(paths["t"], chosen["ct"]) & (paths["leaf"] == chosen["cl"]), "left_semi")
    head = F.concat(F.lit(TURN), F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(_LINE_BREAK)), F.lit("\n"))
    turn = F.struct((-F.col("height")).alias("depth"), head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"),
                    F.coalesce(F.col("role") == loss_role, F.lit(False)).alias("loss"))
    turns = messages.join(paths, on_path).groupBy("tree_id", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))

    def mark(state: Column, t: Column) -> Column:
        begin, size = state["at"] + F.length(t["head"]), F.length(t["body"])
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct((begin + size + len(END)).alias("at"),
                        F.when(t["loss"], F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    return turns.select(
        "tree_id", "leaf",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", start, mark)["mask"].alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted conversation, as they were before formatting."""
    parts = F.split(formatted, r"<\|im_end\|>\n")

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(TURN) + 1))
        line = F.instr(body, "\n")
        return F.struct(unescape(F.replace(F.substr(body, F.lit(1), line - 1), F.lit(_LINE_BREAK), F.lit("\n"))).alias("role"),
                        unescape(F.substr(body, line + 1)).alias("text"))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) and digest what the format gives back.

    Rows of a conversation follow each other by turn, null first; rows of one turn by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = stored(conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("msg_id"), "role", "text",
        F.lit(0.0).alias("score")).withColumn("parent_id", F.col("msg_id") - 1), "conversation-messages")
    done = format_conversations(messages).select(
        F.col("tree_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
