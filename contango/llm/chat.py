"""Chat formatting: conversations as marked-up text, and one training example per assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"
# Of turns with the same number; other roles, such as tools, come with the assistant's.
ORDER = ("system", "user", ASSISTANT)
# Strings that a chat template or tokenizer may read as control marks, each split after its first character.
CONTROLS = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>)"
ESCAPED = r"([<\[])\\(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """Puts a backslash after the first character of each control string, one more if there are some already."""
    return F.regexp_replace(text, CONTROLS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The exact inverse of `escape`."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """`(conv_id, formatted, replies)`, one row per conversation of `turns` (conv_id, turn, role, text).

    Turns are in order of `turn`, nulls first; of ties, a system text comes first and a reply after
    what it may answer, then texts go by role and content. Each is a start mark
    with the role, a line feed, the escaped text and an end mark, so that marks
    inside a text can't be taken for real ones. `replies` has the start and
    length of every assistant text in `formatted`. Null roles and texts count as
    empty. A conversation is one text, and so one row.
    """
    role = F.url_encode(F.coalesce(turns["role"], F.lit("")))
    place = F.coalesce(F.array_position(F.array(*map(F.lit, ORDER)), turns["role"]), F.lit(0))
    place = F.when(place > 0, place).otherwise(ORDER.index(ASSISTANT) + 1)
    rows = turns.select("conv_id", F.struct(turns["turn"], place.alias("place"), role.alias("role"), F.coalesce(
        turns["text"], F.lit("")).alias("text")).alias("by"))
    body = escape(F.col("by.text"))
    head = F.concat(F.lit(START), F.col("by.role"), F.lit("\n"))
    rows = rows.select("conv_id", "by", head.alias("head"), body.alias("body"))
    size = F.length("head") + F.length("body") + len(END) + 1
    before = Window.partitionBy("conv_id").orderBy("by").rowsBetween(Window.unboundedPreceding, -1)
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("by"))
    placed = rows.select("conv_id", F.struct(
        number.alias("n"), F.concat("head", "body", F.lit(END + "\n")).alias("piece"),
        (F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")).alias("start"),
        F.length("body").alias("chars"), (F.col("by.role") == ASSISTANT).alias("reply")).alias("t"))
    return placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.array_join(F.col("t.piece"), "").alias("formatted"),
        F.transform(F.filter("t", lambda t: t["reply"]), lambda t: F.struct(t["start"], t["chars"])).alias("replies"))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One example `(conv_id, example, context, reply)` per assistant turn of formatted conversations.

    The context is everything before the reply, the mark that opens it
    included; only the reply is to be trained on. A job that leaves out the
    contexts does not build them.
    """
    return conversations.select("conv_id", "formatted", F.posexplode("replies").alias("example", "at")).select(
        "conv_id", "example", F.expr("substring(formatted, 1, at.start)").alias("context"),
        F.expr("substring(formatted, at.start + 1, at.chars)").alias("reply"))


def read_turns(formatted: Column) -> Column:
    """The turns `(role, text)` of a formatted conversation, with roles and texts as they were."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))


def format_report(conversations: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """Reads formatted conversations back: counts and digests of their turns and of the text to train on.

    The text to train on is read from `examples`, by default those that `reply_examples` makes.
    """
    examples = reply_examples(conversations) if examples is None else examples
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    whole = conversations.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""))
        .alias("turns_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
    loss = examples.groupBy("conv_id").agg(F.array_join(
        F.sort_array(F.collect_list(F.struct("example", unescape(F.col("reply")).alias("text"))))["text"], "")
        .alias("loss")).withColumnRenamed("conv_id", "of")
    text = F.coalesce("loss", F.lit(""))
    return whole.join(loss, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", "n_turns", "turns_sha256", F.length(text).cast("long").alias("loss_chars"),
        digest(text).alias("loss_sha256"), "formatted_chars")
