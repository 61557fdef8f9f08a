"""Chat formatting: a conversation's turns as one training text with a loss mask.

A conversation becomes, in turn order,

    <|im_start|>role<|im_sep|>text<|im_end|>

where adjacent turns of one role share one frame and are parted by a further ``<|im_sep|>``.
Control strings inside roles and texts, of this template and of the common ``<s>`` and
``[INST]`` ones, get a backslash after their first character, so no text can open or close a
turn; one more is added where some stand there already, which makes the step reversible.

Everything is a Spark expression. No array function copies what it has built so far, so the
work grows with a conversation's length and not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, PART, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: What follows the first character of a control string and any backslashes.
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """The text without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", r"$1$2")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, text (the formatted conversation) and segments.

    ``segments`` are the pieces of ``text`` in order, each with ``loss``: whether a model learns
    to write it, which holds for the assistant's own words alone. ``turns`` has conv_id, turn,
    role and text; other columns are ignored. Rows are ordered by turn, nulls first, ties by
    role and text; repeated rows stay. A null role or text reads as empty. Rows with a null
    conv_id form one conversation. A text may be empty or of any length up to what a row holds
    (the whole conversation is one value). An empty table gives an empty result.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def changes(at: Column) -> Column:
        return (at == 1) | (F.get("turns", at - 1)["role"] != F.get("turns", at - 2)["role"])

    starts = sorted_turns.withColumn("starts", F.filter(F.sequence(F.lit(1), F.size("turns")), changes))

    def merged(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("turns") + 1)
        return F.slice("turns", start, end - start)

    def framed(same_role: Column) -> Column:
        frame = F.lit(False)
        opening = _segment(F.concat(F.lit(TURN), escape(same_role[0]["role"])), frame)
        texts = F.transform(same_role, lambda t: F.array(
            _segment(F.lit(PART), frame), _segment(escape(t["text"]), t["role"] == LEARNED_ROLE)))
        return F.concat(F.array(opening), F.flatten(texts), F.array(_segment(F.lit(END), frame)))

    segments = F.flatten(F.transform(F.transform("starts", merged), framed))
    return starts.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.col("segments")["text"], "").alias("text"), "segments")


def read_turns(text: Column) -> Column:
    """The role and text of every turn of a formatted conversation, as ``array<struct<role, text>>``."""
    frames = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)
    parts = F.transform(frames, lambda f: F.split(F.substring_index(f, END, 1), r"<\|im_sep\|>"))
    read = F.transform(parts, lambda p: F.struct(
        unescape(p[0]).alias("role"), F.slice(p, 2, F.size(p) - 1).alias("texts")))
    return F.flatten(F.transform(read, lambda m: F.transform(m["texts"], lambda t: F.struct(
        m["role"].alias("role"), unescape(t).alias("text")))))


def read_learned(segments: Column) -> Column:
    """All text that a model learns to write, as the turns had it, without anything between."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def chat_format_report(turns: DataFrame) -> DataFrame:
    """Digests of what every formatted conversation holds, read back from its text and mask."""
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("text")).alias("turns"), read_learned(F.col("segments")).alias("learned"),
        F.char_length("text").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")
