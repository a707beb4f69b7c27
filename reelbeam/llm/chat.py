"""Chat transcripts rebuilt from event logs and rendered for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is rendered as OPEN role CLOSE text END.
OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
#: Put behind the first character of a control string that a text contains; doubled where
#: the text has it itself. It is the word joiner, which is invisible.
GUARD = "⁠"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, position, role, text) of the logged conversations.

    ``events`` has conv_id, seq (order within the conversation), message (names a message of
    it), kind, role and text. A ``delta`` adds its text to the message; an ``edit`` replaces
    what the message had so far by its text; a ``regenerate`` discards it and begins anew.
    Null texts count as empty, a null kind as delta. The message keeps the place and role of
    its first event. Events of one message are brought together, never the whole log.
    """
    resets = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    parts = F.sort_array(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("position"), F.min_by("role", "seq").alias("role"), resets.alias("_reset"), parts.alias("_parts")
    )
    standing = F.filter("_parts", lambda p: F.col("_reset").isNull() | (p["seq"] >= F.col("_reset")))
    return folded.select(
        "conv_id", "position", "role", F.array_join(F.transform(standing, lambda p: p["text"]), "").alias("text")
    )


def escape(text: Column) -> Column:
    """``text`` (null: empty) without any control string; ``unescape`` gives it back."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit(GUARD), F.lit(GUARD * 2))
    return F.regexp_replace(doubled, r"([<\[])(?=/?INST\]|/s>)", "$1" + GUARD)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, f"{GUARD}({GUARD}?)", "$1")


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation: conv_id, segments and formatted.

    ``segments`` are (text, loss) in order; ``formatted`` joins them. Only texts of
    ``trained_role`` lie under the loss mask, without the marks around them. Null roles and
    texts are rendered as empty.
    """
    trained = F.coalesce(F.col("role") == F.lit(trained_role), F.lit(False))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turn = F.array(
        segment(F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(CLOSE)), F.lit(False)),
        segment(escape(F.col("text")), trained),
        segment(F.lit(END), F.lit(False)),
    )
    ordered = F.sort_array(F.collect_list(F.struct("position", turn.alias("turn"))))
    joined = messages.groupBy("conv_id").agg(ordered.alias("_turns")).select(
        "conv_id", F.flatten(F.transform("_turns", lambda t: t["turn"])).alias("segments")
    )
    return joined.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a rendered text, unescaped."""
    turns = F.filter(F.split(formatted, END, -1), lambda t: t.startswith(OPEN))

    def turn(rendered: Column) -> Column:
        halves = F.split(F.substr(rendered, F.lit(len(OPEN) + 1)), r"\[/INST\]", 2)
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(turns, turn)
