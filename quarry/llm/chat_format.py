"""Training examples from conversations: one for every assistant turn.

An example holds all turns before a reply as context and the reply itself, the
only part to train on. A turn is written as

    [INST]role<newline>text[/INST]      what the model reads
    <s>role<newline>text</s>            what the assistant says

A control string inside a text gets one backslash after its first character
(``[\\INST]``), or one more where it already has some, so no text can end a
turn and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"
_TURN = r"(?s)(?:\[INST\]|<s>)([^\n]*)\n(.*?)(?:\[/INST\]|</s>)"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _role(role: Column) -> Column:
    """A role on one line: a newline in it is written as backslash and n."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _read_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\")  # around each escaped backslash
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def expand_replies(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``reply`` (its place in the
    conversation from 0), ``example`` (the whole text), and ``loss_start`` and
    ``loss_chars``, the code points of the reply in it.

    If a conversation does not end with an assistant turn, one more example has
    all its turns and nothing to train on, so no turn is lost. Turns are in the
    order of ``turn``, then role and text; NULL roles and texts are empty, and
    rows without ``conv_id`` form one conversation. Extra columns are ignored.
    An example holds all that came before its reply, so a conversation has to
    fit into the memory of a task.
    """
    said = F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    talks = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def head(t: Column) -> Column:
        return F.concat(F.when(t["role"] == ASSISTANT, "<s>").otherwise("[INST]"), _role(t["role"]), F.lit("\n"))

    def tail(t: Column) -> Column:
        return F.when(t["role"] == ASSISTANT, "</s>").otherwise("[/INST]")

    written = talks.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["role"] == ASSISTANT).alias("reply"), head(t).alias("head"), escape(t["text"]).alias("body"), tail(t).alias("tail")
            ),
        ).alias("turns"),
    )
    last = F.size("turns") - 1
    at = written.select("conv_id", "turns", F.posexplode("turns").alias("reply", "t")).where(
        F.col("t.reply") | (F.col("reply") == last)
    )
    before = F.array_join(
        F.transform(F.slice("turns", F.lit(1), F.col("reply")), lambda t: F.concat(t["head"], t["body"], t["tail"])), ""
    )
    opened = at.select("conv_id", "reply", "t", F.concat(before, F.col("t.head")).alias("opened"))
    return opened.select(
        F.col("conv_id").alias(conv_id),
        "reply",
        F.concat("opened", "t.body", "t.tail").alias("example"),
        F.length("opened").cast("long").alias("loss_start"),
        F.when(F.col("t.reply"), F.length("t.body")).otherwise(0).cast("long").alias("loss_chars"),
    )


def read_back(examples: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """What the examples say, read from their text alone: per conversation
    ``turns`` (role and text of each), ``loss`` (all text to train on, in
    order) and ``formatted_chars`` (the length of all its examples)."""
    part = F.substring(F.col("example"), F.col("loss_start").cast("int") + 1, F.col("loss_chars").cast("int"))
    whole = examples.groupBy(conv_id).agg(
        F.max_by("example", "reply").alias("example"),
        F.sort_array(F.collect_list(F.struct("reply", unescape(part).alias("text")))).alias("replies"),
        F.sum(F.length("example")).cast("long").alias("formatted_chars"),
    )
    found = [F.regexp_extract_all("example", F.lit(_TURN), i) for i in (1, 2)]
    return whole.select(
        conv_id,
        F.zip_with(*found, lambda r, t: F.struct(_read_role(r).alias("role"), unescape(t).alias("text"))).alias("turns"),
        F.array_join(F.transform("replies", lambda r: r["text"]), "").alias("loss"),
        "formatted_chars",
    )
