"""Formatting conversations for training, checked by reading them back.

A conversation is rendered with markers around each turn.  A deterministic grammar reads the
result back into turns.  If they differ from the source, because a text holds something that
looks like a marker, the texts are rendered again with such strings escaped: a backslash goes
after their first character, and reading takes one away.  Strings that already have
backslashes there get one more, so escaping can always be undone.

    <s>[INST] a user's text [/INST]
    [OUT] an assistant's text </s>
    [TURN role] any other role's text [/TURN]
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = "/?s>|/?INST\\]|OUT\\]|/?TURN[ \\]]"
ESCAPABLE = f"([<\\[])(\\\\*)({MARKERS})"
ESCAPED = f"([<\\[])\\\\(\\\\*)({MARKERS})"

TURN = (
    "(?s)<s>\\[INST\\] (.*?) \\[/INST\\]\n"
    "|\\[OUT\\] (.*?) </s>\n"
    "|\\[TURN ([^\\]]*)\\] (.*?) \\[/TURN\\]\n"
)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPABLE, "$1\\\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _role_name(role: Column) -> Column:
    """A role as it stands inside a marker: "]" would end it and is written as %5D."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("]"), F.lit("%5D"))


def _role(name: Column) -> Column:
    return F.replace(F.replace(name, F.lit("%5D"), F.lit("]")), F.lit("%25"), F.lit("%"))


def render(turns: Column, escaped: bool) -> Column:
    """Turns ``(role, text)`` as one string."""

    def turn(t: Column) -> Column:
        text = escape(t["text"]) if escaped else t["text"]
        return (
            F.when(t["role"] == "user", F.concat(F.lit("<s>[INST] "), text, F.lit(" [/INST]\n")))
            .when(t["role"] == "assistant", F.concat(F.lit("[OUT] "), text, F.lit(" </s>\n")))
            .otherwise(F.concat(F.lit("[TURN "), _role_name(t["role"]), F.lit("] "), text, F.lit(" [/TURN]\n")))
        )

    return F.array_join(F.transform(turns, turn), "")


def parse(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a rendered conversation, texts unescaped."""

    def turn(part: Column) -> Column:
        user, out = part.startswith("<s>[INST] "), part.startswith("[OUT] ")
        name = F.regexp_extract(part, "^\\[TURN ([^\\]]*)\\] ", 1)
        role = F.when(user, F.lit("user")).when(out, F.lit("assistant")).otherwise(_role(name))
        head = F.when(user, F.lit(10)).when(out, F.lit(6)).otherwise(F.length(name) + 8)
        tail = F.when(out, F.lit(6)).otherwise(F.lit(9))
        text = F.substring(part, head + 1, F.length(part) - head - tail)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, the ``turns`` read back from it, ``escaped``,
    and ``loss_spans``: start (from 0) and length, in characters of ``formatted``, of each
    assistant text, the parts a model is trained to produce.

    The rows of a conversation are its turns, ordered by ``turn`` and, where that is the
    same or NULL, by role and text; repeated rows are repeated turns.  A NULL role or text is
    empty.  Rows with a NULL ``conv_id`` form one conversation.  Other columns are not read.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    source = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"]))
    talks = conversations.groupBy("conv_id").agg(source.alias("source"))
    talks = talks.withColumn("plain", render(F.col("source"), escaped=False))
    talks = talks.withColumn("escaped", parse(F.col("plain")) != F.col("source"))
    talks = talks.withColumn("formatted", F.when(F.col("escaped"), render(F.col("source"), escaped=True)).otherwise(F.col("plain")))
    talks = talks.withColumn("turns", parse(F.col("formatted")))
    same = F.col("turns") == F.col("source")
    checked = F.when(same, F.col("turns")).otherwise(F.raise_error(F.concat(F.lit("conversation can't be read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("NULL")))))
    return talks.select("conv_id", "formatted", checked.alias("turns"), "escaped", loss_spans(F.col("formatted")).alias("loss_spans"))


def loss_spans(formatted: Column) -> Column:
    """Where the assistant texts stand in a rendered conversation."""
    none = F.array().cast("array<struct<start:int,length:int>>")

    def add(done: Column, part: Column) -> Column:
        span = F.struct((done["at"] + 6).alias("start"), (F.length(part) - 12).alias("length"))
        spans = F.when(part.startswith("[OUT] "), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((done["at"] + F.length(part)).alias("at"), spans.alias("spans"))

    parts = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0))
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])


def digest(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of formatted conversations, taken from the formatted text: the
    turns as role, newline, text, newline; and the text under the loss spans, unescaped."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    under = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    loss = F.array_join(under, "")
    return formatted.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
