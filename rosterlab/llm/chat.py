"""Chat formatting: one training example for every reply of a conversation.

An example holds all turns before a reply as context and then the reply, which alone is
trainable. Turns are written as ``<|im_start|>role``, a line end, the text, and
``<|im_end|>`` with a line end. Control strings inside roles and texts are escaped, so a
text can never open or close a turn, and :func:`read_turns` gets every turn back.

Turns are ordered by number (null first), then role and text; repeated rows are kept. Null
roles and texts count as empty. Turns after the last reply, or of a conversation without
one, come in a last example that has nothing to train on.

A prefix of a conversation repeats its earlier turns by design, so the output grows with
the square of a conversation's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
REPLY_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Free ``text`` of control strings, reversibly: a backslash is followed by b, p or n."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\b"))
    return F.replace(text, F.lit("<|"), F.lit("<\\p"))


def unescape(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("\\n"), F.lit("\n")), F.lit("\\p"), F.lit("|"))
    return F.replace(text, F.lit("\\b"), F.lit("\\"))


def reply_examples(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Examples of all conversations in ``turns`` (``conversation``, turn, role, text).

    Returns the conversation, ``example`` (from 1), ``formatted``, and the span of the
    reply in it: ``loss_start`` (characters before it) and ``loss_chars`` (0: no reply).
    """
    said = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    talks = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(said)).alias("said"))
    heads = F.transform("said", lambda t: F.concat(F.lit(START), F.replace(escape(t.role), F.lit("\n"), F.lit("\\n")), F.lit("\n")))
    texts = F.transform("said", lambda t: escape(t.text))
    talks = talks.select(conversation, "said", heads.alias("heads"), texts.alias("texts"))
    written = F.zip_with("heads", "texts", lambda h, t: F.concat(h, t, F.lit(END)))
    replies = F.filter(F.sequence(F.lit(1), F.size("said")), lambda i: F.element_at("said", i).role == REPLY_ROLE)
    talks = talks.select(conversation, "said", "heads", "texts", written.alias("written"), replies.alias("replies"))
    last = F.coalesce(F.try_element_at("replies", F.lit(-1)), F.lit(0))
    rest = F.when(last < F.size("said"), F.array(F.size("said"))).otherwise(F.array().cast("array<int>"))
    ends = talks.select("*", F.posexplode(F.concat("replies", rest)).alias("at", "upto"))
    trained = F.col("at") < F.size("replies")
    context = F.array_join(F.slice("written", F.lit(1), F.col("upto") - 1), "")
    head = F.element_at("heads", F.col("upto"))
    reply = F.element_at("texts", F.col("upto"))
    return ends.select(
        conversation,
        (F.col("at") + 1).alias("example"),
        F.concat(context, head, reply, F.lit(END)).alias("formatted"),
        F.when(trained, F.length(context) + F.length(head)).otherwise(0).alias("loss_start"),
        F.when(trained, F.length(reply)).otherwise(0).alias("loss_chars"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example as an array of (role, text)."""
    parts = F.split(formatted, r"<\|im_start\|>")
    parts = F.slice(parts, F.lit(2), F.size(parts))
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(p, "\n", 1)).alias("role"),
            unescape(
                F.substring(p, F.locate("\n", p) + 1, F.length(p) - F.locate("\n", p) - len(END))
            ).alias("text"),
        ),
    )


def trained_text(formatted: Column, start: Column, chars: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return unescape(F.substring(formatted, start + 1, chars))


def conversation_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the formatted examples of each conversation say, read back from them."""
    reply = F.when(F.col("loss_chars") > 0, trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_chars")))
    read = (
        reply_examples(turns, conversation)
        .groupBy(conversation)
        .agg(
            F.max_by("formatted", "example").alias("longest"),
            F.sort_array(F.collect_list(F.struct("example", reply.alias("text")))).alias("replies"),
            F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
        )
        .select(
            conversation,
            read_turns(F.col("longest")).alias("turns"),
            F.array_join("replies.text", "").alias("loss"),
            "formatted_chars",
        )
    )
    written = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
