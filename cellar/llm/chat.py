"""Format chat turns made of typed parts into one training text per conversation.

A visitor turns every part of a message into text: text parts are escaped,
images, audio and documents become placeholders in their place, with the
attachment they refer to and the number of tokens the placeholder expands to.
Control strings inside texts are escaped reversibly, so a text can never open
or close a turn, and the formatted text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN = "<|turn|>"
END = "<|end|>"

# Strings that this template or common chat tokenizers treat as control strings, split after
# their first character: a backslash put there takes away their meaning.
CONTROL = r"([<\[])(\\*)(\||/?s>|<SYS>>|</SYS>>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|<SYS>>|</SYS>>|/?INST\])"

PART = (
    "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
)

# Tokens that a placeholder expands to: one per image patch, per slice of audio, and a fixed number per page.
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def escape_role(role: Column) -> Column:
    """Roles stand on a line of their own, so their line breaks are escaped too."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def is_attachment(part: Column) -> Column:
    return F.coalesce(part.type.isin("image", "audio", "document"), F.lit(False))


def part_text(part: Column) -> Column:
    """Visit one part: its placeholder, or its escaped text (any other type counts as text)."""
    return F.when(is_attachment(part), F.concat(F.lit("<|"), part.type, F.lit("|>"))).otherwise(
        escape(F.coalesce(part.text, F.lit("")))
    )


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment's placeholder stands for; at least 1, also where its size is unknown."""
    tokens = (
        F.when(part.type == "image", F.ceil(part.width / PATCH_PIXELS) * F.ceil(part.height / PATCH_PIXELS))
        .when(part.type == "audio", F.ceil(part.seconds * AUDIO_TOKENS_PER_SECOND))
        .otherwise(part.pages.cast("long") * TOKENS_PER_PAGE)
    )
    return F.greatest(tokens, F.lit(1).cast("long"))


def text_messages(conversations: DataFrame) -> DataFrame:
    """Plain text turns as messages with one text part."""
    part = F.struct(
        F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("uri"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages"),
    )
    return conversations.select("conv_id", "turn", "role", F.array(part.cast(PART)).alias("parts"))


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: formatted text, loss spans and attachments.

    ``messages`` has conv_id, turn, role and parts (an array of ``PART``).
    Returns conv_id, formatted, loss_spans (start and length in code points of
    each text of ``trained_role``) and attachments (uri, type and tokens in the
    order of their placeholders).

    Turns are ordered by ``turn`` (NULL first); equal turn numbers by role and
    text, so repeated rows stay as repeated turns.  NULL roles, texts and parts
    are empty.  Rows without a conv_id form one conversation.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    attachments = F.transform(
        F.filter(parts, is_attachment),
        lambda part: F.struct(part.uri.alias("uri"), part.type.alias("type"), expanded_tokens(part).alias("tokens")),
    )
    turns = messages.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, part_text), "").alias("body"),
        attachments.alias("attachments"),
    ).withColumn("head", F.concat(F.lit(TURN), escape_role(F.col("role")), F.lit("\n")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body", "attachments")
    written = F.concat("head", "body", F.lit(END))
    turns = turns.select(
        "conv_id",
        F.row_number().over(in_order).alias("place"),
        written.alias("written"),
        (
            F.sum(F.char_length(written)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
            - F.char_length("body") - len(END)
        ).alias("start"),
        F.char_length("body").cast("long").alias("length"),
        (F.col("role") == trained_role).alias("trained"),
        "attachments",
    )
    whole = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "written", "start", "length", "trained", "attachments"))).alias("turns")
    )
    return whole.select(
        "conv_id",
        F.array_join(F.col("turns.written"), "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda turn: turn.trained),
            lambda turn: F.struct(turn.start.alias("start"), turn.length.alias("length")),
        ).alias("loss_spans"),
        F.flatten(F.col("turns.attachments")).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn of a formatted text; placeholders stay as they are."""
    pieces = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(
        F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))),
        lambda piece: F.struct(
            unescape_role(F.substring_index(piece, "\n", 1)).alias("role"),
            unescape(
                F.substring(piece, F.locate("\n", piece) + 1, F.char_length(piece) - F.locate("\n", piece) - len(END))
            ).alias("text"),
        ),
    )


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss mask, in order, with nothing between them."""
    texts = F.transform(
        loss_spans, lambda span: unescape(F.substring(formatted, span.start.cast("int") + 1, span.length.cast("int")))
    )
    return F.array_join(texts, "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the result."""
    formatted = format_conversations(text_messages(conversations)).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
