"""Format conversations as training text.

A turn's content is a list of typed parts.  Each part is visited by its type: text is escaped and taken
over; an image, a piece of audio or a document becomes a placeholder, and what it stands for is recorded with the
number of tokens that it takes in training.  Everything is built from Spark SQL functions.

    <turn user>What is this? <image></turn>
    <turn assistant>A cat.</turn>

``<``, ``>`` and the backslash are escaped in texts and roles, so no text can look like a turn, a
placeholder or an escape, and :func:`read_turns` gets every text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens for each unit of an attachment: an image's tiles, seconds of audio, pages of a document.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}
#: Type of a part; text has ``text``, the others have ``ref`` and ``units``.
PARTS = "array<struct<type: string, text: string, ref: string, units: int>>"
#: What stands for each control character.  No replacement holds another's control character, so
#: they can be undone in reverse order.
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}
TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    for control, instead in ESCAPES.items():
        text = F.replace(text, F.lit(control), F.lit(instead))
    return text


def unescape(text: Column) -> Column:
    for control, instead in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(instead), F.lit(control))
    return text


def text_part(text: str) -> Column:
    """A content of one text part; a null text is empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))).cast(PARTS)


def _visit(part: Column) -> Column:
    """The text that a part gives."""
    placeholder = F.concat(F.lit("<"), part["type"], F.lit(">"))
    return F.when(part["type"].isin(*UNIT_TOKENS), placeholder).otherwise(escape(F.coalesce(part["text"], F.lit(""))))


def _attached(part: Column) -> Column:
    units = F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(0))
    per_unit = F.coalesce(*(F.when(part["type"] == kind, n) for kind, n in UNIT_TOKENS.items()))
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), (units * per_unit).cast("long").alias("tokens"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss, attachments, attachment_tokens`` from rows of ``conv_id, turn, role, parts``.

    ``formatted`` holds the turns in order; ``loss`` the spans (start, length, in characters) of what the assistant says, which
    training learns from; ``attachments`` the placeholders' references, in order.  Turns with the same number
    go by role and content, and repeated rows are repeated turns; null numbers come first.  A null role or text is
    empty, a part of unknown type is taken as text, null parts and contents are empty.  Rows with a null ``conv_id``
    are one conversation.  Other columns are not looked at.  A conversation must fit into a task.
    """
    parts = F.filter(F.coalesce("parts", F.array().cast(PARTS)), lambda part: part.isNotNull())
    content = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _visit), "").alias("content"),
        F.transform(F.filter(parts, lambda part: part["type"].isin(*UNIT_TOKENS)), _attached).alias("attached"),
    )
    head = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">"))
    whole = content.withColumn("head", head).withColumn("line", F.concat("head", "content", F.lit(TURN_END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", "attached")
    placed = whole.select(
        "*",
        F.row_number().over(order).alias("at"),
        F.coalesce(F.sum(F.length("line")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    span = F.struct((F.col("before") + F.length("head")).alias("start"), F.length("content").cast("long").alias("length"))
    gathered = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "line", "attached"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss"),
    )
    return gathered.select(
        "conv_id",
        F.array_join("turns.line", "").alias("formatted"),
        "loss",
        F.flatten("turns.attached").alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, x: n + x["tokens"]))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``; placeholders stay in the text."""
    lines = F.filter(F.split(formatted, TURN_END), lambda line: line != "")
    return F.transform(
        lines,
        lambda line: F.struct(
            unescape(F.substring_index(F.substr(line, F.lit(len("<turn ") + 1)), ">", 1)).alias("role"),
            unescape(F.regexp_replace(line, "^<turn [^>]*>", "")).alias("text"),
        ),
    )


def read_loss(formatted: str, loss: str) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss, lambda span: unescape(F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int"))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text), read the output again, and sum it up.

    Checksums of all turns and of the text under the loss mask show whether a template loses or mixes anything.
    """
    turns = conversations.select("conv_id", "turn", "role", text_part("text").alias("parts"))
    read = format_conversations(turns).select(
        "conv_id", read_turns("formatted").alias("turns"), F.array_join(read_loss("formatted", "loss"), "").alias("learned"), F.length("formatted").alias("chars"), "attachment_tokens"
    )
    joined = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(joined, "UTF-8"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )
