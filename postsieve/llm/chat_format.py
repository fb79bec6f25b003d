"""Conversations with typed parts, flattened into training text.

A visitor turns each part of a message into text: text parts are escaped,
and images, audio and documents become placeholders whose order is that of
the recorded attachments. Every turn reads

    <|im_start|>ROLE<|im_sep|>CONTENT<|im_end|>

and the spans of what the assistant said make up the loss mask. Inside roles
and texts (neighbouring text parts count as one), ``<|`` is written ``<\\|``, and each such escape takes one more
backslash, so a text can neither open nor close a turn and reads back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.operators.fence import fence

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

PART_TYPE = ("struct<type:string, text:string, ref:string, width:long, height:long, "
             "seconds:double, pages:long>")
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1500


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def join_parts(parts: Column, placeholder, text, escaped) -> Column:
    """All parts of a message as one text.

    ``placeholder(part)`` is null for a part that is text. Neighbouring texts are
    joined before they are ``escaped``, so no control string can be pieced
    together from several parts.
    """
    def add(state: Column, part: Column) -> Column:
        mark = placeholder(part)
        return F.struct(
            F.when(mark.isNull(), state["done"]).otherwise(F.concat(state["done"], escaped(state["open"]), mark)).alias("done"),
            F.when(mark.isNull(), F.concat(state["open"], text(part))).otherwise(F.lit("")).alias("open"))

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(parts, nothing, add, lambda state: F.concat(state["done"], escaped(state["open"])))


class PartVisitor:
    """What each type of part becomes in the text, and how many tokens a model expands it to.

    A subclass can change the placeholders or the counts for another model.
    Sizes that are missing count as zero.
    """

    attachments = ("image", "audio", "document")

    def text(self, part: Column) -> Column:
        return F.coalesce(part["text"], F.lit(""))

    def placeholder(self, kind: str) -> Column:
        return F.lit(f"<|{kind}|>")

    def image_tokens(self, part: Column) -> Column:
        return F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)

    def audio_tokens(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND)

    def document_tokens(self, part: Column) -> Column:
        return part["pages"] * TOKENS_PER_PAGE

    def visit(self, part: Column) -> Column:
        """The placeholder of a part, null for text; a part of unknown or missing type counts as text."""
        mark = F.lit(None).cast("string")
        for kind in self.attachments:
            mark = F.when(part["type"] == kind, self.placeholder(kind)).otherwise(mark)
        return mark

    def tokens(self, part: Column) -> Column:
        count = F.lit(None).cast("long")
        for kind in self.attachments:
            count = F.when(part["type"] == kind, getattr(self, f"{kind}_tokens")(part)).otherwise(count)
        return F.coalesce(count, F.lit(0)).cast("long")


def text_content(text: Column) -> Column:
    """The content of a message that is one text."""
    missing = [F.lit(None).cast(kind).alias(name) for name, kind in (
        ("ref", "string"), ("width", "long"), ("height", "long"), ("seconds", "double"), ("pages", "long"))]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *missing))


def format_conversations(messages: DataFrame, visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """One row per conversation from ``conv_id``, ``turn``, ``role`` and ``content`` (an array of parts).

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (``start`` and
    ``length`` in characters of ``formatted``), ``attachments`` (``turn``,
    ``type``, ``ref`` and ``n_tokens``, in the order of their placeholders) and
    ``attachment_tokens``. Messages follow ``turn``, those without one first;
    ties follow role and text, and repeated rows are repeated messages. A null
    role or content is empty.
    """
    content = F.coalesce(F.col("content"), F.array().cast(f"array<{PART_TYPE}>"))
    body = join_parts(content, visitor.visit, visitor.text, escape)
    attached = F.transform(
        F.filter(content, lambda part: F.coalesce(part["type"].isin(*visitor.attachments), F.lit(False))),
        lambda part: F.struct(F.col("turn").alias("turn"), part["type"].alias("type"), part["ref"].alias("ref"),
                              visitor.tokens(part).alias("n_tokens")))
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(SEPARATOR))
    turns = messages.select("conv_id", "turn", "role", body.alias("body"), head.alias("head"), attached.alias("attached"))

    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "body")
    size = F.length("head") + F.length("body") + len(END)
    placed = turns.withColumn("at", F.row_number().over(order)).withColumn(
        "end", F.sum(size.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    length = F.length("body").cast("long")
    span = F.when(F.col("role") == "assistant",
                  F.struct((F.col("end") - len(END) - length).alias("start"), length.alias("length")))
    grouped = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "at", F.concat("head", "body", F.lit(END)).alias("text"), span.alias("span"), "attached"))).alias("turns"))
    return fence(grouped.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        F.array_compact("turns.span").alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
        F.aggregate(F.flatten("turns.attached"), F.lit(0).cast("long"),
                    lambda total, item: total + item["n_tokens"]).alias("attachment_tokens")),
        "formatted", "loss_spans", "attachments", "attachment_tokens")


def read_turns(formatted: Column) -> Column:
    """``role`` and ``text`` of every turn of a formatted conversation, as they were before formatting."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, 2, F.size(pieces)), lambda piece: F.struct(
        unescape(F.substring_index(piece, SEPARATOR, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(piece, SEPARATOR, -1), END, 1)).alias("text")))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape(
        F.substring(formatted, span["start"].cast("int") + 1, span["length"].cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of what formatted conversations say, read back from the formatted text."""
    read = fence(conversations.select(
        "conv_id", "formatted", "attachment_tokens", read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")), "turns", "loss")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "attachment_tokens")
