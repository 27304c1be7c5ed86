"""Format conversations with text, images, audio and documents as training text, using only built-in Spark functions.

A turn is rendered as ``<turn>role<content>parts</turn>`` followed by a newline. Parts are separated by newlines, and
each attachment is replaced by a placeholder such as ``<image>``. Control tags inside a role or text are escaped with a
backslash after the ``<``, even if they are already escaped, so text cannot inject a turn and escaping is reversible.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.values import ColumnLike, as_column
from statloom.llm.crowds import number_hot_key_rows

PART_SCHEMA = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENT_KINDS = ("image", "audio", "document")
OPEN = "<turn>"
CONTENT = "<content>"
CLOSE = "</turn>\n"

_CONTROL_TAG_SUFFIX_PATTERN = rf"(\\*(?:/?turn|content|{'|'.join(ATTACHMENT_KINDS)})>)"


def escape(text: ColumnLike) -> Column:
    """Escape control tags in the text. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(as_column(text), F.lit("")),
        f"<{_CONTROL_TAG_SUFFIX_PATTERN}",
        r"<\\$1",
    )


def unescape(text: ColumnLike) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, rf"<\\{_CONTROL_TAG_SUFFIX_PATTERN}", "<$1")


def text_parts(text: ColumnLike) -> Column:
    """Build the parts array for a text-only turn."""
    return F.array(
        F.struct(F.lit("text"), as_column(text), *[F.lit(None)] * 5).cast(PART_SCHEMA)
    )


@dataclass(frozen=True)
class PartVisitor:
    """Defines the rendered text and token count for each kind of part.

    Subclass it for models that count tokens differently. An attachment of unknown size counts as one token.
    """

    chars_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def text_tokens(self, text: Column) -> Column:
        """Estimate the token count from the text length, since no tokenizer is run here."""
        return F.ceil(F.length(text) / self.chars_per_token)

    def visit_text(self, part: Column) -> tuple[Column, Column]:
        """Return the escaped text and its estimated token count."""
        return escape(part["text"]), self.text_tokens(
            F.coalesce(part["text"], F.lit(""))
        )

    def visit_image(self, part: Column) -> tuple[Column, Column]:
        """Return the image placeholder and token count: one per patch, including partial patches."""
        return F.lit("<image>"), F.ceil(part["width"] / self.patch_pixels) * F.ceil(
            part["height"] / self.patch_pixels
        )

    def visit_audio(self, part: Column) -> tuple[Column, Column]:
        """Return the audio placeholder and token count: one per frame, rounded up."""
        return F.lit("<audio>"), F.ceil(
            part["seconds"] * self.tokens_per_second
        ).try_cast("int")

    def visit_document(self, part: Column) -> tuple[Column, Column]:
        """Return the document placeholder and token count: a fixed number per page."""
        return F.lit("<document>"), part["pages"].cast("bigint") * self.tokens_per_page

    def visit(self, part: Column) -> Column:
        """Render a part as ``kind``, ``uri``, ``text`` and ``n_tokens``. Null parts and unknown kinds count as text."""

        def render(kind: str, min_tokens: int) -> Column:
            text, n_tokens = getattr(self, f"visit_{kind}")(part)
            token_count = (
                F.greatest(n_tokens, F.lit(min_tokens)).cast("bigint").alias("n_tokens")
            )
            return F.struct(
                F.lit(kind).alias("kind"),
                part["uri"].alias("uri"),
                text.alias("text"),
                token_count,
            )

        attachments = (
            F.when(part["kind"] == kind, render(kind, 1)) for kind in ATTACHMENT_KINDS
        )
        return F.coalesce(*attachments, render("text", 0))


def _compute_part_spans(parts: Column, start_offset: Column) -> Column:
    """Replace the text of each rendered part with its ``start`` offset and ``length``."""

    def to_span(part: Column, index: Column) -> Column:
        start = F.aggregate(
            F.slice(parts, 1, index),
            start_offset,
            lambda acc, prev_part: acc + F.length(prev_part["text"]) + 1,
        )
        metadata = (part[name].alias(name) for name in ("kind", "uri", "n_tokens"))
        return F.struct(
            start.alias("start"), F.length(part["text"]).alias("length"), *metadata
        )

    return F.transform(parts, to_span)


def _total_tokens(parts: Column) -> Column:
    return F.aggregate(
        parts, F.lit(0).cast("bigint"), lambda acc, part: acc + part["n_tokens"]
    )


def format_chats(
    turns: DataFrame,
    parts: ColumnLike = "parts",
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 256,
    key: str = "conv_id",
) -> DataFrame:
    """Render conversation turns as training text.

    Each input row has a conversation key, a ``turn`` number, a ``role`` and an array of :data:`PART_SCHEMA` structs.

    The output has one row per ``segment`` of at most ``segment_turns`` turns, regardless of how they are numbered, so a
    very long conversation is distributed across tasks. Concatenating its segments gives the full conversation;
    ``is_whole`` marks single-segment conversations. Each row also has ``n_turns``, ``text``, the ``loss_spans`` of text
    parts written by ``loss_roles``, the ordered ``attachments`` with their URIs, ``attachment_tokens``, and the total
    token count ``expanded_tokens``. Segment numbers and start offsets are zero-based, and offsets count code points.

    A null role, text or parts array is treated as empty. Rows with duplicate turn numbers are all kept, ordered by role
    and text, and null turn numbers sort last. Rows with a null key are treated as one ordinary conversation.
    """
    rendered = turns.select(
        F.col(key).alias("conversation"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.transform(
            F.coalesce(as_column(parts), F.array()), lambda part: visitor.visit(part)
        ).alias("parts"),
    )
    header = F.concat(F.lit(OPEN), escape("role"), F.lit(CONTENT))
    body = F.array_join("parts.text", "\n")
    sort_keys = [F.isnull("turn"), "turn", "role", body, "parts"]
    # Use a single struct key: with separate keys, Spark would fold the constant ones out of the grouping and reshuffle.
    segment_key = f"struct(conversation, coalesce(number, 0) div {segment_turns} AS segment, number IS NULL AS is_whole)"
    window = Window.partitionBy("group").orderBy(*sort_keys)
    end_offset = F.sum(F.length("text")).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = (
        number_hot_key_rows(
            rendered, "conversation", sort_keys, "number", segment_turns
        )
        .selectExpr(f"{segment_key} AS group", "turn", "role", "parts")
        .repartition("group")
        .withColumn("text", F.concat(header, body, F.lit(CLOSE)))
        .withColumn("start", end_offset - F.length("text"))
        .withColumn(
            "parts",
            _compute_part_spans(F.col("parts"), F.col("start") + F.length(header)),
        )
    )
    loss_parts = F.filter(
        "parts", lambda part: (part["kind"] == "text") & F.col("role").isin(*loss_roles)
    )
    loss_spans = F.transform(
        loss_parts, lambda part: part.dropFields("kind", "uri", "n_tokens")
    )
    attachments = F.filter("parts", lambda part: part["kind"] != "text")
    markup_tokens = visitor.text_tokens(F.col("role")) + len((OPEN, CONTENT, CLOSE))
    turn = F.struct(
        "start", "text", loss_spans.alias("spans"), attachments.alias("attached")
    )
    segments = with_offsets.groupBy("group").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sum(_total_tokens(attachments)).alias("attachment_tokens"),
        F.sum(_total_tokens(F.col("parts")) + markup_tokens).alias("expanded_tokens"),
    )
    return segments.select(
        F.col("group.conversation").alias(key),
        "group.segment",
        "group.is_whole",
        F.size("turns").alias("n_turns"),
        F.array_join("turns.text", "").alias("text"),
        F.flatten("turns.spans").alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
        "attachment_tokens",
        "expanded_tokens",
    )


def parse_turns(formatted: ColumnLike) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn. Attachments remain as placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, CONTENT, 1), OPEN, -1)
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, CONTENT, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)


def extract_spans(formatted: ColumnLike, spans: ColumnLike) -> Column:
    """Extract the original, unescaped text of each span from formatted text."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )
