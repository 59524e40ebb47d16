r"""Format multimodal conversations as training text and parse that text back into turns.

Each turn is rendered as ``<|im_start|>role\ncontent<|im_end|>\n``. Content parts are concatenated in order, with
text inlined and each image, audio clip or document replaced by a placeholder such as ``<|image|>``. All special
tokens start with ``<|``, which is escaped in roles and text so that a message cannot inject a turn or attachment.
Everything runs in the JVM with a single shuffle.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotlake.llm.expressions import let, null_to_empty

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_LINE_BREAK_IN_ROLE = "<|line_break|>"


class PartVisitor(ABC):
    """Visitor that computes one value per content part. Null or unknown part types are treated as text."""

    def visit(self, part: Column) -> Column:
        """Build an expression that dispatches on the part's type."""
        part_type = part["type"]
        return (
            F.when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .when(part_type == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


class PlaceholderVisitor(PartVisitor):
    """Renders a content part as escaped text or an attachment placeholder."""

    def text(self, part: Column) -> Column:
        return escape(null_to_empty(part["text"]))

    def image(self, part: Column) -> Column:
        return F.lit("<|image|>")

    def audio(self, part: Column) -> Column:
        return F.lit("<|audio|>")

    def document(self, part: Column) -> Column:
        return F.lit("<|document|>")


@dataclass(frozen=True)
class TokenCountVisitor(PartVisitor):
    """Counts the tokens that the model's encoders produce for a placeholder. Text parts yield null.

    Missing, non-positive or non-finite sizes default to the minimum of one patch, token or page.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return F.lit(None).cast("bigint")

    def image(self, part: Column) -> Column:
        return _ceil_units(part["width"] / self.patch_pixels) * _ceil_units(
            part["height"] / self.patch_pixels
        )

    def audio(self, part: Column) -> Column:
        return _ceil_units(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return _ceil_units(part["pages"]) * self.tokens_per_page


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` that is followed by a pipe, a backslash or the end of the string.

    Escaping a trailing ``<`` prevents adjacent parts from forming a special token when concatenated.
    """
    return F.regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`. Also works on concatenated escaped strings."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain text message."""
    fields = {"type": F.lit("text"), "text": text}
    return F.array(
        F.struct(
            *(
                fields.get(name, F.lit(None))
                for name in StructType.fromDDL(PART_SCHEMA).names
            )
        ).cast(PART_SCHEMA)
    )


def format_conversations(
    messages_df: DataFrame,
    token_counter: PartVisitor = TokenCountVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_record: int | None = None,
) -> DataFrame:
    """Build one training record per conversation from messages with ``conv_id``, ``turn``, ``role`` and ``parts``.

    All messages are kept, including duplicates, and sorted by turn, role and parts with nulls last. Null roles,
    text and parts are treated as empty, and null IDs are grouped into one conversation. Other columns are
    ignored. Empty input produces no records.

    Args:
        turns_per_record: Start a new ``segment`` at every turn number that is a multiple of this value. Each
            record is a single row, so set this if a conversation may be too large for one task.

    Returns:
        A DataFrame with ``conv_id``, ``segment``, the formatted ``text``, ``loss_spans`` covering the content of
        ``trained_roles`` (zero-based, in both code points and bytes), ``attachments`` with one entry per
        placeholder in text order, and their total token count as ``attachment_tokens``.
    """
    segment = (
        F.floor(F.col("turn") / turns_per_record)
        if turns_per_record
        else F.lit(0).cast("bigint")
    )
    parts = F.coalesce("parts", F.array())
    escaped_role = F.replace(
        escape(null_to_empty("role")), F.lit("\n"), F.lit(_LINE_BREAK_IN_ROLE)
    )
    partition_keys = ("conv_id", "segment") if turns_per_record else ("conv_id",)
    # Render text after repartitioning so that only the source parts are shuffled.
    turns_df = (
        messages_df.select(
            "conv_id", segment.alias("segment"), "turn", "role", parts.alias("parts")
        )
        .repartition(*partition_keys)
        .withColumn("opening", F.concat(F.lit(TURN_START), escaped_role, F.lit("\n")))
        .withColumn(
            "content", F.concat_ws("", F.transform("parts", PlaceholderVisitor().visit))
        )
    )
    turn_window = Window.partitionBy(*partition_keys).orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "parts"))
    )
    turn_struct = F.struct(
        _content_span(
            turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ).alias("span"),
        F.concat("opening", "content", F.lit(TURN_END)).alias("text"),
        F.col("role").isin(*trained_roles).alias("is_trained"),
        _extract_attachments(token_counter).alias("attachments"),
    )
    grouped_turns = turns_df.withColumn("turn", turn_struct).groupBy(
        "conv_id", "segment"
    )
    sorted_turns = F.col("turns")
    attachments = F.flatten(sorted_turns["attachments"])
    return grouped_turns.agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    ).select(
        "conv_id",
        "segment",
        F.concat_ws("", sorted_turns["text"]).alias("text"),
        F.filter(sorted_turns, lambda turn: turn["is_trained"])["span"].alias(
            "loss_spans"
        ),
        attachments.alias("attachments"),
        F.aggregate(
            attachments["n_tokens"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an unescaped ``role`` and ``content`` per turn, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        content = turn.substr(
            F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(TURN_END)
        )
        unescaped_role = unescape(
            F.replace(role, F.lit(_LINE_BREAK_IN_ROLE), F.lit("\n"))
        )
        return F.struct(
            unescaped_role.alias("role"), unescape(content).alias("content")
        )

    return F.transform(
        F.filter(F.split(text, re.escape(TURN_START)), lambda _, index: index > 0),
        parse_turn,
    )


def extract_masked_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated without a separator."""

    def extract_spans(text_bytes: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: text_bytes.substr(span["byte_start"] + 1, span["byte_length"]),
        )

    return unescape(
        F.concat_ws("", let(text.cast("binary"), extract_spans).cast("array<string>"))
    )


def _content_span(cumulative_window: WindowSpec) -> Column:
    fields = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        turn_end = F.sum(
            length_fn("opening") + length_fn("content") + len(TURN_END)
        ).over(cumulative_window)
        start = (turn_end - len(TURN_END) - length_fn("content")).cast("int")
        fields += [
            start.alias(f"{prefix}start"),
            length_fn("content").alias(f"{prefix}length"),
        ]
    return F.struct(*fields)


def _extract_attachments(token_counter: PartVisitor) -> Column:
    def build_attachment(part: Column) -> Column:
        fields = {
            "turn": F.col("turn"),
            "type": part["type"],
            "uri": part["uri"],
            "n_tokens": token_counter.visit(part),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.filter(
        F.transform("parts", build_attachment),
        lambda part: part["n_tokens"].isNotNull(),
    )


def _ceil_units(amount: Column) -> Column:
    return F.when((amount > 0) & (amount < float("inf")), F.ceil(amount)).otherwise(1)
