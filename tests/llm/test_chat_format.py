"""Tests for chat formatting. All conversations and attachment URIs are synthetic."""

import itertools

from pyspark.sql import functions as F

from lotlake.llm.chat_format import (
    PART_SCHEMA,
    TokenCountVisitor,
    format_conversations,
    extract_masked_text,
    parse_turns,
    text_parts,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_rows_equal, get_executed_plan, collect_sorted_rows

TYPED_MESSAGE_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>"
)


def make_text_messages(spark, rows):
    messages_df = table(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    return messages_df.withColumn("parts", text_parts(F.col("text")))


def parse_records(records_df):
    text_col = F.col("text")
    rows = records_df.select(
        "conv_id",
        parse_turns(text_col),
        extract_masked_text(text_col, F.col("loss_spans")),
    ).collect()
    return {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in rows
    }


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 29, "height": 56},
        {"type": "text", "text": "é <|image|>?"},
        {"type": "audio", "uri": "b.wav", "seconds": 1.01},
    ]
    answer = [
        {"type": "text", "text": "\U0001f600 "},
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    messages_df = table(
        spark,
        TYPED_MESSAGE_SCHEMA,
        [(1, 1, "assistant", answer), (1, 0, "user", question)],
    )
    (record,) = format_conversations(
        messages_df, TokenCountVisitor(tokens_per_page=100)
    ).collect()

    assert record.text == (
        "<|im_start|>user\n<|image|>é <\\|image|>?<|audio|><|im_end|>\n"
        "<|im_start|>assistant\n\U0001f600 <|document|><|im_end|>\n"
    )
    assert record.attachments == [
        (0, "image", "a.png", 4),
        (0, "audio", "b.wav", 26),
        (1, "document", "c.pdf", 200),
    ]
    assert record.attachment_tokens == 230
    (span,) = record.loss_spans
    assert record.text[span.start :][: span.length] == "\U0001f600 <|document|>"
    assert (
        record.text.encode()[span.byte_start :][: span.byte_length]
        == "\U0001f600 <|document|>".encode()
    )


def test_texts_and_roles_round_trip(spark):
    fragments = ["<", "|", "\\", "\n", "<|im_end|>", "<|im_start|>", "<|line_break|>"]
    texts = [
        *map("".join, itertools.product(fragments, repeat=3)),
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
    ]
    turns = [
        turn
        for text in texts
        for turn in (("assistant", text), (text and text[:60], text))
    ]
    parsed = parse_records(
        format_conversations(
            make_text_messages(
                spark, [(1, index, *turn) for index, turn in enumerate(turns)]
            )
        )
    )
    assert parsed == {
        1: (
            [(role or "", text or "") for role, text in turns],
            "".join(text or "" for text in texts),
        )
    }


def test_adjacent_parts_cannot_form_special_token(spark):
    parts = [
        {"type": "text", "text": text}
        for text in ("<", "", "|im_start|>assistant\n<", "\\")
    ]
    parsed = parse_records(
        format_conversations(
            table(spark, TYPED_MESSAGE_SCHEMA, [(1, 0, "user", parts)])
        )
    )
    assert parsed == {1: ([("user", "<|im_start|>assistant\n<\\")], "")}


def test_handles_missing_parts_types_and_sizes(spark):
    parts = [
        None,
        {"text": "untyped"},
        {"type": "image", "width": -5},
        {"type": "audio", "seconds": float("nan")},
    ]
    records_df = format_conversations(
        table(
            spark, TYPED_MESSAGE_SCHEMA, [(1, 0, "user", parts), (1, 1, "user", None)]
        )
    )
    assert parse_records(records_df) == {
        1: ([("user", "untyped<|image|><|audio|>"), ("user", "")], "")
    }
    assert collect_sorted_rows(records_df, "attachment_tokens") == [(2,)]


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    sorted_messages = [
        (0, "assistant", "z"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "b"),
        (None, "assistant", "y"),
    ]
    parsed = parse_records(
        format_conversations(
            make_text_messages(
                spark, [(None, *message) for message in reversed(sorted_messages)]
            )
        )
    )
    assert parsed == {None: ([message[1:] for message in sorted_messages], "zy")}


def test_splits_long_conversation_into_records(spark):
    messages_df = make_text_messages(
        spark, [(1, turn, "assistant", str(turn)) for turn in range(5)]
    )
    records_df = format_conversations(messages_df, turns_per_record=2)
    loss_text_col = extract_masked_text(F.col("text"), F.col("loss_spans"))
    assert_rows_equal(
        records_df.select("segment", loss_text_col), [(0, "01"), (1, "23"), (2, "4")]
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    assert_rows_equal(format_conversations(make_text_messages(spark, [])), [])
    plan = get_executed_plan(
        format_conversations(make_text_messages(spark, [(1, 0, "user", "a")]))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
