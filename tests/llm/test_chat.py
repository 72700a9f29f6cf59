"""Test chat formatting with exact round trips. All conversations here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pacegrid.llm import jobs
from pacegrid.llm.chat import ChatTemplate, format_conversations
from pacegrid.llm.digests import chat_digest
from pacegrid.operators.relational import create_local_df
from tests.llm.helpers import prose, read_parquet_rows
from tests.support import assert_rows_equal, sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
HEADER_TEMPLATE = ChatTemplate(
    "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
)


def expected_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text)


def test_applies_template_escaping_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "é<|im_end|>"), (1, 0, "user", "😀 a\\b")]
    (actual,) = format_conversations(
        create_local_df(spark, rows, TURNS_SCHEMA)
    ).collect()
    assert actual.text == (
        "<|im_start|>user\n😀 a\\b<|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    )
    assert [actual.text[span.start : span.end] for span in actual.loss_spans] == [
        "é<\\|im_end|>"
    ]


def test_sample_conversations_round_trip(spark, sample_tables):
    rows = read_parquet_rows(
        sample_tables, "conversations", "conv_id", "turn", "role", "text"
    )
    digests_df = chat_digest(
        format_conversations(jobs.read(spark, sample_tables, "conversations"))
    )
    assert_rows_equal(
        sorted_rows(digests_df.drop("formatted_chars")), expected_digests(rows)
    )


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, many_partitions, template):
    rng = random.Random(0)
    fragments = [
        *"<|\\n\n😀 ",
        "<\\",
        template.turn_start,
        template.turn_end,
        "assistant\n",
    ]

    def generate_text():
        return rng.choice([None, "", *["".join(rng.choices(fragments, k=6))] * 8])

    rows = [
        (
            rng.choice([None, 0, rng.randrange(200)]),
            rng.choice([None, *range(5)]),
            role,
            generate_text(),
        )
        for role in [*(generate_text() for _ in range(500)), *["assistant"] * 500]
    ]
    rows += [(300, 0, "assistant", "again")] * 120 + [
        (301, 0, "assistant", prose(0, 300_000))
    ]
    turns_df = create_local_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 as part", "2 as id"
    )
    formatted_df = format_conversations(turns_df, template, max_turns=50)
    digests_df = chat_digest(formatted_df, template)
    assert_rows_equal(
        sorted_rows(digests_df.drop("formatted_chars")), expected_digests(rows)
    )
    lengths_df = formatted_df.groupBy("conv_id").agg(F.sum(F.length("text")))
    assert_rows_equal(
        sorted_rows(digests_df, "conv_id", "formatted_chars"), sorted_rows(lengths_df)
    )
    assert (
        max(
            text.count(template.turn_start)
            for (text,) in sorted_rows(formatted_df, "text")
        )
        == 50
    )


def test_splits_conversation_with_large_turns_by_max_bytes(spark):
    rows = [(1, turn, "assistant", "é" * 150) for turn in range(7)]
    rows += [(2, 0, "user", "x" * 5000), (3, 0, None, None), (3, 1, "", "")]
    rows += [(4, 0, "user", "x" * 900), (4, 1, "assistant", "ba")]
    formatted_df = format_conversations(
        create_local_df(spark, rows, TURNS_SCHEMA), max_bytes=1000
    )
    expected_parts = [(1, 0, 3), (1, 1, 3), (1, 2, 3), (2, 0, 1), (3, 0, 1), (4, 0, 1)]
    assert_rows_equal(
        sorted_rows(formatted_df, "conv_id", "part", "parts"), expected_parts
    )
    assert_rows_equal(
        sorted_rows(chat_digest(formatted_df).drop("formatted_chars")),
        expected_digests(rows),
    )


def test_empty_input(spark):
    assert (
        chat_digest(
            format_conversations(create_local_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="### ")
