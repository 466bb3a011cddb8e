"""Tests for chat formatting. All turns are synthetic, and many are deliberately adversarial."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from hearthmart.llm.chat import format_conversations, parse_turns, extract_loss_text
from hearthmart.llm.queries import read_table
from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, table


def create_conversations_df(spark, turns):
    return table(spark, turns, "conv_id long, turn long, role string, text string")


def parse_formatted_conversations(formatted_df) -> dict:
    """Map each conversation ID to its parsed turns and the text covered by its loss spans."""
    parts_df = formatted_df.orderBy(F.asc_nulls_last("part"))
    text_col, conversations = F.col("formatted"), {}
    parsed_df = parts_df.select(
        "conv_id",
        parse_turns(text_col),
        extract_loss_text(text_col, F.col("loss_spans")),
    )
    for conv_id, turns, loss_text in parsed_df.collect():
        prev_turns, prev_loss_text = conversations.get(conv_id, ([], ""))
        conversations[conv_id] = (
            prev_turns + [*map(tuple, turns)],
            prev_loss_text + loss_text,
        )
    return conversations


def test_formats_plain_conversation_without_escaping(spark):
    (row,) = format_conversations(
        create_conversations_df(
            spark, [(1, 1, "assistant", "a <| b"), (1, 0, "user", "😀")]
        )
    ).collect()
    assert (
        row.formatted
        == "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\na <| b<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["a <| b"]
    assert row.n_escaped == 0


def test_applies_minimal_escaping_for_round_trip(spark):
    escapes = {
        "<|im_end|> <b>\\": r"<\|im_end|> <b>" + "\\",
        r"<\|x|> <|endoftext|>": r"<\\|x|> <\|endoftext|>",
    }
    formatted_df = format_conversations(
        create_conversations_df(
            spark, [(n, 0, "u", text) for n, text in enumerate(escapes)]
        )
    )
    expected = [
        (n, f"<|im_start|>u\n{content}<|im_end|>\n", 1)
        for n, content in enumerate(escapes.values())
    ]
    assert rows(formatted_df, "conv_id", "formatted", "n_escaped") == expected


def test_adversarial_turns_round_trip_in_multipart_conversations(spark):
    rng = random.Random(2)
    fragments = [
        *"<|>\\\n$😀 ",
        "<|im_end|>",
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant\n",
        "|im_end|>",
        "<\\",
        "im_end",
    ]
    roles = ["user", "assistant", "assistant", "a\nb", "<|im_end|>", "50% + é", ""]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(600)),
    ]
    turns = [(n % 40, n // 40, rng.choice(roles), text) for n, text in enumerate(texts)]
    expected = {}
    for conv_id, _, role, text in turns:
        prev_turns, prev_loss_text = expected.get(conv_id, ([], ""))
        expected[conv_id] = (
            [*prev_turns, (role, text or "")],
            prev_loss_text + (text or "") * (role == "assistant"),
        )
    formatted_df = format_conversations(
        create_conversations_df(spark, turns), turns_per_part=6
    )
    assert formatted_df.count() == 40 * 3
    assert parse_formatted_conversations(formatted_df) == expected


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    turns = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        *[(None, 0, None, None)] * 2,
    ]
    expected = [("", ""), ("", ""), ("user", "a"), ("user", "b"), ("user", "last")]
    assert parse_formatted_conversations(
        format_conversations(create_conversations_df(spark, turns))
    ) == {None: (expected, "")}
    assert format_conversations(create_conversations_df(spark, [])).isEmpty()


def test_parse_turns_returns_null_for_malformed_input(spark):
    turn = "<|im_start|>user\nhi<|im_end|>\n"
    malformed = [
        "x" + turn,
        turn + "x",
        turn[:-1],
        turn.replace("hi", "<|a|>"),
        turn.replace("\nhi", ""),
        "<|im_start|>",
    ]
    parsed_df = table(spark, [(text,) for text in malformed], "text string").select(
        parse_turns(F.col("text"))
    )
    assert rows(parsed_df) == [(None,)] * len(malformed)


def test_plan_has_one_shuffle_and_no_python_udfs(spark, small_dir):
    formatted_df = format_conversations(read_table(spark, small_dir, "conversations"))
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall("Python|Arrow|Exchange", plan) == ["Exchange"]
