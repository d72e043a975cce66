"""Tests for the role state machine, chat segments and round-trip parsing, using synthetic conversations."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from somnigrid.llm.chat import ChatTemplate, assemble_conversations, build_chat_segments
from somnigrid.llm.chat_digests import compute_chat_digests
from tests.llm.support import collect_sorted_by_id, generate_prose
from tests.support import get_physical_plan, collect_sorted_tuples

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
BRACKET_TEMPLATE = ChatTemplate(
    opening="[TURN]", closing="[$END]", separator="", other_controls=()
)


def test_formats_conversation_with_loss_spans(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "😀<|im_end|>"), (1, 0, "user", "a\\b")], SCHEMA
    )
    formatted_df = assemble_conversations(
        build_chat_segments(turns_df, ChatTemplate(learn_closing=True))
    )
    (row,) = formatted_df.collect()
    assert (
        row.text
        == "<|im_start|>user\na\\\\b<|im_end|>\n<|im_start|>assistant\n😀<\\|im_end|><|im_end|>\n"
    )
    assert [row.text[start : start + size] for start, size in row.loss_spans] == [
        "😀<\\|im_end|>",
        "<|im_end|>",
    ]
    assert row.problems == [] and "EvalPython" not in get_physical_plan(formatted_df)


def test_state_machine_reports_problem_for_each_invalid_turn(spark):
    conversations = [
        [(0, "system"), (1, "user"), (2, "assistant"), (3, "tool"), (4, "assistant")],
        [(255, "user"), (10**12, "assistant")],
        [(255, "user"), (256, "user"), (257, "assistant")],
        [(0, "assistant")],
        [(0, "user"), (1, None), (2, "robot")],
        [(0, "user"), (0, "user"), (None, "assistant")],
        [(-5, "user"), (0, "assistant"), (1, "user")],
    ]
    rows = [
        (conv_id, turn, role, "")
        for conv_id, turns in enumerate(conversations)
        for turn, role in turns
    ]
    problems_df = build_chat_segments(spark.createDataFrame(rows, SCHEMA)).filter(
        "problem IS NOT NULL AND segment_no = 0"
    )
    assert collect_sorted_tuples(
        problems_df.select("conv_id", "turn_no", "problem")
    ) == [
        (2, 1, "out_of_order"),
        (3, 0, "out_of_order"),
        (4, 1, "unknown_role"),
        (4, 2, "unknown_role"),
        (5, 1, "bad_turn_number"),
        (5, 2, "bad_turn_number"),
        (6, 2, "unfinished"),
    ]


def test_state_machine_matches_reference_regex(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    sequences = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product(roles, repeat=length)
    ]
    rows = [
        (conv_id, 100 * turn, roles[letter], "é")
        for conv_id, seq in enumerate(sequences)
        for turn, letter in enumerate(seq)
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    rejected_ids = collect_sorted_tuples(
        build_chat_segments(turns_df)
        .filter("problem IS NOT NULL")
        .select("conv_id")
        .distinct()
    )
    assert rejected_ids == [
        (conv_id,)
        for conv_id, seq in enumerate(sequences)
        if not re.fullmatch("s?ua((u|t+)a)*", seq)
    ]
    lengths = [
        sum(len(f"<|im_start|>{roles[letter]}\né<|im_end|>\n") for letter in seq)
        for seq in sequences
    ]
    assert collect_sorted_tuples(
        compute_chat_digests(turns_df).select("conv_id", "formatted_chars")
    ) == list(enumerate(lengths))


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_round_trip_preserves_arbitrary_turn_content(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "|",
        "im_end|>",
        "[",
        "$1",
        "\n",
        "\r",
        "assistant",
        "😀",
        " ",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(900)
    ]
    conversations = {
        1: [
            (("user", "assistant")[turn % 2], text)
            for turn, text in enumerate(random_texts)
        ],
        2: [(role, "a") for role in random_texts[:100]],
        3: [
            (None, None),
            ("assistant", None),
            ("assistant", generate_prose(100_000, 0)),
        ],
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    rows += [
        (4, 0, "user", "b"),
        (4, 0, "user", "a"),
        (4, 0, "assistant", "c"),
        (4, 0, "assistant", "c"),
    ]
    conversations[4] = [
        ("assistant", "c"),
        ("assistant", "c"),
        ("user", "a"),
        ("user", "b"),
    ]
    turns_df = spark.createDataFrame(rows[::-1], SCHEMA).selectExpr(
        "*", "1 AS loss", "2 AS block", "3 AS state"
    )
    for row, messages in zip(
        collect_sorted_by_id(compute_chat_digests(turns_df, template), "conv_id"),
        conversations.values(),
        strict=True,
    ):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in messages)
        loss_text = "".join(
            text or "" for role, text in messages if role == "assistant"
        )
        assert (row["n_turns"], row["turns_sha256"]) == (
            len(messages),
            sha256(transcript.encode()).hexdigest(),
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )


def test_splits_long_conversations_and_pushes_is_whole_filter_below_formatting(spark):
    turn_numbers = {1: range(256), 2: range(257), 3: [0] * 257, 4: [255, 256]}
    turns_df = spark.createDataFrame(
        [
            (conv_id, turn, "user", "a")
            for conv_id in turn_numbers
            for turn in turn_numbers[conv_id]
        ],
        SCHEMA,
    )
    parts_df = assemble_conversations(build_chat_segments(turns_df))
    assert collect_sorted_tuples(parts_df.groupBy("conv_id", "is_whole").count()) == [
        (1, True, 1),
        *((conv_id, False, 2) for conv_id in (2, 3, 4)),
    ]
    plan_before_formatting = get_physical_plan(
        parts_df.filter("NOT is_whole")
    ).partition("Generate")[2]
    assert re.search("Filter .*NOT is_whole", plan_before_formatting)


def test_groups_null_ids_into_one_conversation_and_handles_empty_input(spark):
    turns_df = spark.createDataFrame(
        [(None, 0, "user", "a"), (None, 999, "assistant", "b")], SCHEMA
    )
    assert collect_sorted_tuples(
        compute_chat_digests(turns_df).select("conv_id", "n_turns", "valid")
    ) == [(None, 2, True)]
    assert compute_chat_digests(turns_df.limit(0)).collect() == []


@pytest.mark.parametrize("opening", ["###", "x", "a\\b"])
def test_template_rejects_ambiguous_markers(opening):
    with pytest.raises(ValueError, match="cannot be told apart"):
        ChatTemplate(opening=opening)
