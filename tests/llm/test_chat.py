"""Tests for chat formatting and lossless round-trip parsing. All turns are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cabstand.llm import chat
from cabstand.operators.lookup import BROADCAST_LIMIT_KEY
from cabstand.session import create_metadata_df
from tests.comparing import get_physical_plan
from tests.llm.building import LONG_TEXT, with_conflicting_columns

_ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def _create_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(create_metadata_df(spark, rows, schema))


def _collect_examples(spark, rows, template=chat.DEFAULT_TEMPLATE):
    examples_df = chat.assemble_examples(
        chat.format_turns(_create_turns_df(spark, rows), template)
    )
    parsed_df = examples_df.withColumn(
        "turns", chat.parse_turns(F.col("text"), template)
    )
    return {row.conv_id: row for row in parsed_df.collect()}


def test_formats_turns_with_markers_escaping_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "a\\b</s>"), (1, 0, "user", "[INST]")]

    [example] = _collect_examples(spark, rows).values()

    assert example.text == r"<s>[INST][\INST][/INST][REPLY]a\\b<\/s></s>"
    assert [segment.text for segment in example.segments if segment.loss] == [
        r"a\\b<\/s>"
    ]


def test_state_machine_accepts_only_declared_role_transitions(spark):
    cases = {
        "sua": (True, True),
        "uattaua": (True, True),
        "uau": (True, False),
        "a": (False, True),
        "uua": (False, True),
        "usua": (False, True),
        "uxa": (False, True),
    }
    rows = [
        (conv_id, 50 * turn - 70, _ROLES[role_code], "text")
        for conv_id, role_sequence in enumerate(cases)
        for turn, role_code in enumerate(role_sequence)
    ]

    examples = _collect_examples(spark, rows)

    actual = [(examples[n].in_order, examples[n].complete) for n in range(len(cases))]
    assert actual == list(cases.values())


def test_text_and_roles_cannot_inject_control_strings(spark):
    rng = random.Random(0)
    fragments = [
        *chat.DEFAULT_TEMPLATE.control_strings,
        *"\\\\<>[]/s\n\r$😀",
        "INST",
        "(start)",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    messages = [
        (rng.choice([*_ROLES.values(), generate_fuzz_text()]), generate_fuzz_text())
        for _ in range(1_000)
    ]

    [example] = _collect_examples(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    ).values()

    assert list(map(tuple, example.turns)) == messages
    assert example.text.count("<s>") == 1


def test_edge_case_rows_are_preserved_in_deterministic_order(spark):
    ordered_rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", LONG_TEXT),
        (1, 2, None, "b"),
        (1, None, "user", ""),
    ]

    examples = _collect_examples(
        spark, [*reversed(ordered_rows), (None, None, None, None)]
    )

    assert list(map(tuple, examples[1].turns)) == [
        (r or "", t or "") for *_, r, t in ordered_rows
    ]
    assert list(map(tuple, examples[None].turns)) == [("", "")]
    assert _collect_examples(spark, []) == {}


def test_custom_template_overrides_markers_transitions_and_loss_mask(spark):
    template = chat.ChatTemplate(
        opening="",
        turns={
            "assistant": chat.TurnFormat(
                "<|a|>\n", "<|end|>\n", True, learn_footer=True
            )
        },
        other=chat.TurnFormat("<|{role}|>\n", "<|end|>\n"),
        transitions={chat.START_STATE: ("assistant",)},
        accepting=("assistant",),
        control_strings=("<|", "|>"),
    )

    [example] = _collect_examples(
        spark, [(1, 0, "assistant", "<|>")], template
    ).values()

    assert (example.in_order, example.turns) == (True, [("assistant", "<|>")])
    assert [segment.text for segment in example.segments if segment.loss] == [
        r"<\|\>",
        "<|end|>\n",
    ]


def test_template_rejects_spoofable_markers():
    with pytest.raises(ValueError, match="imitate"):
        replace(
            chat.DEFAULT_TEMPLATE, turns={"user": chat.TurnFormat("User: ", "</s>")}
        )


def test_large_conversation_is_formatted_across_partitions_without_python_udfs(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns_df = _create_turns_df(
        spark, [(1, turn, _ROLES["ua"[turn % 2]], "x") for turn in range(20_000)]
    )

    formatted_df = chat.format_turns(turns_df)

    partition_counts = (
        formatted_df.groupBy(F.spark_partition_id())
        .agg(F.count_if("in_order"))
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 20_000
    assert max(count for _, count in partition_counts) < 5_000
    assert chat.assemble_examples(formatted_df, turns_per_example=100).count() == 200
    assert "Python" not in get_physical_plan(chat.assemble_examples(formatted_df))


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_split_and_unsplit_conversations_assemble_identically(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_KEY, broadcast_limit)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    messages = [
        (_ROLES[role_code], f"text {turn}") for turn, role_code in enumerate("suattaua")
    ]
    rows = [
        (step, step * turn, *message)
        for step in (1, 20, 500)
        for turn, message in enumerate(messages)
    ]

    examples = _collect_examples(spark, rows)

    split_rows = (
        chat.format_turns(_create_turns_df(spark, rows)).filter("split").collect()
    )
    assert {row.conv_id for row in split_rows} == {20, 500}
    assert list(map(tuple, examples[1].turns)) == messages
    assert examples[1].in_order and examples[1].complete
    assert examples[1][1:] == examples[20][1:] == examples[500][1:]
