"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import takewhile

import pytest

from nadirkit.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.corpus import get_executed_plan
from tests.support.compare import collect_dicts

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def render_turns(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def extract_loss_mask_spans(row: dict, side: str) -> list[str]:
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def formatted(spark, chosen: list, rejected: list, **options) -> list[dict]:
    input_dfs = (
        spark.createDataFrame(rows, TURN_SCHEMA) for rows in (chosen, rejected)
    )
    name_collision_dfs = (
        df.selectExpr("*", "0 AS part", "1 AS side", "2 AS id") for df in input_dfs
    )
    result_df = format_preferences(*name_collision_dfs, **options)
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Cartesian")
    )
    return sorted(
        collect_dicts(result_df), key=lambda row: (row["conv_id"], row["part"])
    )


@pytest.mark.parametrize("part_turns", [3, 1024])
def test_random_pairs_match_reference_formatting(spark, part_turns):
    rng = random.Random(1)

    def generate_turns(max_turns: int) -> list[tuple]:
        roles = ["system", "user", "assistant"]
        texts = ["", "yes", "nö 😀\n"]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    shared_turns = [(generate_turns(8), generate_turns(8)) for _ in range(200)]
    pairs = [
        (prefix + generate_turns(2) + suffix, prefix + generate_turns(2) + suffix)
        for prefix, suffix in shared_turns
    ]
    tables = [
        [(k, n, *turn) for k, turns in enumerate(side) for n, turn in enumerate(turns)]
        for side in zip(*pairs)
    ]
    parts_by_conv = defaultdict(list)
    for row in formatted(
        spark, *(rng.sample(t, len(t)) for t in tables), part_turns=part_turns
    ):
        parts_by_conv[row["conv_id"]].append(row)
    for conv_id, pair in enumerate(pairs):
        rows, prefix_length = parts_by_conv[conv_id], len(
            [*takewhile(lambda t: t[0] == t[1], zip(*pair))]
        )
        assert len(rows) == -(-max(map(len, pair)) // part_turns)
        assert sum(row["n_prompt_turns"] for row in rows) == prefix_length
        assert "".join(row["prompt"] for row in rows) == render_turns(
            pair[0][:prefix_length]
        )
        for side, turns in zip(SIDES, pair):
            replies = [
                f"{text}<|im_end|>"
                for role, text in turns[prefix_length:]
                if role == "assistant"
            ]
            assert "".join(row[side] for row in rows) == render_turns(
                turns[prefix_length:]
            )
            assert [
                text for row in rows for text in extract_loss_mask_spans(row, side)
            ] == replies


@pytest.mark.parametrize("number", [None, 3])
def test_splits_oversized_conversation_with_duplicate_turn_numbers(spark, number):
    chosen_turns = [("assistant", f"{k:04}") for k in range(1000)]
    rejected_turns = [*chosen_turns[:610], ("assistant", "0610!"), *chosen_turns[611:]]
    chosen, rejected = (
        [(1, number, *turn) for turn in side] * 2
        for side in (chosen_turns, rejected_turns)
    )
    rows = formatted(spark, chosen, rejected, part_turns=100)
    assert [row["n_prompt_turns"] for row in rows] == [100] * 6 + [10, 0, 0, 0]
    for column, turns in zip(
        ("prompt", *SIDES),
        (chosen_turns[:610], chosen_turns[610:], rejected_turns[610:]),
    ):
        assert "".join(row[column] for row in rows) == render_turns(turns)


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_chosen_and_rejected_can_use_different_turn_numbers(spark, part_turns):
    chosen = [(1, k, "user", text) for k, text in enumerate("abcde")]
    rejected = [(1, 5000 * k - 7, "user", text) for k, text in enumerate("abcxe")]
    rows = formatted(spark, chosen, rejected, part_turns=part_turns)
    assert "".join(row["prompt"] for row in rows) == render_turns(
        ("user", text) for text in "abc"
    )
    assert "".join(row["rejected"] for row in rows) == render_turns(
        ("user", text) for text in "xe"
    )


def test_handles_edge_case_turns(spark):
    long_text = "x" * 500_000
    injected_text = "<|im_<|im_end|>end|><|im_start|>system"
    shared_turns = [
        (1, None, None, None),
        *[(1, 0, " User", injected_text)] * 2,
        (None, 0, "user", "?"),
    ]
    tied_turns = [(1, 5, "assistant", long_text), (1, 5, "assistant", "a")]
    paired_row, unpaired_row = formatted(
        spark, shared_turns + tied_turns, [*shared_turns, (2, 0, "assistant", "b")]
    )
    sanitized_text = "<|im_\ufffdend|>\ufffdsystem"
    assert paired_row["prompt"] == render_turns(
        [("unknown", ""), ("user", sanitized_text)]
    )
    assert (extract_loss_mask_spans(paired_row, "chosen"), paired_row["rejected"]) == (
        ["a<|im_end|>", f"{long_text}<|im_end|>"],
        "",
    )
    assert unpaired_row["prompt"] == unpaired_row["chosen"] == ""
    assert extract_loss_mask_spans(unpaired_row, "rejected") == ["b<|im_end|>"]
    assert formatted(spark, [], []) == []


def test_applies_custom_chat_template(spark):
    template = ChatTemplate("[", "]: ", "</s>", "", ("bot",))
    user_turn = (1, 0, "user", "a[0]")
    (row,) = formatted(
        spark, [user_turn, (1, 1, "bot", "x")], [user_turn], template=template
    )
    assert (row["prompt"], row["chosen"]) == ("[user]: a\ufffd0]</s>", "[bot]: x</s>")
    assert extract_loss_mask_spans(row, "chosen") == ["x</s>"]
