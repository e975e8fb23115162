"""Tests for conversation repair. All chat turns are synthetic, and most are deliberately malformed."""

import operator
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, replace

from monthwise.llm import jobs
from monthwise.llm.conversations import repair_conversations
from monthwise.llm.role_edits import (
    START,
    compose_steps,
    best_edits,
    find_best_states,
    codes_to_steps,
)
from monthwise.llm.shuffles import checkpoint_rows
from monthwise.sources.inputs import table_path
from tests.llm import slow
from tests.llm.build import CONFLICTING_COLUMNS, make_huge_text
from tests.support.build import make_df

ROLES_BY_CODE = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
EDGE_CASE_TURNS = [
    *[
        (-1, None, None, None),
        (-1, None, "", "No role."),
        (-1, None, "User", "Capital."),
    ],
    *[(-2, 7, "user", "Twice.")] * 2,
    *[
        (-2, 7, "assistant", "Same number!\r\n"),
        (-2, -3, "agent", "Nearly.\N{NO-BREAK SPACE}"),
        (-2, 9, "ü", " \t\n"),
    ],
    *[(None, 0, "system", "No id."), (None, 2, "assistant", "Still none?")],
    *[
        (-3, 0, "user", make_huge_text(0)),
        (-3, 1, "user", make_huge_text(0)),
        (-3, 2, "user", make_huge_text(0) + " and"),
    ],
    (-4, 0, "system", "Alone."),
]


def make_turns(codes: str) -> list[tuple]:
    texts = [
        "" if code == "x" else f"{n}{'.' * code.islower()}"
        for n, code in enumerate(codes)
    ]
    return [(n, ROLES_BY_CODE[code.lower()], texts[n]) for n, code in enumerate(codes)]


def random_turns(conv_id: int | None, count: int) -> list[tuple]:
    rng = random.Random(str(conv_id))
    roles = rng.choices(
        ["user", "assistant", "system", "tool", None], [6, 6, 1, 1, 1], k=count
    )
    texts = [
        rng.choice(
            ["", *[f"{rng.randrange(2 * count)}{suffix}" for suffix in ".!?.. x"]]
        )
        for _ in roles
    ]
    turn_numbers = [rng.choice([None, *range(3 * count)]) for _ in roles]
    return [(conv_id, *turn) for turn in zip(turn_numbers, roles, texts, strict=True)]


def make_conversations_df(spark, rows) -> DataFrame:
    extra_cols = (
        lit("extra").alias(name)
        for name in (*CONFLICTING_COLUMNS, "part", "turns", "count", "cost", "previous")
    )
    return make_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).select("*", *extra_cols)


def joined(repairs_df: DataFrame) -> dict:
    """Merge each conversation's parts, in order, into one result keyed by `conv_id`."""
    merged = {}
    for conv_id, _, _, *counts, turns in sorted(
        repairs_df.collect(), key=lambda row: row.part
    ):
        part = (*counts, list(map(tuple, turns)))
        merged[conv_id] = (
            tuple(map(operator.add, merged[conv_id], part))
            if conv_id in merged
            else part
        )
    return merged


@pytest.mark.parametrize(
    ("codes", "cost", "audit"),
    [
        ("sua", 0, "KKK"),
        ("u", 2, "KI"),
        ("U", 3, "D"),
        ("s", 3, "D"),
        ("uua", 2, "KIKK"),
        ("au", 4, "IKKI"),
    ],
)
def test_repairs_match_known_values(codes, cost, audit):
    assert operator.itemgetter("cost", "audit")(best_edits(codes)) == (cost, audit)


@settings(deadline=None, max_examples=60)
@given(st.text("suaoSUAOx", max_size=3))
def test_repair_matches_exhaustive_search(codes):
    actual = best_edits(codes)
    assert (actual["cost"], actual["audit"]) == slow.find_min_cost_repair(
        make_turns(codes), try_all=True
    )[:2]


@settings(deadline=None)
@given(st.lists(st.text("suaoSUAOx", min_size=1, max_size=9), min_size=1, max_size=8))
def test_blockwise_repair_matches_full_repair(blocks):
    states = find_best_states(
        [compose_steps(codes_to_steps(codes)) for codes in blocks], START, None
    )
    parts = list(map(best_edits, blocks, states, states[1:]))
    full = best_edits("".join(blocks))
    blockwise = sum(part["cost"] for part in parts), "".join(
        part["audit"] for part in parts
    )
    assert (
        blockwise
        == (full["cost"], full["audit"])
        == slow.find_min_cost_repair(make_turns("".join(blocks)))[:2]
    )


def test_repairs_sample_conversations_with_one_shuffle(spark, small_data, capsys):
    rows = [
        tuple(row.values())
        for row in pq.read_table(table_path(small_data, "conversations")).to_pylist()
    ]
    actual_df = jobs.repaired_conversations(spark, small_data)
    actual_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert joined(actual_df) == slow.conversation_repairs(rows)


@pytest.mark.parametrize("block_turns", [2, 1000], ids=["cut up", "whole"])
def test_edge_case_and_random_turns_match_reference(spark, block_turns):
    rows = [
        *EDGE_CASE_TURNS,
        *random_turns(None, 70),
        *(turn for n in range(150) for turn in random_turns(n, n % 12)),
    ]
    actual_df = repair_conversations(
        make_conversations_df(spark, rows), block_turns=block_turns
    )
    assert joined(actual_df) == slow.conversation_repairs(rows)


def test_skewed_conversation_with_duplicate_rows_is_split_by_turn_limit(spark):
    rows = [
        *random_turns(0, 500),
        *[(0, 5, "user", "Again.")] * 500,
        *random_turns(1, 16),
    ]
    actual_df = repair_conversations(make_conversations_df(spark, rows), block_turns=16)
    parts = actual_df.select(
        "conv_id", "is_whole", length(replace("audit", lit("I")))
    ).collect()
    assert {tuple(part[:2]) for part in parts} == {(0, False), (1, True)}
    assert max(n_turns for *_, n_turns in parts) == 16
    assert joined(actual_df) == slow.conversation_repairs(rows)


def test_conversation_with_long_texts_is_split_by_byte_limit(spark):
    long_turns = [
        (0, n, role, text and text * (1 + n % 2 * 100))
        for n, (*_, role, text) in enumerate(random_turns(0, 40))
    ]
    oversized_turns = [
        (2, 0, "user", "x" * 5000),
        (2, 1, "user", "y" * 5000),
        (3, 0, "user", "z" * 5000),
    ]
    rows = [*long_turns, *random_turns(1, 40), *oversized_turns]
    actual_df = checkpoint_rows(
        repair_conversations(make_conversations_df(spark, rows), block_bytes=1000)
    )
    parts = actual_df.collect()
    assert {(part.conv_id, part.is_whole) for part in parts} == {
        (0, False),
        (1, True),
        (2, False),
        (3, True),
    }
    for part in parts:
        assert (
            sum(len(turn.text) for turn in part.turns) <= 1000
            or len(part.audit.replace("I", "")) == 1
        )
    assert joined(actual_df) == slow.conversation_repairs(rows)


def test_empty_input_returns_no_rows(spark):
    assert repair_conversations(make_conversations_df(spark, [])).collect() == []
