"""Role repair. The conversations are made up for the tests."""

import re
from collections import defaultdict
from itertools import product
from random import Random

import pytest

from homelake.llm.chat import (
    START_STATE,
    DialogueRules,
    RoleRepairer,
    ChatTemplate,
    repair_conversations,
)
from homelake.llm.queries import CONVERSATIONS, repaired_chats
from homelake.operators.frames import create_local_df
from tests.llm.corpora import with_conflicting_columns

RULES = DialogueRules()
COMPACT_TEMPLATE = ChatTemplate("{role}:", ";", "+")
ROLES = ["system", "user", "assistant", "tool", None]


def brute_force_min_cost(
    roles: tuple, state: str = START_STATE, n_inserted: int = 0
) -> float:
    """Return the minimum cost over all edit sequences with up to three consecutive insertions."""
    costs = [0.0] if not roles and state in RULES.final else []
    if n_inserted < 3:
        costs += [
            RULES.insert + brute_force_min_cost(roles, role, n_inserted + 1)
            for role in RULES.follows[state]
        ]
    if roles:
        relabel_cost = RULES.relabel if roles[0] else RULES.assign
        transitions = [(0, role) for role in RULES.follows[state]] + [
            (RULES.merge, state)
        ] * (state != START_STATE)
        costs += [
            cost
            + relabel_cost * (role != roles[0])
            + brute_force_min_cost(roles[1:], role)
            for cost, role in transitions
        ]
    return min(costs, default=float("inf"))


def is_valid_dialogue(text: str) -> bool:
    assert re.fullmatch(r"(<\|im_start\|>\w+\n[^<]*<\|im_end\|>\n)+", text)
    roles = re.findall(r"<\|im_start\|>(\w+)", text)
    return roles[-1] in RULES.final and all(
        b in RULES.follows[a] for a, b in zip([START_STATE, *roles], roles)
    )


def make_turns_df(spark, rows):
    return with_conflicting_columns(create_local_df(spark, rows, CONVERSATIONS.schema))


def test_repair_cost_matches_brute_force_minimum():
    repairer = RoleRepairer(RULES)
    for roles in (roles for n in (1, 2, 3) for roles in product(ROLES, repeat=n)):
        assert repairer.cheapest(roles, START_STATE, None)[0] == brute_force_min_cost(
            roles
        ), roles


def test_each_edit_type_produces_expected_output(spark):
    roles = {
        1: "user user assistant",
        2: "assistant",
        3: "user system",
        4: "system user assistant",
    }
    rows = [
        (conv_id, k, role, f"t{k}é")
        for conv_id in roles
        for k, role in enumerate(roles[conv_id].split())
    ]
    actual = {
        row.conv_id: row
        for row in repair_conversations(
            make_turns_df(spark, rows), RULES, COMPACT_TEMPLATE
        ).collect()
    }
    assert {
        k: (row.text, row.cost, row.n_merges, row.n_relabels, row.n_insertions)
        for k, row in actual.items()
    } == {
        1: ("user:t0é+t1é;assistant:t2é;", 1.0, 1, 0, 0),
        2: ("user:;assistant:t0é;", 1.5, 0, 0, 1),
        3: ("user:t0é;assistant:t1é;", 1.75, 0, 1, 0),
        4: ("system:t0é;user:t1é;assistant:t2é;", 0.0, 0, 0, 0),
    }
    assert actual[2].steps == [
        (None, "user", "insert", 5, 5),
        (0, "assistant", "keep", 16, 19),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "x" * 3_000_000
    rows = [
        (None, None, None, None),
        (1, None, "assistant", long_text),
        (1, 0, " USER ", "b"),
        (1, 0, "system", "c"),
    ]
    rows += [(2, 5, "user", "again")] * 2 + [(2, 9, "robot", "")]
    repaired = repair_conversations(make_turns_df(spark, rows), RULES, COMPACT_TEMPLATE)
    assert dict(repaired.select("conv_id", "text").collect()) == {
        None: "user:;assistant:;",
        1: f"system:c;user:b;assistant:{long_text};",
        2: "user:again+again;assistant:;",
    }
    assert repair_conversations(make_turns_df(spark, [])).collect() == []


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = Random(1)
    sizes = {1: 900, 2: 60, 3: 4, None: 30}
    rows = [
        (conv_id, k // 3, rng.choice(ROLES), f"t{k}")
        for conv_id, size in sizes.items()
        for k in range(size)
    ]
    rows += [(4, None, "user", "same")] * 200
    unsplit = {
        row.conv_id: row
        for row in repair_conversations(make_turns_df(spark, rows)).collect()
    }
    parts_by_conv = defaultdict(list)
    for row in (
        repair_conversations(make_turns_df(spark, rows), max_part_turns=7)
        .orderBy("part")
        .collect()
    ):
        parts_by_conv[row.conv_id].append(row)
    assert parts_by_conv.keys() == unsplit.keys()
    for conv_id, parts in parts_by_conv.items():
        text = "".join(row.text for row in parts)
        assert [row.part for row in parts] == list(range(len(parts))) and max(
            row.n_turns for row in parts
        ) <= 7
        assert sum(row.cost for row in parts) == unsplit[
            conv_id
        ].cost and is_valid_dialogue(text)
        assert re.findall(r"t\d+|same", text) == re.findall(
            r"t\d+|same", unsplit[conv_id].text
        )


def test_rejects_rules_with_unreachable_final_role():
    with pytest.raises(ValueError, match="final role"):
        RoleRepairer(DialogueRules({START_STATE: ("user",), "user": ("user",)}))


def test_step_offsets_locate_original_turn_text(spark, data_dir):
    expected = {
        (row.conv_id, row.turn): row.text
        for row in CONVERSATIONS.read(spark, data_dir).collect()
    }
    rendered = {
        (row.conv_id, step.turn): row.text[step.start : step.end]
        for row in repaired_chats(spark, data_dir).collect()
        for step in row.steps
        if step.edit != "insert"
    }
    assert rendered == expected
