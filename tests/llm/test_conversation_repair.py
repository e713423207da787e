"""Test conversation repair against brute-force and dynamic programming references. All chat turns are synthetic."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from tests.building import make_df
from tests.comparing import rows
from tests.llm.corpus import with_conflicting_columns
from tickmood.llm.conversation_repair import repair_conversations
from tickmood.llm.repair_grammar import EditCosts, RepairParser, min_cost_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
TEXTS = [
    "Yes.",
    "Really?",
    "So it is! \n",
    "and then",
    "Ends in a wide space. ",
    "",
    " \t\x0b",
    None,
]


def generate_turns(conv_id, n_turns, turn_number_limit):
    rng = random.Random(conv_id or 0)
    texts = TEXTS + [f"Point {i}." for i in range(2 * n_turns)]
    turn_numbers = [None, *range(-3, turn_number_limit)]
    return [
        (conv_id, *map(rng.choice, (turn_numbers, ROLES, texts)))
        for _ in range(n_turns)
    ]


TURNS = [
    turn
    for conv_id in range(1, 60)
    for turn in generate_turns(conv_id, conv_id % 9 + 1, 12)
]
TURNS += (
    generate_turns(100, 300, 400)
    + generate_turns(101, 40, 0)
    + generate_turns(None, 7, 9)
)
TURNS += [(102, 1, "user", "The same row.")] * 30 + [
    (103, None, "system", "x" * 2_000_000 + ".")
]


def options(kind, costs):
    """Return the candidate edits for one turn as (edit code, cost, resulting role initial) tuples."""
    keep_cost = costs.truncated * kind.isupper()
    keep_edits = [
        ("K", keep_cost, kind.lower()),
        *(("R", keep_cost + costs.rerole, role) for role in "ua"),
    ]
    return [("D", costs.delete, ""), *(keep_edits if kind != "x" else [])]


def brute_force_repair(kinds, costs):
    inserts = [
        ("I" * len(roles), costs.insert * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    slots = [
        inserts,
        *(slot for kind in kinds for slot in (options(kind, costs), inserts)),
    ]
    repairs = (tuple(zip(*edits)) for edits in itertools.product(*slots))
    return min(
        (sum(edit_costs), "".join(audit))
        for audit, edit_costs, roles in repairs
        if VALID_ROLE_SEQUENCE.fullmatch("".join(roles))
    )


def dynamic_programming_repair(kinds, costs=EditCosts()):
    def expand_states(states, edits):
        for (last_role, (cost, audit)), (
            edit_code,
            edit_cost,
            role,
        ) in itertools.product(states.items(), edits):
            if not role or last_role + role in ("s", "u", "su", "ua", "au"):
                yield role or last_role, (cost + edit_cost, audit + edit_code)

    def keep_min_cost(candidates):
        return dict(sorted(candidates, reverse=True))

    states = {"": (0, "")}
    for kind in [None, *kinds]:
        states = (
            keep_min_cost(expand_states(states, options(kind, costs)))
            if kind
            else states
        )
        for _ in range(2):
            states = keep_min_cost(
                [
                    *states.items(),
                    *expand_states(
                        states, [("I", costs.insert, role) for role in "ua"]
                    ),
                ]
            )
    return min(states[""], states["a"])


def reference_repair(turns):
    """Return the expected report values and repaired rows for one conversation's (turn, role, text) tuples."""
    filled = [
        (turn, *(" " if value is None else value for value in fields))
        for turn, *fields in turns
    ]
    turns = sorted(filled, key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    seen, defects, kinds = set(), [], ""
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        role_code = role[:1] if role[:1] in [*"sua"] else "o"
        defects.append(
            "b"
            if not last_char
            else "d" if (role, text) in seen else "" if last_char in ".!?" else "t"
        )
        kinds += {"": role_code, "t": role_code.upper()}.get(defects[-1], "x")
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in itertools.pairwise(turns)
    )
    cost, audit = dynamic_programming_repair(kinds)
    repaired, remaining_turns = [], iter(turns)
    for edit in audit:
        turn, role, text = (None, None, "") if edit == "I" else next(remaining_turns)
        expected_role = (
            "assistant" if repaired and repaired[-1][1][0] == "u" else "user"
        )
        repaired += (
            []
            if edit == "D"
            else [(turn, role if edit == "K" else expected_role, text, edit)]
        )
    return (
        n_missing_turns,
        *map(defects.count, "bdt"),
        n_invalid_transitions,
        cost,
        audit,
    ), repaired


KINDS = st.sampled_from("suaoSUAOx")
COSTS = st.just(EditCosts()) | st.builds(
    EditCosts, *(st.integers(min_cost, 6) for min_cost in (0, 0, 1, 0))
)


@settings(deadline=None, database=None, max_examples=40)
@given(st.text(KINDS, max_size=3), COSTS)
def test_chart_parser_finds_min_cost_repair(kinds, costs):
    assert (
        min_cost_repair(RepairParser(costs).parse(kinds))
        == brute_force_repair(kinds, costs)
        == dynamic_programming_repair(kinds, costs)
    )


@settings(deadline=None, database=None)
@given(st.text(KINDS, max_size=20), COSTS, st.sampled_from([2, 3, 8, 20]))
def test_repair_is_optimal_for_any_chart_width(kinds, costs, width):
    assert min_cost_repair(
        RepairParser(costs, width).parse(kinds)
    ) == dynamic_programming_repair(kinds, costs)


def test_repairs_match_hand_computed_examples():
    expected = {
        "sua": (0, "KKK"),
        "uu": (1, "KR"),
        "uua": (2, "DKK"),
        "s": (2, "D"),
        "uA": (4, "DD"),
        "uxa": (2, "KDK"),
    }
    assert {
        kinds: min_cost_repair(RepairParser().parse(kinds)) for kinds in expected
    } == expected


@pytest.mark.parametrize(
    ("given_turns", "stretch_turns"), [(TURNS, 1000), (TURNS, 5), ([], 5)]
)
def test_reports_turns_and_digests_match_reference(
    given_turns, stretch_turns, many_partitions
):
    conversations = defaultdict(list)
    expected_reports = []
    expected_turns = []
    expected_digests = []
    for conv_id, *turn in given_turns:
        conversations[conv_id].append(turn)
    for conv_id in sorted(conversations, key=lambda conv_id: conv_id or 0):
        report, repaired_turns = reference_repair(conversations[conv_id])
        transcript = "\n".join(f"{role}:{text}" for _, role, text, _ in repaired_turns)
        expected_reports.append((conv_id, *report))
        expected_turns += [
            (conv_id, position, *turn) for position, turn in enumerate(repaired_turns)
        ]
        expected_digests.append(
            (conv_id, *report, hashlib.sha256(transcript.encode()).hexdigest())
        )
    conflicting_columns = {
        name: lit("mine")
        for name in ["conversation", "count", "stretch", "seen", "place", "audit"]
    }
    turns_df = with_conflicting_columns(make_df(SCHEMA, *given_turns)).withColumns(
        conflicting_columns
    )
    repair = repair_conversations(turns_df, stretch_turns=stretch_turns)
    assert rows(repair.report) == expected_reports
    assert rows(repair.turns) == expected_turns
    assert rows(repair.digested_report) == expected_digests
    assert repair.stretches.where(size("rows") > stretch_turns).isEmpty()


def test_short_conversations_are_shuffled_and_parsed_once(capsys):
    repair_conversations(
        make_df(SCHEMA, *TURNS), stretch_turns=1000
    ).digested_report.explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(node)
        for node in ("Exchange hashpartitioning", "ArrowEvalPython", "MapInArrow")
    ] == [1, 1, 0]


@pytest.mark.parametrize("stretch_turns", [2, 10])
def test_fully_deleted_conversation_has_empty_string_digest(stretch_turns):
    blank_df = make_df(SCHEMA, *((None, turn, "user", " ") for turn in range(5)))
    report_df = repair_conversations(
        blank_df, stretch_turns=stretch_turns
    ).digested_report
    assert rows(report_df, "conv_id", "audit", "repaired_sha256") == [
        (None, "DDDDD", hashlib.sha256().hexdigest())
    ]


@pytest.mark.parametrize("stretch_turns", [2, 10])
def test_inserts_turns_when_insertion_is_cheapest(stretch_turns):
    turns = [
        (1, turn, role, f"Turn {turn}.")
        for turn, role in enumerate(["assistant", "user", "user", "user"])
    ]
    repair = repair_conversations(
        make_df(SCHEMA, *turns), EditCosts(rerole=9, delete=9, insert=1), stretch_turns
    )
    assert rows(repair.report, "cost", "audit") == [(4, "IKKIKIKI")]
    texts = ["", "Turn 0.", "Turn 1.", "", "Turn 2.", "", "Turn 3.", ""]
    assert rows(repair.turns, "position", "role", "text") == list(
        zip(range(8), ["user", "assistant"] * 4, texts)
    )
    transcript = "\n".join(map(":".join, zip(["user", "assistant"] * 4, texts)))
    assert rows(repair.digested_report, "repaired_sha256") == [
        (hashlib.sha256(transcript.encode()).hexdigest(),)
    ]
