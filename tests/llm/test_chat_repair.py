"""Test conversation repair against a brute-force search of edit sequences, on synthetic turns."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartload.llm import edit_paths
from cartload.llm.chat_repair import repair_conversations
from cartload.llm.edit_paths import Transition, find_min_cost_paths
from tests.support import get_executed_plan, collect_sorted_rows

SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)


def create_turns_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    conflicting_columns = (
        F.lit(name).alias(name) for name in ("place", "audit", "cost", "part", "a.b")
    )
    return spark.createDataFrame(table).select("*", *conflicting_columns)


def find_violations(turns: list[tuple]) -> list[str | None]:
    violations, seen = [], set()
    for turn in turns:
        last_char = turn[1].strip(" \t\n\v\f\r")[-1:]
        rules = {
            "blank": not last_char,
            "duplicate": turn in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((rule for rule, is_violated in rules.items() if is_violated), None)
        )
        seen.add(turn)
    return violations


def brute_force_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, audit string and turns of the cheapest valid repair; ties go by audit."""
    violations = find_violations(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, position, result = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in result)
        if (position, initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", initials
        ):
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, result
        visited.add((position, initials[-1:]))
        options = [("I", 2, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            options.append(("D", 3, []))
            if violations[position] not in ("blank", "duplicate"):
                penalty, text = violations[position] == "truncated", turns[position][1]
                options.append(("K", penalty, [turns[position]]))
                options += [
                    ("R", 2 + penalty, [(role, text)]) for role in ("user", "assistant")
                ]
        for edit, edit_cost, added in options:
            next_position = position + (edit != "I")
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, next_position, (*result, *added)),
            )


def compute_expected_repairs(rows) -> dict:
    """Map each conversation ID to its expected metrics and repaired turns."""
    conversations, expected = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows if row[0]
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        counts = map(find_violations(turns).count, ("blank", "duplicate", "truncated"))
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, repaired = brute_force_repair(turns)
        expected[conv_id] = (gaps, *counts, invalid_transitions, cost, audit), repaired
    return expected


def generate_random_rows(seed: int, lengths: dict) -> list[tuple]:
    rng = random.Random(seed)
    roles = [*3 * ["user", "assistant"], "system", "tool", "agent", None]

    def random_text() -> str | None:
        number = rng.randrange(1_000)
        return rng.choice(
            [None, " \v", "Same.", f"Cut {number}", *4 * [f"Whole {number}?\n"]]
        )

    return [
        (
            conv_id,
            rng.choice([None, *range(2 * length)]),
            rng.choice(roles),
            random_text(),
        )
        for conv_id, length in lengths.items()
        for _ in range(length)
    ]


@pytest.mark.parametrize("segment_turns", [1, 3, 2_048])
def test_repairs_match_brute_force(spark, segment_turns):
    rows = generate_random_rows(
        1, {None: 5, -1: 250, **{n: 1 + n % 9 for n in range(300)}}
    )
    rows += [
        *rows[::7],
        (400, 0, "system", "x" * 2_000_000 + "."),
        (400, 1, "user", "Hm."),
    ]
    repair = repair_conversations(create_turns_df(spark, rows), segment_turns)
    repaired = defaultdict(list)
    for conv_id, turn, role, text in collect_sorted_rows(repair.turns()):
        assert turn == len(repaired[conv_id])
        repaired[conv_id].append((role, text))
    actual = {
        row[0]: (row[1:], tuple(repaired[row[0]]))
        for row in collect_sorted_rows(repair.conversations)
    }
    assert actual == compute_expected_repairs(rows)


def test_edits_record_the_operation_for_each_turn(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 2, "assistant", "Hello"),
        (1, 3, "user", " "),
    ]
    repair = repair_conversations(create_turns_df(spark, rows))
    assert collect_sorted_rows(repair.conversations) == [(1, 1, 1, 0, 1, 1, 6, "KIKD")]
    assert collect_sorted_rows(repair.edits.drop("conv_id")) == [
        (0, "K", 0, "system", "Be kind.", None, 0, "system"),
        (1, "I", None, None, None, None, 1, "user"),
        (2, "K", 2, "assistant", "Hello", "truncated", 2, "assistant"),
        (3, "D", 3, "user", " ", "blank", None, None),
    ]


@pytest.mark.parametrize("id_type, read", [("int", int), ("string", str)])
def test_digests_span_arrow_batches_for_any_id_type(scattered, id_type, read):
    scattered.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        *generate_random_rows(3, {None: 9, 1: 60, 2: 4}),
        (3, 0, "user", " "),
        (4, 0, "user", "Été?"),
    ]
    turns = create_turns_df(scattered, rows).withColumn(
        "conv_id", F.col("conv_id").cast(id_type)
    )
    assert dict(collect_sorted_rows(repair_conversations(turns).digests())) == {
        conv_id
        and read(conv_id): sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest()
        for conv_id, (_, repaired) in compute_expected_repairs(rows).items()
        if repaired
    }


def test_digests_apply_edits_across_segments_without_a_join(scattered):
    rows = generate_random_rows(4, {n: 1 + n % 30 for n in range(200)})
    digests = repair_conversations(
        create_turns_df(scattered, rows), segment_turns=3
    ).digests()
    assert dict(collect_sorted_rows(digests)) == {
        conv_id: sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        for conv_id, (_, repaired) in compute_expected_repairs(rows).items()
        if repaired
    }
    assert "Join" not in get_executed_plan(digests)


def test_long_conversation_is_distributed_across_tasks(scattered):
    turns = scattered.range(40_001).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "concat(id, '.') AS text"
    )
    repair = repair_conversations(turns)
    assert collect_sorted_rows(repair.conversations, "cost", "audit") == [
        (40_002, "KI" + "KR" * 20_000)
    ]
    file_dfs = map(scattered.read.parquet, repair.edits.inputFiles())
    assert max(df.count() for df in file_dfs) < 10_000


def test_empty_input(spark):
    repair = repair_conversations(create_turns_df(spark, []))
    assert (
        collect_sorted_rows(repair.conversations)
        == collect_sorted_rows(repair.turns())
        == []
    )
    assert collect_sorted_rows(repair.digests()) == []


@pytest.mark.parametrize("modulus", [1, 3, edit_paths.MODULUS])
def test_ties_break_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(edit_paths, "MODULUS", modulus)
    rng = random.Random(modulus)
    for _ in range(40):
        state_label_pairs = list(product(range(4), range(2)))
        steps = [
            [
                Transition(state, rng.randrange(4), rng.random() < 0.2, label)
                for state, label in state_label_pairs
            ]
            for _ in range(rng.randint(1, 70))
        ]
        best = {0: (0, [])}
        for transitions in steps:
            candidates = defaultdict(list)
            for origin, target, cost, label in transitions:
                if origin in best:
                    candidates[target].append(
                        (best[origin][0] + cost, [*best[origin][1], label])
                    )
            best = {state: min(options) for state, options in candidates.items()}
        for state, path in find_min_cost_paths(steps, 0).items():
            assert (
                path.cost,
                [transition.label for transition in path.moves()],
            ) == best.pop(state)
        assert not best
