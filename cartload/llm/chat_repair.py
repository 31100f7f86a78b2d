"""Repair conversations at minimum edit cost, with an audit trail of every edit.

A valid conversation is either empty, or an optional system turn followed by pairs of user and
assistant turns. Roles are identified by their first letter. The available edits are:

| Edit | Cost | |
|---|---|---|
| `K`eep | 0 | |
| `R`eassign the role to user or assistant | 2 | |
| `D`elete | 3 | the only option for a blank or duplicate turn |
| `I`nsert an empty user or assistant turn | 2 | |

Retaining a truncated turn costs 1 extra. Ties are broken by choosing the repair whose audit, the
string of its edit codes, sorts first.

No task needs all the turns of a conversation. Turns are split into segments, and each segment is
solved for every possible start state. The same search then runs over the segments' outcomes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from itertools import chain, groupby, islice, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from cartload.llm.documents import WHITESPACE_CHARS, text_or_empty
from cartload.llm.edit_paths import Transition, find_min_cost_paths
from cartload.session import materialize

SEGMENT_TURNS = 2_048

EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1
FAULTS = ("blank", "duplicate", "truncated")

# Grammar states, named after the previous turn, and their transitions keyed by role initial.
_NOTHING, _SYSTEM, _USER, _ASSISTANT, _END = range(5)
_ROLE_TRANSITIONS = {
    _NOTHING: {"s": _SYSTEM, "u": _USER},
    _SYSTEM: {"u": _USER},
    _USER: {"a": _ASSISTANT},
    _ASSISTANT: {"u": _USER},
}
# Sorted edit sequences for one turn, including insertions before it. A third is never optimal.
_EDIT_CHOICES = sorted("I" * count + edit for count, edit in product(range(3), "DKR"))
_CLOSING_EDITS = {_NOTHING: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}

_OUTCOMES_TYPE = pa.list_(
    pa.struct({**dict.fromkeys(Transition._fields, pa.int64()), "audit": pa.string()})
)
_SEGMENT_KEYS = ["conv_id", "segment"]
# In each partition, `monotonically_increasing_id` starts at a multiple of this value.
_POSITIONS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class RepairResult:
    """The faults found and edits made by `repair_conversations`.

    `conversations` has one row per `conv_id`, with counts of `gaps` in its turn numbers, of turns
    with each of the `FAULTS` and of `illegal` role transitions, plus the repair `cost` and `audit`.
    """

    conversations: DataFrame
    _steps: DataFrame
    _ordered: DataFrame

    @property
    def edits(self) -> DataFrame:
        """One row per edit code in each audit.

        Each row has the `conv_id`, the zero-based `step` and the `edit`; the `turn`, `role`, `text`
        and `fault` of the source turn, if any; and the resulting zero-based `new_turn` and
        `new_role`, unless the edit is a deletion.
        """
        source_edits = self._steps.join(
            self._ordered.select("place", "turn", "role", "text"), "place"
        )
        insertions = self._steps.where("edit = 'I'")
        return source_edits.unionByName(
            insertions, allowMissingColumns=True
        ).selectExpr(
            *("conv_id", "step", "edit", "turn", "role", "text", "fault", "new_turn"),
            "CASE WHEN edit = 'K' THEN role WHEN edit != 'D' THEN due END AS new_role",
        )

    def turns(self) -> DataFrame:
        """Return the repaired conversations with the same columns as the input."""
        return self.edits.where("edit != 'D'").selectExpr(
            "conv_id",
            "new_turn AS turn",
            "new_role AS role",
            "coalesce(text, '') AS text",
        )

    def digests(self) -> DataFrame:
        """Return the hex SHA-256 `digest` of each repaired conversation's `role:text` lines.

        Use it to find conversations that are identical after repair. Empty ones are omitted.

        Instead of joining texts to their edits, the few edits that change anything are unioned in
        and sorted ahead of their turns, so the texts are shuffled only once.
        """
        source_turns = self._ordered.selectExpr(
            "conv_id", "place AS next_place", "role", "text"
        )
        changes = self._steps.where("edit != 'K'").selectExpr(
            "conv_id", "next_place", "due AS role", "'' AS text", "step", "edit"
        )
        rows = (
            source_turns.unionByName(changes, allowMissingColumns=True)
            .repartition("conv_id")
            .sortWithinPartitions(
                "conv_id", *map(F.asc_nulls_last, ("next_place", "step"))
            )
            .selectExpr(
                "conv_id", "edit", "binary(role) AS role", "binary(text) AS text"
            )
        )
        return rows.mapInArrow(
            _compute_digests, StructType([rows.schema[0]]).add("digest", "string")
        )


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> RepairResult:
    """Audit and repair rows of `conv_id`, `turn`, `role` and `text`.

    Each turn gets the first fault that matches: `blank` if it is only whitespace, `duplicate` if
    its role and text occurred earlier in the conversation, and `truncated` unless it ends in `.`,
    `!` or `?`.

    Turns are ordered by turn number, nulls first, then by role and text. A null role or text is
    treated as empty, null ids form one conversation, and a repeated row is a duplicate. Texts and
    conversations may be any length, empty input gives empty output, and other columns are ignored.
    """
    ordered_turns = _assign_positions_and_segments(turns, segment_turns)
    first_occurrences = ordered_turns.groupBy("conv_id", "role", "digest").agg(
        F.min("place").alias("place")
    )
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.isnull("is_first"), "duplicate")
        .when(~F.col("ending").isin(*".!?"), "truncated")
    )
    flagged_turns = ordered_turns.join(
        first_occurrences.selectExpr("place", "true AS is_first"), "place", "left"
    )
    initial = F.expr(
        "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') AS initial"
    )
    rows = F.sort_array(
        F.collect_list(F.struct("place", initial, fault.alias("fault")))
    )
    # `shape` encodes each turn as two characters: the first letters of its role and its fault.
    shape_expr = "array_join(transform(rows, row -> row.initial || left(nvl(row.fault, '-'), 1)), '')"
    # Conversations are split only at partition boundaries and multiples of `segment_turns`, so a
    # segment that starts at any other position is the first of its conversation.
    is_first_segment_expr = f"segment % {segment_turns} > 0 AND segment % {_POSITIONS_PER_TASK} > 0 AS opens"
    segments = materialize(
        flagged_turns.groupBy(*_SEGMENT_KEYS)
        .agg(rows.alias("rows"))
        .withColumn("shape", F.expr(shape_expr))
        .withColumn("segment", F.col("rows")[0]["place"])
        .withColumn(
            "outcomes",
            _apply_batch_udf(
                _solve_segments,
                _OUTCOMES_TYPE,
                F.struct("shape", F.expr(is_first_segment_expr)),
            ),
        )
    )
    solved_segments = materialize(_with_best_outcome(segments))
    return RepairResult(
        _summarise_repairs(solved_segments, ordered_turns),
        _steps(solved_segments),
        ordered_turns,
    )


def _assign_positions_and_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add a `segment` and a unique position, `place`, that increases within each conversation."""
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    rows = turns.select(
        "conv_id", F.col("turn").cast("long"), role, text_or_empty().alias("text")
    )
    # Salt with the input partition id so identical rows spread over many range partitions.
    return materialize(
        rows.withColumn("part", F.spark_partition_id())
        .repartitionByRange(*rows.columns, "part")
        .sortWithinPartitions(*rows.columns)
        .select(*rows.columns, F.monotonically_increasing_id().alias("place"))
        .withColumn("segment", F.expr(f"place DIV {segment_turns}"))
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
        .withColumn(
            "ending", F.right(F.btrim("text", F.lit(WHITESPACE_CHARS)), F.lit(1))
        )
    )


def _with_best_outcome(segments: DataFrame) -> DataFrame:
    """Add the `audit`, `cost` and `origin` of each segment's part of the minimum-cost repair."""
    transitions = F.transform(
        "outcomes",
        lambda outcome: F.array(*(outcome[name] for name in Transition._fields)),
    )
    steps = F.sort_array(
        F.collect_list(F.struct("segment", transitions.alias("moves")))
    )
    best_outcomes = (
        segments.groupBy("conv_id")
        .agg(steps.alias("steps"), F.max("segment").alias("last"))
        .withColumn(
            "picks",
            _apply_batch_udf(
                _select_best_outcomes, pa.list_(pa.int32()), F.col("steps.moves")
            ),
        )
        .select(F.inline(F.arrays_zip(F.col("steps.segment"), "picks")), "last")
        .selectExpr("segment", "picks AS pick", "segment = last AS is_last")
    )
    closing_edits = F.when(
        F.col("is_last"), F.lit([*_CLOSING_EDITS.values()])[F.col("target").cast("int")]
    )
    return (
        segments.join(best_outcomes, "segment")
        .select(
            *_SEGMENT_KEYS,
            "rows",
            "shape",
            "is_last",
            F.inline(F.array(F.expr("outcomes[pick]"))),
        )
        .withColumn("closing", F.coalesce(closing_edits, F.lit("")))
        .withColumn("cost", F.col("cost") + EDIT_COSTS["I"] * F.length("closing"))
        .selectExpr(
            *_SEGMENT_KEYS,
            "rows",
            "shape",
            "audit || closing AS audit",
            "cost",
            "origin",
        )
    )


def _summarise_repairs(
    solved_segments: DataFrame, ordered_turns: DataFrame
) -> DataFrame:
    parts = F.sort_array(F.collect_list(F.struct("segment", "shape", "audit")))
    audits = (
        solved_segments.groupBy("conv_id")
        .agg(
            parts.alias("parts"),
            F.sum("cost").alias("cost"),
            F.min("segment").alias("place"),
        )
        .withColumn("shape", F.array_join("parts.shape", ""))
    )
    gap_count_expr = "try_cast(CAST(max(turn) AS DECIMAL(20)) - min(turn) + 1 - count(turn) AS BIGINT)"
    gap_counts = (
        ordered_turns.groupBy("conv_id", "turn")
        .agg(F.min("place").alias("place"))
        .groupBy("conv_id")
        .agg(
            F.min("place").alias("place"),
            F.expr(f"if(count(turn) = 0, 0, {gap_count_expr}) AS gaps"),
        )
    )
    patterns = {fault: fault[0] for fault in FAULTS} | {
        "illegal": "(?!s.u|u.a|a.u)[sua?].(?=.)"
    }
    fault_counts = (
        F.regexp_count("shape", F.lit(pattern)).cast("long").alias(name)
        for name, pattern in patterns.items()
    )
    return audits.join(gap_counts.drop("conv_id"), "place").select(
        "conv_id",
        "gaps",
        *fault_counts,
        "cost",
        F.array_join("parts.audit", "").alias("audit"),
    )


def _steps(solved_segments: DataFrame) -> DataFrame:
    """Return the edits without their texts. Insertions have no `place` and precede `next_place`."""

    def sum_preceding(count: Column, window: Window) -> Column:
        return (
            F.sum(count).over(window.rowsBetween(Window.unboundedPreceding, 0)) - count
        )

    # The first window has only one row per segment, and the second covers a single segment.
    conversation_window = Window.partitionBy("conv_id").orderBy("segment")
    segment_window = Window.partitionBy("segment").orderBy("index")
    choices = F.regexp_extract_all("audit", F.lit("I*[DKR]|I+"), 0)
    edits_per_turn = F.zip_with(choices, "rows", _explode_edit_codes)
    steps = solved_segments.select(
        *_SEGMENT_KEYS,
        "origin",
        sum_preceding(F.length("audit"), conversation_window).alias("steps_before"),
        sum_preceding(
            F.length(F.replace("audit", F.lit("D"))), conversation_window
        ).alias("turns_before"),
        "audit",
        "rows",
    ).select("*", F.posexplode(F.flatten(edits_per_turn)).alias("index", "letter"))
    is_output_turn = (F.col("edit") != "D").cast("int")
    is_dialogue_turn = is_output_turn - F.expr("edit = 'K' AND initial = 's'").cast(
        "int"
    )
    dialogue_index = sum_preceding(is_dialogue_turn, segment_window) + (
        F.col("origin") == _USER
    ).cast("int")
    return (
        steps.drop("audit", "rows")
        .select("*", "letter.*")
        .select(
            "conv_id",
            (F.col("steps_before") + F.col("index")).alias("step"),
            *("edit", "place", "next_place", "fault"),
            F.when(
                is_output_turn == 1,
                F.col("turns_before") + sum_preceding(is_output_turn, segment_window),
            ).alias("new_turn"),
            F.when(dialogue_index % 2 == 0, "user").otherwise("assistant").alias("due"),
        )
    )


def _explode_edit_codes(choice: Column, row: Column) -> Column:
    def build_edit_struct(edit: Column) -> Column:
        source_fields = (
            F.when(edit != "I", row[name]).alias(name)
            for name in ("place", "initial", "fault")
        )
        return F.struct(
            edit.alias("edit"), row["place"].alias("next_place"), *source_fields
        )

    return F.transform(F.regexp_extract_all(choice, F.lit("."), 0), build_edit_struct)


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream each conversation's lines through SHA-256, which is sequential, without buffering."""
    if (first_batch := next(batches, None)) is None:
        return
    schema = pa.schema([first_batch.schema[0], pa.field("digest", pa.string())])
    rows = (
        row
        for batch in chain([first_batch], batches)
        for row in zip(*batch.to_pydict().values())
    )

    def iter_digests() -> Iterator[dict]:
        for conv_id, conversation_rows in groupby(rows, key=lambda row: row[0]):
            lines = _iter_repaired_lines(conversation_rows)
            if first_line := next(lines, None):
                digest = sha256(first_line)
                for line in lines:
                    digest.update(b"\n" + line)
                yield {"conv_id": conv_id, "digest": digest.hexdigest()}

    results = iter_digests()
    while batch := list(islice(results, 10_000)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _iter_repaired_lines(rows: Iterable[tuple]) -> Iterator[bytes]:
    """Yield lines for source and inserted turns. A delete or role change applies to the next row."""
    pending_edit, new_role = None, None
    for _, edit, role, text in rows:
        if edit not in ("D", "R") and pending_edit != "D":
            yield b"%b:%b" % (new_role if pending_edit == "R" else role, text)
        pending_edit, new_role = edit, role


def _apply_batch_udf(
    batch_fn: Callable[[list], list], return_type: pa.DataType, values: Column
) -> Column:
    @F.arrow_udf(from_arrow_type(return_type))
    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array(batch_fn(batch.to_pylist()), return_type)

    return process_batch(values)


def _solve_segments(segments: list[dict]) -> list[list[tuple]]:
    """Find each segment's best audit for every start and end state, labelled by its sort rank.

    A segment that `opens` its conversation, as nearly all do, can only start in the initial state.
    """
    get_transitions = cache(_get_allowed_transitions)

    @cache
    def solve(shape: str, opens: bool) -> list[tuple]:
        steps = list(map(get_transitions, shape[::2], shape[1::2]))
        outcomes = sorted(
            (
                "".join(_EDIT_CHOICES[transition.label] for transition in path.moves()),
                origin,
                target,
                path.cost,
            )
            for origin in ([_NOTHING] if opens else _ROLE_TRANSITIONS)
            for target, path in find_min_cost_paths(steps, origin).items()
        )
        return [
            (*transition, rank, audit)
            for rank, (audit, *transition) in enumerate(outcomes)
        ]

    return [solve(**segment) for segment in segments]


def _select_best_outcomes(
    conversations: list[list[list[list[int]]]],
) -> list[list[int]]:
    """For each conversation, return the index of the outcome its best repair uses per segment."""
    closing_transitions = [
        Transition(state, _END, EDIT_COSTS["I"] * len(edits), 0)
        for state, edits in _CLOSING_EDITS.items()
    ]

    def select_outcomes(segments: list[list[list[int]]]) -> list[int]:
        steps = [list(map(Transition._make, transitions)) for transitions in segments]
        best_path = find_min_cost_paths([*steps, closing_transitions], _NOTHING)[_END]
        return [
            transitions.index(transition)
            for transitions, transition in zip(steps, best_path.moves())
        ]

    return list(map(select_outcomes, conversations))


def _get_allowed_transitions(initial: str, fault: str) -> list[Transition]:
    """Return the valid transitions for a turn, given the first letters of its role and fault."""
    transitions = []
    for origin, (label, choice) in product(_ROLE_TRANSITIONS, enumerate(_EDIT_CHOICES)):
        state = origin
        is_retained = not choice.endswith("D")
        for edit in choice.removesuffix("D"):
            state = _ROLE_TRANSITIONS[state].get(
                initial if edit == "K" else "a" if state == _USER else "u"
            )
        if state is not None and not (is_retained and fault in "bd"):
            cost = sum(map(EDIT_COSTS.get, choice)) + TRUNCATION_COST * (
                is_retained and fault == "t"
            )
            transitions.append(Transition(origin, state, cost, label))
    return sorted(transitions, key=lambda transition: transition.cost)
