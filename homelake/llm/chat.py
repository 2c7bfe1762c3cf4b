"""Repair conversation role sequences at minimum edit cost and render them with a chat template.

A finite state machine defines the allowed role transitions. Dynamic programming over its states finds the minimum-cost
edits that make a conversation valid: merging a turn into the previous one, relabelling it, or inserting empty turns.
All text is preserved.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby
from math import inf
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    expr,
    lit,
    lower,
    spark_partition_id,
    struct,
    trim,
)

from homelake.llm.batches import map_rows
from homelake.llm.expressions import text_or_empty
from homelake.operators.joins import join_lookup
from homelake.operators.numbering import number_rows
from homelake.session import materialize_summary, materialize

START_STATE = ""
KEEP = "keep"
RELABEL = "relabel"
MERGE = "merge"
INSERT = "insert"
RENDERED_SCHEMA = """conv_id bigint, part int, n_turns int, cost double, n_merges int, n_relabels int, n_insertions int,
    steps array<struct<turn: bigint, role: string, edit: string, start: bigint, end: bigint>>, text string"""

_CHUNK_SCHEMA = "conversation struct<id: bigint>, chunk bigint"
_TRANSITIONS_SCHEMA = "ways array<struct<entry: string, exit: string, cost: double>>"

# (edit operation, resulting role)
Step = tuple[str, str]


@dataclass(frozen=True)
class DialogueRules:
    """Allowed role transitions and the edit costs for repairing an invalid sequence.

    ``follows`` maps each role, and ``START_STATE``, to the allowed next roles; ``final`` lists the terminal roles.
    Assigning a role to a turn with an unknown role costs ``assign``. Merging into a turn with a different role also
    incurs the cost of the role change.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            START_STATE: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    final: Sequence[str] = ("assistant",)
    merge: float = 1.0
    insert: float = 1.5
    relabel: float = 1.75
    assign: float = 0.25


@dataclass(frozen=True)
class ChatTemplate:
    """Prefix and suffix for each turn, and the separator between merged texts. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"


class RoleRepairer:
    """Find minimum-cost repairs under ``DialogueRules``. Each state is the role of the most recent turn."""

    def __init__(self, rules: DialogueRules):
        self.states = list(rules.follows)
        self._dialogue = rules
        self._between = {state: self._fewest_insertions(state) for state in self.states}
        self.endings = {state: self._ending(state) for state in self.states}
        if self.endings[START_STATE][0] == inf:
            raise ValueError("No conversation can reach a final role")

    def repairs(
        self, roles: Sequence[str | None], entry_state: str
    ) -> dict[str, tuple[float, list[Step]]]:
        """Return the minimum cost and edit steps for each state reachable from ``entry_state`` over ``roles``."""
        best_paths = {entry_state: (0.0, None)}
        for input_role in roles:
            next_paths = {}
            for state, (cost, backpointer) in best_paths.items():
                for role, edit_cost, steps in self._moves(state, input_role):
                    if role not in next_paths or cost + edit_cost < next_paths[role][0]:
                        next_paths[role] = (cost + edit_cost, (backpointer, steps))
            best_paths = next_paths
        return {
            state: (cost, _backtrack(backpointer))
            for state, (cost, backpointer) in best_paths.items()
        }

    def cheapest(
        self, roles: Sequence[str | None], entry_state: str, exit_state: str | None
    ) -> tuple[float, list[Step]]:
        """Return the minimum-cost repair from ``entry_state`` to ``exit_state``, or to any terminal state if None."""
        candidates = self.repairs(roles, entry_state)
        if exit_state is not None:
            return candidates[exit_state]
        complete_repairs = (
            (cost + self.endings[state][0], steps + self.endings[state][1])
            for state, (cost, steps) in candidates.items()
        )
        return min(complete_repairs, key=itemgetter(0))

    def _moves(
        self, state: str, input_role: str | None
    ) -> Iterator[tuple[str, float, list[Step]]]:
        rules = self._dialogue
        relabel_cost = (
            rules.relabel
            if input_role and input_role in rules.follows
            else rules.assign
        )
        for role, insertions in self._between[state].items():
            edit = KEEP if role == input_role else RELABEL
            yield role, rules.insert * len(insertions) + relabel_cost * (
                role != input_role
            ), [*insertions, (edit, role)]
        if state != START_STATE:
            yield state, rules.merge + relabel_cost * (state != input_role), [
                (MERGE, state)
            ]

    def _fewest_insertions(self, state: str) -> dict[str, list[Step]]:
        """Find the fewest empty turns to insert between ``state`` and each role, using breadth-first search."""
        paths, queue = {}, deque([(state, [])])
        while queue:
            current_state, insertions = queue.popleft()
            for role in self._dialogue.follows[current_state]:
                if role not in paths:
                    paths[role] = insertions
                    queue.append((role, [*insertions, (INSERT, role)]))
        return paths

    def _ending(self, state: str) -> tuple[float, list[Step]]:
        if state in self._dialogue.final:
            return 0.0, []
        paths = [
            [*path, (INSERT, role)]
            for role, path in self._between[state].items()
            if role in self._dialogue.final
        ]
        return min(
            ((self._dialogue.insert * len(path), path) for path in paths),
            default=(inf, []),
        )


def _backtrack(backpointer: tuple | None) -> list:
    reversed_steps = []
    while backpointer:
        backpointer, steps = backpointer
        reversed_steps += reversed(steps)
    return reversed_steps[::-1]


def _render(turns: list[dict], steps: list[Step], template: ChatTemplate) -> dict:
    """Render one conversation part, returning its text and the offsets of each turn's content."""
    fragments = []
    spans = []
    offset = 0
    turn_iter = iter(turns)
    has_open_turn = turns[0]["entry_state"] != START_STATE
    for edit, role in steps:
        turn = {"turn": None, "text": ""} if edit == INSERT else next(turn_iter)
        prefix = (
            template.separator
            if edit == MERGE
            else template.closing * has_open_turn + template.opening.format(role=role)
        )
        start = offset + len(prefix)
        offset = start + len(turn["text"])
        has_open_turn = True
        fragments += [prefix, turn["text"]]
        spans.append((turn["turn"], role, edit, start, offset))
    return {
        "steps": spans,
        "text": "".join(fragments)
        + template.closing * (turns[0]["exit_state"] is None),
    }


def repair_conversations(
    turns: DataFrame,
    rules: DialogueRules = DialogueRules(),
    template: ChatTemplate = ChatTemplate(),
    max_part_turns: int = 2000,
) -> DataFrame:
    """Repair and render conversations, returning one ``RENDERED_SCHEMA`` row per conversation part.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. In the output, ``steps`` lists every input
    and inserted turn with its final role, its edit, and the code point offsets of its content within ``text``, which
    can be used to build loss masks. Content is never modified, even if it contains template markers.

    A conversation with more than ``max_part_turns`` rows is split across tasks and returned as multiple rows.
    Concatenated in ``part`` order, they form a minimum-cost repair of the whole conversation.

    Turns are sorted by number, nulls last, with ties broken by role order in ``rules`` and then by text. Duplicate
    rows are kept, so they usually end up merged. Roles are trimmed and lowercased; a null role is treated as unknown
    and null text as empty. Rows with a null ``conv_id`` form one conversation. Ties between equal-cost repairs are
    broken deterministically.
    """
    repairer = RoleRepairer(rules)
    normalized_role = lower(trim(col("role").cast("string")))
    normalized_turns = turns.select(
        struct(col("conv_id").cast("bigint").alias("id")).alias("conversation"),
        col("turn").cast("bigint"),
        normalized_role.alias("role"),
        text_or_empty().alias("text"),
    )
    sort_cols = [
        asc_nulls_last("turn"),
        array_position(lit(repairer.states), col("role")),
        "role",
        "text",
    ]

    single_part_cols = {"part": lit(0), **_default_boundary_states()}
    long_conversations = materialize_summary(
        normalized_turns.groupBy("conversation")
        .count()
        .filter(col("count") > max_part_turns)
    )
    if long_conversations.isEmpty():
        parts = normalized_turns.withColumns(single_part_cols)
    else:
        turns_with_counts = join_lookup(
            normalized_turns, long_conversations, ["conversation"], "left"
        )
        split_parts = _split_into_parts(
            turns_with_counts.filter("count IS NOT NULL").drop("count"),
            sort_cols,
            repairer,
            max_part_turns,
        )
        parts = (
            turns_with_counts.filter("count IS NULL")
            .drop("count")
            .withColumns(single_part_cols)
            .unionByName(split_parts)
        )

    def render_parts(sorted_rows: Iterator[dict]) -> Iterator[dict]:
        cached_repair = lru_cache(256)(repairer.cheapest)
        for (conversation, part), group in groupby(
            sorted_rows, itemgetter("conversation", "part")
        ):
            part_turns = list(group)
            cost, steps = cached_repair(
                tuple(turn["role"] for turn in part_turns),
                part_turns[0]["entry_state"],
                part_turns[0]["exit_state"],
            )
            edits = [edit for edit, _ in steps]
            yield {
                "conv_id": conversation["id"],
                "part": part,
                "n_turns": len(part_turns),
                "cost": cost,
                "n_merges": edits.count(MERGE),
                "n_relabels": edits.count(RELABEL),
                "n_insertions": edits.count(INSERT),
                **_render(part_turns, steps, template),
            }

    partitioned_df = parts.repartition("conversation", "part").sortWithinPartitions(
        "conversation", "part", *sort_cols
    )
    return map_rows(partitioned_df, render_parts, RENDERED_SCHEMA)


def _default_boundary_states() -> dict[str, Column]:
    return {"entry_state": lit(START_STATE), "exit_state": lit(None).cast("string")}


def _split_into_parts(
    df: DataFrame, sort_cols: Sequence, repairer: RoleRepairer, max_turns: int
) -> DataFrame:
    """Split long conversations into parts and find each part's entry and exit states in the minimum-cost repair.

    Each part is summarized by ``ways``, its minimum cost between every pair of states. The last part has a null
    ``exit_state``.
    """
    # Use the source partition id as the final tie-breaker to avoid range partition skew from identical rows.
    range_keys = [col("conversation"), *sort_cols, col("origin")]
    partitioned_df = df.withColumn("origin", spark_partition_id()).repartitionByRange(
        *range_keys
    )
    chunk_exprs = [
        "spark_partition_id() AS block",
        f"monotonically_increasing_id() div {max_turns} AS chunk",
    ]
    chunked_df = materialize(
        partitioned_df.sortWithinPartitions(*range_keys).selectExpr(
            *df.columns, *chunk_exprs
        )
    )

    def summarize_chunks(turns: Iterator[dict]) -> Iterator[dict]:
        for (conversation, block, chunk), group in groupby(
            turns, itemgetter("conversation", "block", "chunk")
        ):
            roles = [turn["role"] for turn in group]
            transitions = [
                (src, dst, cost)
                for src in repairer.states
                for dst, (cost, _) in repairer.repairs(roles, src).items()
            ]
            yield {
                "conversation": conversation,
                "block": block,
                "chunk": chunk,
                "ways": transitions,
            }

    summaries = materialize_summary(
        map_rows(
            chunked_df.drop("turn", "text"),
            summarize_chunks,
            f"{_CHUNK_SCHEMA}, block int, {_TRANSITIONS_SCHEMA}",
        )
    )
    parts = materialize_summary(
        number_rows(summaries, ["conversation"], ["chunk"], "part")
    )
    boundary_states = _choose_states(parts, repairer, max(max_turns, 2))
    return join_lookup(chunked_df, boundary_states, ["conversation", "chunk"]).drop(
        "block", "chunk"
    )


def _find_min_cost_paths(
    summaries: list[dict], entry_state: str
) -> dict[str, tuple[float, tuple]]:
    """Find the minimum-cost path through consecutive parts from ``entry_state`` to each reachable state.

    Each path is returned as its cost and a backpointer chain of the parts' entry states.
    """
    best_paths = {entry_state: (0.0, None)}
    for summary in summaries:
        next_paths = {}
        for src, dst, transition_cost in (
            transition.values()
            for transition in summary["ways"]
            if transition["entry"] in best_paths
        ):
            cost, backpointer = best_paths[src]
            if dst not in next_paths or cost + transition_cost < next_paths[dst][0]:
                next_paths[dst] = (cost + transition_cost, (backpointer, [src]))
        best_paths = next_paths
    return best_paths


def _choose_states(
    summaries: DataFrame, repairer: RoleRepairer, max_run_size: int
) -> DataFrame:
    """Assign ``entry_state`` and ``exit_state`` to each ``part`` by dynamic programming over the part summaries.

    A task buffers at most one run of ``max_run_size`` consecutive summaries. If a conversation has multiple runs,
    each is summarized like a single part, and their boundary states are resolved recursively first.
    """

    def map_runs(
        df: DataFrame, func: Callable[[list[dict]], Iterator[dict]], extra_schema: str
    ) -> DataFrame:
        def process_partition(sorted_rows: Iterator[dict]) -> Iterator[dict]:
            for _, group in groupby(sorted_rows, itemgetter("conversation", "run")):
                yield from func(list(group))

        partitioned_df = df.repartition("conversation", "run").sortWithinPartitions(
            "conversation", "part"
        )
        return materialize_summary(
            map_rows(
                partitioned_df,
                process_partition,
                f"{_CHUNK_SCHEMA}, part int, {extra_schema}",
            )
        )

    def summarize_run(run: list[dict]) -> Iterator[dict]:
        transitions = [
            (src, dst, cost)
            for src in repairer.states
            for dst, (cost, _) in _find_min_cost_paths(run, src).items()
        ]
        yield run[0] | {"part": run[0]["run"], "ways": transitions}

    def assign_boundary_states(run: list[dict]) -> Iterator[dict]:
        best_paths = _find_min_cost_paths(run, run[0]["entry_state"])
        run_exit_state = run[0]["exit_state"]
        last_state = run_exit_state or min(
            best_paths,
            key=lambda state: best_paths[state][0] + repairer.endings[state][0],
        )
        entry_states = _backtrack(best_paths[last_state][1])
        for summary, entry_state, exit_state in zip(
            run, entry_states, [*entry_states[1:], run_exit_state]
        ):
            yield summary | {"entry_state": entry_state, "exit_state": exit_state}

    runs = summaries.withColumn("run", expr(f"int(part div {max_run_size})"))
    if runs.filter("run > 0").isEmpty():
        runs_with_states = runs.withColumns(_default_boundary_states())
    else:
        run_states = _choose_states(
            map_runs(runs, summarize_run, _TRANSITIONS_SCHEMA), repairer, max_run_size
        )
        runs_with_states = join_lookup(
            runs,
            run_states.drop("chunk").withColumnRenamed("part", "run"),
            ["conversation", "run"],
        )
    return map_runs(
        runs_with_states,
        assign_boundary_states,
        "entry_state string, exit_state string",
    )
