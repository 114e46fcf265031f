"""Repair each conversation's role sequence at minimum cost and render it with a chat template.

The repair is exact for any conversation length, and a long conversation never has to fit in one
task. It is split into parts, each summarized as a cost matrix. The matrices determine the automaton
state at every part boundary, so each part can then be repaired and rendered independently.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    nullif,
    octet_length,
    struct,
    trim,
    xxhash64,
)

from coverlake.llm import tasks
from coverlake.llm import turn_automaton as automaton
from coverlake.llm.tasks import Columns
from coverlake.llm.turn_automaton import (
    ASSISTANT,
    ROLES,
    START,
    STATES,
    UNKNOWN,
    RepairCosts,
)
from coverlake.operators.joins import lookup_join
from coverlake.operators.ordered import OrderedRows
from coverlake.sources.scratch import materialize

TURNS_PER_PART = 1_024

# A turn uses one extra slot in its part per this many bytes, which also bounds a part's text size.
TURN_BYTES = 4_096

_TURN_ORDER_COLUMNS = ["unnumbered", "turn", "role", "digest"]
_COUNT_COLUMNS = (
    "n_turns",
    "n_merged",
    "n_relabelled",
    "n_inserted",
    "repair_cost",
    "n_with_markers",
)
_RENDERED_SCHEMA = (
    "conv_id long, part long, text string, roles array<string>, "
    "loss_spans array<struct<start: long, end: long>>, "
    + ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
)


@dataclass(frozen=True)
class ChatTemplate:
    """The turn prefix, turn suffix and separator for merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"

    @property
    def markers(self) -> list[str]:
        """The delimiters that mark the start and end of a turn in the rendered text."""
        delimiters = self.opening.partition("{role}")[0], self.closing
        return list(filter(None, map(str.strip, delimiters)))


def format_chats(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render (conv_id, turn, role, text) as one row per conversation, or per ``part_turns`` turns.

    Each row has conv_id, part (zero-based), the rendered ``text``, the ``roles`` of the turns that
    start in it, ``loss_spans`` (half-open character ranges of assistant content), counts of turns
    and of each repair type, and ``repair_cost``. Concatenating the parts in order gives the full
    text. Long turns use several slots, so a part holds at most ``part_turns`` times ``TURN_BYTES``
    bytes before its last turn. ``n_with_markers`` counts turns whose content contains a template
    marker: they are rendered unescaped and could be parsed as additional turns.

    Role matching ignores case and padding, and null or unknown roles get the lowest-cost role.
    Null text is treated as empty, and a turn is never split or truncated. Null turn numbers sort
    last. Ties are broken by role and then by text hash, and duplicate turns are removed. Turns with
    a null ``conv_id`` are dropped. Other columns are ignored.
    """
    if part_turns < 2:
        raise ValueError("a part needs room for at least two turns")
    text = coalesce("text", lit(""))
    role_position = nullif(
        array_position(lit(list(ROLES)), lower(trim("role"))), lit(0)
    )
    turns = turns.where(isnotnull("conv_id")).select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        coalesce("turn", lit(0)).alias("turn"),
        coalesce(role_position - 1, lit(UNKNOWN)).alias("role"),
        xxhash64(text).alias("digest"),
        text.alias("text"),
        least(1 + floor(octet_length(text) / TURN_BYTES), lit(part_turns)).alias(
            "places"
        ),
    )
    conv_sizes = turns.groupBy("conv_id").agg(F.sum("places").alias("size"))
    long_convs = materialize(conv_sizes.where(col("size") > part_turns))
    max_slots = long_convs.agg(F.max("size")).first()[0]

    short_conv_turns = lookup_join(
        turns, long_convs, "conv_id", how="left_anti"
    ).withColumn("part", lit(0))
    parts = _collect_turns(short_conv_turns).withColumns(
        {"first": lit(START), "last": lit(None).cast("int")}
    )
    if max_slots:
        long_conv_turns = lookup_join(
            turns, long_convs, "conv_id", how="left_semi"
        ).distinct()
        ordered_turns = OrderedRows.of(
            long_conv_turns, ["conv_id"], _TURN_ORDER_COLUMNS
        )
        running_totals = ordered_turns.with_running_sum(reach=col("places"))
        part_index = floor((col("reach") - col("places")) / part_turns)
        long_conv_parts = materialize(
            _collect_turns(running_totals.rows().withColumn("part", part_index))
        )
        matrices = tasks.map_partitions(
            long_conv_parts.drop("texts"),
            partial(_compute_part_matrices, costs),
            "conv_id long, part long, costs binary",
        )
        states = _compute_boundary_states(
            matrices, -(-max_slots // part_turns), part_turns, costs
        )
        parts = parts.unionByName(long_conv_parts.join(states, ["conv_id", "part"]))
    return tasks.map_partitions(
        parts, partial(_render_parts, costs, template), _RENDERED_SCHEMA
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = array_sort(collect_set(struct(*_TURN_ORDER_COLUMNS, "text")))
    return (
        turns.groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
        .withColumns({"roles": col("turns.role"), "texts": col("turns.text")})
        .drop("turns")
    )


def _compute_boundary_states(
    matrices: DataFrame, max_parts: int, fan_in: int, costs: RepairCosts
) -> DataFrame:
    """Return each part's start and end states as (conv_id, part, first, last).

    ``last`` is null for a conversation's final part. Up to ``fan_in`` parts form a segment (the
    ``stretch`` column). If there are several segments, their states are solved first, recursively.
    """
    keys = ["conv_id", "stretch"]
    matrices = materialize(matrices).withColumn("stretch", floor(col("part") / fan_in))
    if max_parts <= fan_in:
        matrices_with_states = matrices.withColumns(
            {"first": lit(START), "last": lit(None).cast("int")}
        )
    else:
        segment_matrices = tasks.map_groups(
            matrices, keys, _compute_segment_matrix, matrices.drop("stretch").schema
        )
        segment_states = _compute_boundary_states(
            segment_matrices, -(-max_parts // fan_in), fan_in, costs
        )
        matrices_with_states = matrices.join(
            segment_states.withColumnRenamed("part", "stretch"), keys
        )
    schema = "conv_id long, part long, first int, last int"
    return tasks.map_groups(
        matrices_with_states, keys, partial(_compute_segment_states, costs), schema
    )


def _compute_part_matrices(
    costs: RepairCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for parts in batches:
        matrices = [
            automaton.min_plus_product(costs.turn_matrices[roles.as_py()]).tobytes()
            for roles in parts["roles"]
        ]
        yield {"conv_id": parts["conv_id"], "part": parts["part"], "costs": matrices}


def _deserialize_matrices(parts: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(parts["costs"].to_pylist())).reshape(
        -1, len(STATES), len(STATES)
    )


def _compute_segment_matrix(parts: pa.Table) -> Columns:
    matrix = automaton.min_plus_product(
        _deserialize_matrices(parts.sort_by("part"))
    ).tobytes()
    return {
        "conv_id": parts["conv_id"][:1],
        "part": parts["stretch"][:1],
        "costs": [matrix],
    }


def _compute_segment_states(costs: RepairCosts, parts: pa.Table) -> Columns:
    parts = parts.sort_by("part")
    start_state = parts["first"][0].as_py()
    end_state = parts["last"][0].as_py()
    states = costs.cheapest_states(_deserialize_matrices(parts), start_state, end_state)
    boundary_states = {"first": states[:-1], "last": [*states[1:-1], end_state]}
    return boundary_states | {"conv_id": parts["conv_id"], "part": parts["part"]}


def _render_parts(
    costs: RepairCosts, template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    @lru_cache(maxsize=1024)
    def find_min_cost_states(
        roles: tuple[int, ...], start_state: int, end_state: int | None
    ) -> list[int]:
        return costs.cheapest_states(
            costs.turn_matrices[list(roles)], start_state, end_state
        )

    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=512):
            rows = []
            for part in chunk.to_pylist():
                states = find_min_cost_states(
                    tuple(part["roles"]), part["first"], part["last"]
                )
                rows.append(part | _render_part(part, states, costs, template))
            yield {name: [row[name] for row in rows] for name in rows[0]}


def _render_part(
    part: dict, states: list[int], costs: RepairCosts, template: ChatTemplate
) -> dict:
    """Render one part, deferring each closing marker so that a merge can span part boundaries."""
    text = ""
    rendered_roles = []
    loss_spans = []
    counts = Counter(n_turns=len(part["texts"]))

    def open_turns(state: int, roles: tuple[int, ...]) -> str:
        rendered_roles.extend(ROLES[role] for role in roles)
        markup = "".join(
            template.closing + template.opening.format(role=ROLES[r]) for r in roles
        )
        return markup.removeprefix(template.closing) if state == START else markup

    for input_role, content, state, role in zip(
        part["roles"], part["texts"], states, states[1:]
    ):
        is_merged, inserted_roles = costs.placement(state, role)
        text += (
            template.joint if is_merged else open_turns(state, (*inserted_roles, role))
        )
        if role == ASSISTANT and content:
            loss_spans.append({"start": len(text), "end": len(text) + len(content)})
        text += content
        counts.update(
            n_merged=is_merged,
            n_relabelled=role != input_role,
            n_inserted=len(inserted_roles),
            repair_cost=costs.turn_matrices[input_role, state, role],
        )
    if part["last"] is None:
        inserted_roles = automaton.get_missing_turns_at_end(states[-1])
        text += open_turns(states[-1], inserted_roles) + template.closing
        counts.update(
            n_inserted=len(inserted_roles),
            repair_cost=costs.insert * len(inserted_roles),
        )
    markers = template.markers
    counts["n_with_markers"] = sum(
        any(m in content for m in markers) for content in part["texts"]
    )
    totals = {name: int(counts[name]) for name in _COUNT_COLUMNS}
    return totals | {"text": text, "roles": rendered_roles, "loss_spans": loss_spans}
