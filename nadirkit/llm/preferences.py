"""Format pairs of chosen and rejected conversations for preference training.

Only built-in Spark functions are used.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.operators.joins import lookup_join
from nadirkit.operators.sequences import with_row_index
from nadirkit.session import configure, materialize

# Maximum turns per side in an output row. Limits how much of a huge conversation one task collects.
TURNS_PER_PART = 1024

SIDES = ("chosen", "rejected")


class ChatTemplate(NamedTuple):
    """Delimiters around a turn's role and content. Defaults to ChatML.

    The loss covers the content and ``closing`` marker of turns whose role is in ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column) -> Column:
        """Replace template markers in ``text`` with U+FFFD to prevent turn injection."""
        markers = [marker for marker in (self.opening, self.closing) if marker.strip()]
        return F.regexp_replace(
            text, "|".join(map(re.escape, markers)) or "(?!)", "\ufffd"
        )

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            header = (F.lit(self.opening), turn.role, F.lit(self.after_role))
            return F.concat(*header, turn.text, F.lit(self.closing + self.after_turn))

        return F.array_join(F.transform(turns, render_turn), "")

    def loss_mask(self, turns: Column) -> Column:
        """Return the ``start`` and ``end`` of each span of ``render(turns)`` the loss covers."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc.length + len(self.opening + self.after_role) + F.length(turn.role)
            )
            end = start + F.length(turn.text) + len(self.closing)
            appended = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn.role.isin(*self.trained_roles), appended).otherwise(
                acc.spans
            )
            return F.struct(
                (end + len(self.after_turn)).alias("length"), spans.alias("spans")
            )

        acc_schema = (
            "struct<length: bigint, spans: array<struct<start: bigint, end: bigint>>>"
        )
        initial_value = F.expr("struct(0, array())").cast(acc_schema)
        return F.aggregate(
            turns, initial_value, accumulate_spans, lambda acc: acc.spans
        )


def _normalize_turns(
    turns: DataFrame, id_column: str, template: ChatTemplate
) -> DataFrame:
    role = F.coalesce(F.lower(F.trim("role")), F.lit("unknown"))
    return turns.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        template.defused(role).alias("role"),
        template.defused(F.coalesce("text", F.lit(""))).alias("text"),
    )


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Deduplicate each side's turns, renumber them from 0 and assign each to a ``part``.

    Input turn numbers are unreliable: they may repeat, have gaps or differ between the sides.
    """
    distinct_turns = turns.selectExpr(
        "struct(id, side) AS talk", "turn", "role", "text"
    ).distinct()
    indexed_turns = with_row_index(
        distinct_turns, "talk", [*map(F.col, ("turn", "role", "text"))], "position"
    )
    return indexed_turns.selectExpr(
        "talk.*",
        "position AS turn",
        "role",
        "text",
        f"position div {part_turns} AS part",
    )


def _collect_turns_by_side(turns: DataFrame, value_expr: str) -> DataFrame:
    """Collect each side's sorted, distinct values of ``value_expr`` per ``id`` and ``part``."""
    agg_exprs = (
        f"sort_array(collect_set(if(side = '{s}', {value_expr}, NULL))) AS {s}"
        for s in SIDES
    )
    return turns.groupBy("id", "part").agg(*map(F.expr, agg_exprs))


def _find_parts_after_divergence(turns: DataFrame) -> DataFrame:
    """Return the parts after the first one where the sides differ. Only hashes are shuffled."""
    parts = _collect_turns_by_side(
        turns, "struct(turn, xxhash64(role, text) AS digest)"
    )
    divergent_parts = parts.filter("chosen.digest <> rejected.digest")
    first_divergence = divergent_parts.groupBy("id").agg(F.min("part").alias("fork"))
    later_parts = turns.select("id", "part").filter("part > 0").distinct()
    return lookup_join(later_parts, first_divergence, ["id"]).filter("part > fork")


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation pair as a shared prompt and two completions with loss masks.

    Both inputs have the id, ``turn``, ``role`` and ``text``. The result has the id, ``part``,
    ``n_prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected`` and ``rejected_mask``.
    The prompt is the longest common prefix of turns; appending a completion gives that side's full
    conversation. A mask lists zero-based, end-exclusive character spans within its completion.

    A row holds at most ``part_turns`` turns per side, regardless of their numbering, so a typical
    pair produces a single row with part 0. To reconstruct a longer pair, concatenate its parts in
    order. The inputs are read more than once, so pass materialized DataFrames.

    Turns are compared by role and text. Identical conversations have empty completions, and a
    conversation missing from one side has an empty prompt. A null turn number sorts first, a null
    role becomes ``unknown`` and a null text becomes empty. Duplicate rows are dropped, and ties on
    turn number are broken by role and text. Rows with a null id, and other columns, are ignored.
    """
    configure(chosen.sparkSession)
    chosen_turns, rejected_turns = (
        _normalize_turns(turns, id_column, template).withColumn("side", F.lit(side))
        for side, turns in zip(SIDES, (chosen, rejected))
    )
    turns = chosen_turns.union(rejected_turns)
    turn_counts = turns.groupBy("id").count()
    long_pair_ids = materialize(
        turn_counts.filter(F.col("count") > part_turns).select("id"), "long-pairs"
    )
    short_pair_turns = turns.join(long_pair_ids, "id", "left_anti").withColumn(
        "part", F.lit(0)
    )
    long_pair_turns = _assign_parts(
        turns.join(long_pair_ids, "id", "left_semi"), part_turns
    )

    matches_expr = (
        "zip_with(chosen, rejected, (a, b) -> a.role <=> b.role AND a.text <=> b.text)"
    )
    prefix_length_expr = f"if(fork IS NULL, int(array_position(array_append({matches_expr}, false), false)) - 1, 0)"
    pairs = (
        _collect_turns_by_side(
            short_pair_turns.unionByName(long_pair_turns), "struct(turn, role, text)"
        )
        .join(_find_parts_after_divergence(long_pair_turns), ["id", "part"], "left")
        .withColumn("n_prompt_turns", F.expr(prefix_length_expr))
    )
    columns = [
        template.render(F.expr("slice(chosen, 1, n_prompt_turns)")).alias("prompt")
    ]
    for side in SIDES:
        completion_turns = F.expr(f"slice({side}, n_prompt_turns + 1, size({side}))")
        columns.append(template.render(completion_turns).alias(side))
        columns.append(template.loss_mask(completion_turns).alias(f"{side}_mask"))
    return pairs.select(
        F.col("id").alias(id_column), "part", "n_prompt_turns", *columns
    )
