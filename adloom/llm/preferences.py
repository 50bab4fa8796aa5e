"""Format preference pairs as a shared prompt (the common prefix of turns) and chosen/rejected completions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from adloom.llm.selection import join_with_auto_broadcast
from adloom.sinks.scratch import materialise

_CONVERSATION_SUMMARY_SQL = """struct(
    min(first_part) AS first_part, min(fork) AS fork,
    max(has_chosen) AS has_chosen, max(chosen_answer) AS chosen_answer,
    max(has_rejected) AS has_rejected, max(rejected_answer) AS rejected_answer)"""
_STATUS_SQL = """CASE
    WHEN NOT (has_chosen AND has_rejected) THEN 'unpaired'
    WHEN fork IS NULL THEN 'identical'
    WHEN (chosen_answer >= fork AND rejected_answer >= fork) IS NOT TRUE THEN 'no_answer'
    WHEN fork.part = first_part AND fork.place = 1 THEN 'no_prompt'
    ELSE 'ok' END"""
_PROMPT_TURNS_SQL = """CASE
    WHEN fork IS NULL OR part < fork.part THEN size(chosen)
    WHEN part = fork.part THEN fork.place - 1
    ELSE 0 END"""


class ChatTemplate(NamedTuple):
    """Template that renders a turn as `before_role` + role + `after_role` + text + `end`. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Pair conversations from two tables of turns (conv_id, turn, role, text) by conv_id and render them.

    Returns conv_id, part, prompt_turns, prompt, chosen, rejected, chosen_mask, rejected_mask and status.
    `prompt` is the longest common prefix of turns, compared by role and text; appending either completion
    gives the full conversation. Each loss mask lists the (start, end) spans of its completion to train on,
    as zero-based, end-exclusive code point offsets. Spans cover the text and end marker of `trained_role` turns.

    Each conversation produces one row unless its turn numbers reach `turns_per_part`. It is then split
    across rows, to be concatenated in `part` order, so no conversation has to fit in one task. Turns are
    compared within a part, so both sides should use the same numbers for their shared turns.

    `status` is the same in all parts: 'unpaired' if a side has no turns, 'identical', 'no_answer' if a
    completion has nothing to train on, 'no_prompt' if there is no common prefix, or 'ok'. Rows are
    deduplicated, and ties on turn number are broken by role and text. A null turn number defaults to 0, a
    null text to '' and a null role to 'unknown'. Turns with a null conv_id are dropped because they cannot
    be grouped. Other columns are ignored, and empty input returns no rows.
    """
    turns_df = _normalize_turns(chosen, True).union(_normalize_turns(rejected, False))
    turn = struct("turn", "role", "text")
    parts_df = turns_df.groupBy(
        "conv_id", floor(col("turn") / turns_per_part).alias("part")
    ).agg(
        sort_array(collect_set(when(col("is_chosen"), turn))).alias("chosen"),
        sort_array(collect_set(when(~col("is_chosen"), turn))).alias("rejected"),
    )
    parts_df = materialise(parts_df.withColumn("own", _summarize_part(template)))

    # Only the few multi-part conversations need a conversation-level summary joined back.
    grouped_summaries = parts_df.select("conv_id", "own.*").groupBy("conv_id")
    summary_df = grouped_summaries.agg(
        count("*").alias("parts"), expr(_CONVERSATION_SUMMARY_SQL).alias("joint")
    )
    parts_df = join_with_auto_broadcast(
        parts_df,
        materialise(summary_df.filter("parts > 1").drop("parts")),
        "conv_id",
        "left",
    )
    return _split_prompt_and_completions(
        parts_df.withColumn("outline", coalesce("joint", "own")), template
    )


def format_turn_lists(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like `format_preferences`, for rows (conv_id, chosen, rejected) with an array of turns (role, text) per side.

    Rows are formatted independently, so there is no shuffle and no `part` column. A null array is treated as
    empty, and a null turn as having a null role and text. Duplicate rows and rows with a null id are kept.
    """
    turn_sql = "struct(coalesce(turn.role, 'unknown') AS role, coalesce(turn.text, '') AS text)"
    side_exprs = (
        f"transform(coalesce({side}, array()), turn -> {turn_sql}) AS {side}"
        for side in ("chosen", "rejected")
    )
    parts_df = pairs.selectExpr("conv_id", "0 AS part", *side_exprs)
    return _split_prompt_and_completions(
        parts_df.withColumn("outline", _summarize_part(template)), template
    ).drop("part")


def _split_prompt_and_completions(
    parts_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Split each part's turns at the divergence point (`outline.fork`) and render the prompt and completions."""
    split_df = parts_df.select("*", "outline.*")
    split_df = split_df.withColumns(
        {"prompt_turns": expr(_PROMPT_TURNS_SQL), "status": expr(_STATUS_SQL)}
    )
    completions = {
        side: expr(f"slice({side}, prompt_turns + 1, size({side}))")
        for side in ("chosen", "rejected")
    }
    return split_df.select(
        "conv_id",
        "part",
        "prompt_turns",
        _render_turns(expr("slice(chosen, 1, prompt_turns)"), template).alias("prompt"),
        *(
            _render_turns(turns, template).alias(side)
            for side, turns in completions.items()
        ),
        *(
            _mask(turns, template).alias(f"{side}_mask")
            for side, turns in completions.items()
        ),
        "status",
    )


def _normalize_turns(conversations: DataFrame, is_chosen: bool) -> DataFrame:
    return conversations.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "coalesce(turn, 0) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
        f"{is_chosen} AS is_chosen",
    )


def _summarize_part(template: ChatTemplate) -> Column:
    """Locate a part's first differing turn and each side's last trainable turn, as (part, 1-based position)."""

    def to_location(position: Column) -> Column:
        return when(position > 0, struct("part", position.cast("int").alias("place")))

    turn_matches = expr(
        "zip_with(chosen, rejected, (c, r) -> c.role <=> r.role AND c.text <=> r.text)"
    )
    fields = [
        col("part").alias("first_part"),
        to_location(array_position(turn_matches, False)).alias("fork"),
    ]
    for side in ("chosen", "rejected"):
        answer_positions = transform(
            side, lambda turn, i: when(turn["role"] == template.trained_role, i + 1)
        )
        fields += [
            (size(side) > 0).alias(f"has_{side}"),
            to_location(array_max(answer_positions)).alias(f"{side}_answer"),
        ]
    return struct(*fields)


def _render_turn_prefix(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.before_role), turn["role"], lit(template.after_role))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    rendered = transform(
        turns,
        lambda turn: concat(
            _render_turn_prefix(turn, template), turn["text"], lit(template.end)
        ),
    )
    return concat_ws("", rendered)


def _mask(turns: Column, template: ChatTemplate) -> Column:
    """Compute loss mask spans from turn lengths, so template markers inside the text cannot shift the offsets."""

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(_render_turn_prefix(turn, template))
        end = start + length(turn["text"]) + len(template.end)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct(end.alias("length"), spans.alias("spans"))

    initial_state = expr(
        "named_struct('length', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>))"
    )
    return aggregate(turns, initial_state, add_turn)["spans"]
