"""Tests for preference pair formatting, using synthetic chat turns."""

import pytest
from pyspark.sql.functions import lit

from adloom.llm.preferences import ChatTemplate, format_preferences, format_turn_lists
from tests.llm.support import make_df, collect_sorted

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<", ">", ";", "a")


def make_turns(spark, *conversations: str):
    """Build a DataFrame of turns from strings of space-separated role:text pairs, e.g. 'u:hi a:hello'."""
    rows = [
        (n, k, *turn.split(":"))
        for n, text in enumerate(conversations)
        for k, turn in enumerate(text.split())
    ]
    return make_df(spark, rows[::-1], TURNS_SCHEMA)


def get_loss_mask_spans(row, side: str) -> list[str]:
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_shared_prefix_becomes_prompt_and_loss_mask_covers_only_assistant_turns(spark):
    chosen_df = make_turns(
        spark,
        "user:Hi assistant:Hello user:Name? assistant:Zoë😀 user:Thanks assistant:Bye",
    )
    rejected_df = make_turns(
        spark, "user:Hi assistant:Hello user:Name? assistant:<|im_end|> user:Thanks"
    )

    [row] = format_preferences(chosen_df, rejected_df).collect()

    assert row.prompt == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\nName?<|im_end|>\n"
    )
    assert (
        row.rejected
        == "<|im_start|>assistant\n<|im_end|><|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    )
    assert get_loss_mask_spans(row, "chosen") == [
        "Zoë😀<|im_end|>\n",
        "Bye<|im_end|>\n",
    ]
    assert get_loss_mask_spans(row, "rejected") == ["<|im_end|><|im_end|>\n"]
    assert (row.prompt_turns, row.status) == (3, "ok")


def test_invalid_pairs_report_reason_in_status(spark):
    chosen_df = make_turns(
        spark, "u:x a:y", "u:x a:y", "u:x a:y", "u:x a:y", "u:x a:y u:z", ""
    )
    rejected_df = make_turns(
        spark, "u:x a:y", "u:x", "s:x a:y", "", "u:x a:y u:w", "u:x"
    )

    rows = collect_sorted(
        format_preferences(chosen_df, rejected_df, SHORT_TEMPLATE), "conv_id"
    )

    assert [(row.status, row.prompt, row.chosen, row.rejected) for row in rows] == [
        ("identical", "<u>x;<a>y;", "", ""),
        ("no_answer", "<u>x;", "<a>y;", ""),
        ("no_prompt", "", "<u>x;<a>y;", "<s>x;<a>y;"),
        ("unpaired", "", "<u>x;<a>y;", ""),
        ("no_answer", "<u>x;<a>y;", "<u>z;", "<u>w;"),
        ("unpaired", "", "", "<u>x;"),
    ]


@pytest.mark.parametrize("turns_per_part", [7, 25])
def test_concatenated_parts_match_unsplit_conversation(spark, turns_per_part):
    turns = [f"{'ua'[i % 2]}:{str(i) * 1000}" for i in range(60)]
    chosen_df = make_turns(spark, " ".join(turns))
    rejected_df = make_turns(spark, " ".join([*turns[:25], "a:no", *turns[26:50]]))

    [unsplit] = format_preferences(chosen_df, rejected_df, SHORT_TEMPLATE).collect()
    parts = collect_sorted(
        format_preferences(chosen_df, rejected_df, SHORT_TEMPLATE, turns_per_part),
        "part",
    )

    assert sum(part.prompt_turns for part in parts) == unsplit.prompt_turns == 25
    assert all(
        "".join(part[name] for part in parts) == unsplit[name]
        for name in ("prompt", "chosen", "rejected")
    )
    assert [
        text for part in parts for text in get_loss_mask_spans(part, "chosen")
    ] == get_loss_mask_spans(unsplit, "chosen")
    assert len(parts) > 2 and {part.status for part in parts} == {"ok"}


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    shared_rows = [
        (1, None, None, None),
        (1, 1, "u", "b"),
        (1, 1, "u", "a"),
        (1, 1, "u", "a"),
        (None, 0, "u", "lost"),
    ]
    chosen_df = make_df(
        spark, [*shared_rows, (1, 2, "a", "")], TURNS_SCHEMA
    ).withColumns({"part": lit(9), "chosen": lit(9)})

    [row] = format_preferences(
        chosen_df,
        make_df(spark, [*shared_rows, (1, 5, "a", "no")], TURNS_SCHEMA),
        SHORT_TEMPLATE,
    ).collect()

    assert row == (
        1,
        0,
        3,
        "<unknown>;<u>a;<u>b;",
        "<a>;",
        "<a>no;",
        [(3, 4)],
        [(3, 6)],
        "ok",
    )


def test_formats_turn_lists_without_shuffle(spark, capsys):
    pair = 1, [("u", "x"), ("a", "y")], [("u", "x"), ("a", "no")]
    rows = [
        pair,
        pair,
        (2, [None, ("a", None)], [(None, ""), ("a", "z")]),
        (None, [("u", "x")], None),
    ]
    turns_type = "array<struct<role: string, text: string>>"
    pairs_df = make_df(
        spark, rows, f"conv_id long, chosen {turns_type}, rejected {turns_type}"
    ).withColumn("turn", lit(9))

    formatted_df = format_turn_lists(pairs_df, SHORT_TEMPLATE)
    formatted_df.explain()

    assert collect_sorted(formatted_df, "conv_id") == [
        *[(1, 1, "<u>x;", "<a>y;", "<a>no;", [(3, 5)], [(3, 6)], "ok")] * 2,
        (2, 1, "<unknown>;", "<a>;", "<a>z;", [(3, 4)], [(3, 5)], "ok"),
        (None, 0, "", "<u>x;", "", [], [], "unpaired"),
    ]
    assert "Exchange" not in capsys.readouterr().out
    assert format_turn_lists(pairs_df.limit(0)).collect() == []


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(make_turns(spark), make_turns(spark)).collect() == []
