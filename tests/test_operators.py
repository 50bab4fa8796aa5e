"""Test the generic operators against hand-computed results and brute-force implementations."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from adloom.operators import (
    cells,
    frames,
    hierarchy,
    inference,
    keys,
    nested,
    timelines,
)
from adloom.operators.copies import deduplicate_wide_rows
from adloom.operators.field_map import apply_field_map
from adloom.operators.numbering import number_rows
from adloom.sinks.scratch import Scratch
from tests.support import make_df, collect_rows, values_of


def test_upsert_overwrites_only_with_non_null_values(spark):
    target_df = make_df(
        spark,
        "key INT, a INT, b STRING",
        [(0, 0, "o"), (1, 1, "x"), (2, 2, "y"), (2, 3, None)],
    )
    updates_df = make_df(
        spark,
        "key INT, a INT, b STRING, c INT",
        [(1, None, "z", 7), (2, 9, None, 8), (3, 5, "n", 9)],
    )

    assert values_of(
        keys.upsert(target_df, updates_df, ["key"]),
        "key",
        "a",
        "b",
        "c",
        "merge_action",
    ) == [
        (0, 0, "o", None, "kept"),
        (1, 1, "z", None, "updated"),
        (2, 9, None, None, "updated"),
        (2, 9, "y", None, "updated"),
        (3, 5, "n", 9, "inserted"),
    ]
    assert values_of(
        keys.upsert(target_df, updates_df, ["key"], fill_new_columns=True), "c"
    ) == [None, 7, 8, 8, 9]


def test_semi_join_and_anti_join_are_complementary(spark):
    left_df = make_df(
        spark, "value INT, key STRING", [(1, "a"), (1, "a"), (2, "b"), (3, None)]
    )
    right_df = make_df(spark, "key STRING", [("a",), ("a",), (None,)])

    assert values_of(keys.semi_join(left_df, right_df, ["key"])) == [(1, "a"), (1, "a")]
    assert values_of(keys.anti_join(left_df, right_df, ["key"])) == [
        (2, "b"),
        (3, None),
    ]


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_removes_duplicates_within_and_across_files(spark, max_broadcast_ids):
    with Scratch(spark) as scratch:
        ids_df = spark.range(0, 30, numPartitions=4).selectExpr(
            "least(id, 20) % 17 AS id"
        )
        staged_df = scratch.stage(ids_df.selectExpr("id", "array(id, NULL) AS content"))

        deduplicated_df = deduplicate_wide_rows(
            staged_df, "id", scratch, max_broadcast_ids
        )

        assert values_of(deduplicated_df) == [
            (row_id, [row_id, None]) for row_id in range(17)
        ]


def test_flatten_struct_handles_arbitrary_nesting(spark):
    schema = "id INT, record STRUCT<a: STRUCT<b: STRUCT<`c.d`: INT>, list: ARRAY<INT>>, stray: STRING>"
    df = make_df(
        spark,
        schema,
        [(1, {"a": {"b": {"c.d": 5}, "list": [1]}, "stray": "x"}), (2, None)],
    )

    assert nested.flatten_struct(df, "record").columns == [
        "id",
        "a__b__c.d",
        "a__list",
        "stray",
    ]
    assert [
        list(row.values())
        for row in collect_rows(nested.flatten_struct(df, "record", nested_only=True))
    ] == [
        [1, 5, [1]],
        [2, None, None],
    ]
    assert (
        nested.flat_name("metrics.video_quartile_p25_rate")
        == "metrics__videoQuartileP25Rate"
    )


def test_field_map_enforces_declared_schema(spark):
    df = make_df(
        spark,
        "extra INT, count STRING, day STRING",
        [(1, "12.0", "2024/04/01"), (2, "2.9", "")],
    )
    field_map = [
        ("day", "DATE", "date"),
        ("count", "INTEGER", "clicks"),
        ("absent", "FLOAT", "cost"),
    ]

    mapped_df = apply_field_map(df, field_map)

    assert mapped_df.dtypes == [
        ("date", "date"),
        ("clicks", "bigint"),
        ("cost", "double"),
    ]
    assert values_of(mapped_df) == [(None, None, None), (date(2024, 4, 1), 12, None)]


def test_sanitized_column_names_are_unique():
    assert cells.sanitize_column_names(["a", "", "a", "row_no"], taken=["row_no"]) == [
        "a",
        "column_2",
        "a_3",
        "row_no_4",
    ]


def test_single_nonconforming_value_widens_inferred_type(spark):
    columns = {
        "whole": ["1", "2.0", None],
        "decimal": ["1", "2.5"],
        "text": ["1", "1e3"],
        "empty": [None],
    }
    df = make_df(
        spark,
        "name STRING, value STRING",
        [(name, cell) for name in columns for cell in columns[name]],
    )

    types = dict(
        values_of(
            inference.profile_values(df, ["name"], "string"), "name", "inferred_type"
        )
    )

    assert types == {
        "whole": "bigint",
        "decimal": "double",
        "text": "string",
        "empty": "string",
    }


def test_type_casts_round_trip_losslessly(spark):
    raw_df = make_df(
        spark,
        "a STRING, b STRING",
        [("007", "1.50"), ("12.0", "23800000000000021"), ("5", None)],
    )

    typed_df = inference.apply_types_reversibly(raw_df, {"a": "bigint", "b": "double"})

    assert values_of(typed_df, "a") == [5, 7, 12]
    assert values_of(inference.restore_text(typed_df)) == values_of(raw_df)


def test_rows_are_numbered_in_order_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000, numPartitions=5).selectExpr("id * 37 % 1009 AS key")

    numbered_rows = values_of(number_rows(df, ["key"], "number"))

    assert [number for _, number in numbered_rows] == list(range(1000))


def test_collect_partition_values_raises_over_limit_instead_of_truncating(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_COLLECTED", 3)

    assert frames.collect_partition_values(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="more than 3 values of id"):
        frames.collect_partition_values(spark.range(4), "id")


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Return a node-to-parent map with a long chain, a self-loop, a cycle with a long tail, and a random graph."""
    choice = random.Random(4).choice
    chain = {node: node - 1 or None for node in range(1, 21)}
    cyclic_graph = {node: node + 1 for node in range(30, 45)} | {45: 41, 50: 50}
    return (
        chain
        | cyclic_graph
        | {node: choice([None, *range(100, 140)]) for node in range(100, 140)}
    )


def path_to_root(node: int | None, parents: dict) -> list[int]:
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_resolve_ancestors_matches_brute_force(spark, parents):
    paths = {node: path_to_root(node, parents) for node in parents}

    with Scratch(spark) as scratch:
        resolved_df = hierarchy.resolve_ancestors(
            make_df(spark, "node BIGINT, parent BIGINT", parents.items()), scratch
        )

        assert resolved_df.count() == len(parents)
        assert values_of(
            resolved_df.filter("ends"), "node", "ancestor", "steps"
        ) == sorted(
            (node, path[-1], len(path) - 1)
            for node, path in paths.items()
            if parents[path[-1]] is None
        )


def test_subtree_totals_count_each_node_once_even_in_cycles(spark, parents):
    amounts = [
        (node, "EUR" if node % 3 else None, node) for node in parents if node % 5
    ]
    expected = Counter()
    for node, currency, amount in amounts:
        expected.update(
            {(ancestor, currency): amount for ancestor in path_to_root(node, parents)}
        )

    with Scratch(spark) as scratch:
        edges_df = make_df(spark, "node BIGINT, parent BIGINT", parents.items())
        amounts_df = make_df(
            spark, "node BIGINT, currency STRING, amount BIGINT", amounts
        )
        totals = values_of(
            hierarchy.aggregate_subtrees(edges_df, amounts_df, ["currency"], scratch),
            "node",
            "currency",
            "amount",
        )

    assert Counter(totals) == Counter(
        (*key, amount) for key, amount in expected.items()
    )


def make_timeline(seed: int, num_rows: int) -> list[tuple[int, int, datetime]]:
    """Generate (id, user, time) rows with many tied timestamps and many at second or hour boundaries."""
    choice = random.Random(seed).choice
    seconds = [
        3600 * hour + offset
        for hour in (0, 1, 2, 30)
        for offset in (0, 0.5, 1, 1800, 3599, 3599.9)
    ]
    return [
        (i, choice(range(12)), datetime(2024, 1, 1) + timedelta(0, choice(seconds)))
        for i in range(num_rows)
    ]


def test_as_of_join_matches_brute_force(spark):
    left_rows = make_timeline(1, 150)
    right_rows = make_timeline(2, 100)
    schema = "id INT, user INT, time TIMESTAMP_NTZ"
    right_df = make_df(spark, schema, right_rows).selectExpr(
        "user", "time", "struct(time, id) AS mark"
    )

    joined_df = timelines.as_of_join(
        make_df(spark, schema, left_rows), right_df, ["user"], "time"
    )

    assert values_of(joined_df, "id", "mark.id") == [
        (
            left_id,
            max(
                [
                    (t, right_id)
                    for right_id, u, t in right_rows
                    if u == user and t < time
                ],
                default=[None],
            )[-1],
        )
        for left_id, user, time in left_rows
    ]


def test_adjacent_states_match_full_sort_per_user(spark):
    events = make_timeline(3, 200)
    expected = []
    for user in {user for _, user, _ in events}:
        ids = [
            None,
            *[
                row_id
                for _, row_id in sorted(
                    (time, row_id) for row_id, u, time in events if u == user
                )
            ],
            None,
        ]
        expected += zip(ids[1:], ids, ids[2:], strict=False)

    df = make_df(spark, "id INT, user INT, time TIMESTAMP_NTZ", events)
    adjacent_df = timelines.with_adjacent_states(df, ["user"], "time", "id", "id")

    assert values_of(adjacent_df, "id", "previous", "following") == sorted(expected)


def test_hot_key_burst_is_spread_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    time_expr = "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 50 MILLISECONDS AS time"
    burst_df = spark.range(4000).selectExpr("id", "7 AS user", time_expr)

    joined_df = timelines.as_of_join(
        burst_df, burst_df.withColumnRenamed("id", "previous"), ["user"], "time"
    )
    adjacent_df = timelines.with_adjacent_states(burst_df, ["user"], "time", "id", "id")

    for result_df in (joined_df, adjacent_df):
        rows = sorted(
            result_df.selectExpr(
                "id", "previous", "spark_partition_id() AS task"
            ).collect()
        )
        assert [row.previous for row in rows] == [None, *range(3999)]
        assert max(Counter(row.task for row in rows).values()) < 1000
