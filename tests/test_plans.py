"""Test the physical plan properties that let the queries scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from adloom.jobs import mail_morning
from adloom.operators.frames import aggregate
from adloom.operators.keys import join_skewed
from adloom.queries import ads, delivery
from adloom.queries.catalogue import discover_queries
from adloom.sinks.scratch import Scratch
from adloom.sources.landing import Landing
from tests.builders import RUN_DAY

EVENT_LOG_QUERIES = [
    name
    for name, query in discover_queries().items()
    if query.__module__ == delivery.__name__
    if name not in ("report_declared", "report_date_ranges", "approx_reach_trailing")
]


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EVENT_LOG_QUERIES)
def test_plan_has_no_cross_join_broadcast_single_partition_or_python_udf(
    spark, data_dir, settings, plan_of, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    plan = plan_of(discover_queries()[name](spark, data_dir))

    assert not re.search("Cartesian|Broadcast|SinglePartition|BatchEvalPython", plan)


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, data_dir, plan_of):
    plan = plan_of(delivery.report_impression_share(spark, data_dir))

    assert "GreaterThanOrEqual(event_time,2024-01-11T00:00)" in plan
    assert "LessThan(event_time,2024-04-10T00:00)" in plan
    assert "user_id" not in plan and "cost_micros" not in plan


def test_page_extraction_avoids_shuffle_and_prunes_unmapped_fields(
    spark, data_dir, plan_of
):
    plan = plan_of(ads.ads_demographic_gender(spark, data_dir))

    assert "hashpartitioning" not in plan
    assert (
        "genderView" in plan and "ageRangeView" not in plan and "averageCpm" not in plan
    )


def test_skew_join_splits_hot_key_between_two_aggregations(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    joined_df = join_skewed(
        df, aggregate(df, ["key"], size="count(*)"), ["key"], "left"
    )

    grouped = joined_df.withColumn("task", spark_partition_id()).groupBy(
        "key", "size", "task"
    )
    hot_key_rows = [
        row
        for row in grouped.agg(count("*").alias("share"), F.max("noise")).collect()
        if row.key == 0
    ]

    assert sum(row.share for row in hot_key_rows) == hot_key_rows[0].size == 20_000
    assert max(row.share for row in hot_key_rows) <= 5_000


def test_attachments_are_filtered_at_scan_and_before_shuffle(
    spark, data_dir, settings, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    landing = Landing(spark, data_dir)

    with Scratch(spark) as scratch:
        plan = plan_of(
            mail_morning.classify_inbox(
                mail_morning.read_routed_messages(landing, RUN_DAY), landing, scratch
            )
        )

    plan_above_scan, scan = re.search(
        r"(?s)(.*)(FileScan[^\n]*mail_attachments[^\n]*)", plan
    ).groups()
    assert re.search(
        "BroadcastHashJoin.*LeftSemi",
        plan_above_scan.rpartition("Exchange hashpartitioning")[2],
    )
    assert (
        "GreaterThanOrEqual(attachment_id" in scan
        and "LessThanOrEqual(attachment_id" in scan
    )
