"""Streaming upserts into the daily ad set table, where new pulls may restate earlier days."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from adloom.operators.frames import aggregate, empty_frame, collect_partition_values
from adloom.plans import insights
from adloom.plans.insights import ADSET_DAY_KEY, CORE_METRICS
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Mode, Warehouse, Write
from adloom.sources.schemas import SCHEMAS
from adloom.streaming.micro_batch import load_each_batch
from adloom.streaming.shards import (
    DEFAULT_BUCKETS,
    SHARD,
    validate_bucket_count,
    with_shard,
)

LIVE_TABLE = "insights_live.adset_daily"
REJECTS_TABLE = "ops.insights_stream_rejects"
VALUE_COLUMNS = ("account_id", *CORE_METRICS)


def upsert_lines(
    lines: DataFrame, warehouse: Warehouse, buckets: int = DEFAULT_BUCKETS
) -> DataStreamWriter:
    """Upsert each batch of daily ad set lines into the live table, rewriting only its campaigns' weekly shards.

    The table tracks the source pull and line of each value. A value is overwritten only by a newer
    non-null value, so the result is independent of arrival order.
    """
    validate_bucket_count(buckets, warehouse, LIVE_TABLE)

    def build_writes(batch_df: DataFrame, scratch: Scratch) -> list[Write]:
        records_df = scratch.stage(batch_df)
        incoming_df = with_shard(
            _to_versioned_rows(records_df), "date_start", "campaign_id", buckets
        )
        stored_df = warehouse.read(
            LIVE_TABLE,
            collect_partition_values(incoming_df, SHARD),
            if_absent=incoming_df.schema,
        )
        return [
            Write(
                LIVE_TABLE,
                _merge_versions(stored_df.unionByName(incoming_df)),
                Mode.REPLACE_PARTITIONS,
                SHARD,
            ),
            Write(REJECTS_TABLE, insights.get_rejected_lines(records_df), Mode.APPEND),
        ]

    return load_each_batch(_records(lines), warehouse, "insights_stream", build_writes)


def read_live_table(warehouse: Warehouse) -> DataFrame:
    """Read the live table for dashboards, excluding the per-value lineage columns."""
    if LIVE_TABLE in warehouse:
        live_df = warehouse.read(LIVE_TABLE)
    else:
        live_df = _to_versioned_rows(
            _records(empty_frame(warehouse.spark, SCHEMAS["insight_lines"]))
        )
    return insights.fill_omitted_zeros(
        live_df.select(*ADSET_DAY_KEY, *VALUE_COLUMNS, "last_pull", "versions")
    )


def _records(lines: DataFrame) -> DataFrame:
    return insights.parse_records(
        insights.filter_base_lines(lines, table="adset_daily"), CORE_METRICS
    )


def _to_versioned_rows(records_df: DataFrame) -> DataFrame:
    """Convert each valid record to a single-version row of the live table."""
    lineage_exprs = [
        f"if({name} IS NULL, NULL, struct(pull_date, line_id)) AS {name}_from"
        for name in VALUE_COLUMNS
    ]
    valid_df = insights.filter_valid_records(records_df)
    return valid_df.selectExpr(
        *ADSET_DAY_KEY,
        *VALUE_COLUMNS,
        *lineage_exprs,
        "pull_date AS last_pull",
        "1L AS versions",
    )


def _merge_versions(versions_df: DataFrame) -> DataFrame:
    return aggregate(
        versions_df,
        [SHARD, *ADSET_DAY_KEY],
        **{name: f"max_by({name}, {name}_from)" for name in VALUE_COLUMNS},
        **{f"{name}_from": f"max({name}_from)" for name in VALUE_COLUMNS},
        last_pull="max(last_pull)",
        versions="sum(versions)",
    )
