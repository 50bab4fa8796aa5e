"""Streaming attribution of conversions to clicks and views from the delivery log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from adloom.functions.sql import case_when
from adloom.operators.frames import collect_partition_values, with_columns
from adloom.operators.keys import semi_join
from adloom.plans.attribution import (
    IS_CONVERSION,
    IS_TOUCH,
    USER_KEY,
    select_conversions,
    attribute_conversions,
)
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Mode, Warehouse, Write
from adloom.streaming.events import (
    EVENT_HEADER_COLUMNS,
    IS_LATE,
    append_new_events,
    read_stored_days,
    with_date_and_week,
)
from adloom.streaming.micro_batch import load_each_batch
from adloom.streaming.shards import (
    DEFAULT_BUCKETS,
    SHARD,
    validate_bucket_count,
    with_shard,
)

TOUCHES_TABLE = "events_live.touches"
CREDITS_TABLE = "events_live.conversion_credits"
LATE_EVENTS_TABLE = "events_live.too_late_for_credit"

INPUT_COLUMNS = (
    *EVENT_HEADER_COLUMNS,
    *USER_KEY,
    "campaign_id",
    "ad_group_id",
    "action_type",
    "action_value",
)
CREDITS_SCHEMA = """conversion_id BIGINT, account_id BIGINT, user_id BIGINT, event_time TIMESTAMP_NTZ,
    action_type STRING, action_value DOUBLE, attribution STRING, touch_id BIGINT, campaign_id BIGINT,
    ad_group_id BIGINT, date DATE, shard BIGINT"""
_EVENT_CATEGORY = case_when(
    {
        "late": IS_LATE,
        "touch": f"NOT {IS_LATE} AND {IS_TOUCH}",
        "conversion": f"NOT {IS_LATE} AND {IS_CONVERSION}",
    }
)


def keep_attribution(
    events: DataFrame, warehouse: Warehouse, buckets: int = DEFAULT_BUCKETS
) -> DataStreamWriter:
    """Upsert each conversion's last-touch credit, updating it when a higher-priority touch arrives later.

    Events more than a day late are quarantined. Each micro-batch attributes its conversions and reattributes
    stored ones for users with touches in the batch. Both tables are sharded by week and account: touches are
    read only for the relevant accounts and dates, and only the affected credit shards are rewritten.
    """
    validate_bucket_count(buckets, warehouse, TOUCHES_TABLE, CREDITS_TABLE)

    def with_account_shard(df: DataFrame) -> DataFrame:
        return with_shard(df, "date", "account_id", buckets)

    def expand_dates(df: DataFrame, offset_days: int) -> DataFrame:
        return with_account_shard(
            df.selectExpr(
                "account_id",
                f"explode(array(date, date_add(date, {offset_days}))) AS date",
            )
        )

    def build_writes(batch_df: DataFrame, scratch: Scratch) -> list[Write]:
        # Stage the batch to avoid rescanning all of its source rows and columns on every use.
        staged_df = scratch.stage(
            with_columns(batch_df, kind=_EVENT_CATEGORY).filter("kind IS NOT NULL"),
            partition_by=["kind"],
        )

        def filter_by_kind(kind: str) -> DataFrame:
            return staged_df.filter(staged_df.kind == kind).drop("kind")

        touches_df = with_account_shard(
            filter_by_kind("touch").drop(
                "received_at", "action_type", "action_value", "week"
            )
        )
        new_conversions_df = select_conversions(filter_by_kind("conversion"))
        candidate_credits_df = read_stored_days(
            warehouse, CREDITS_TABLE, expand_dates(touches_df, 1), CREDITS_SCHEMA
        )
        affected_credits_df = semi_join(candidate_credits_df, touches_df, USER_KEY)
        conversions_df = scratch.stage(
            new_conversions_df.unionByName(
                affected_credits_df.select(*new_conversions_df.columns)
            ).distinct()
        )

        sharded_df = with_account_shard(with_date_and_week(conversions_df))
        stored_touches_df = read_stored_days(
            warehouse, TOUCHES_TABLE, expand_dates(sharded_df, -1), touches_df.schema
        )
        attributed_df = attribute_conversions(
            conversions_df, touches_df.unionByName(stored_touches_df)
        )
        stored_credits_df = warehouse.read(
            CREDITS_TABLE, collect_partition_values(sharded_df, SHARD), CREDITS_SCHEMA
        )
        unchanged_df = stored_credits_df.join(
            conversions_df, "conversion_id", "left_anti"
        )
        credits_df = unchanged_df.unionByName(
            with_account_shard(with_date_and_week(attributed_df)).drop("week")
        )
        return [
            Write(TOUCHES_TABLE, touches_df, Mode.APPEND, SHARD),
            Write(CREDITS_TABLE, credits_df, Mode.REPLACE_PARTITIONS, SHARD),
            append_new_events(
                filter_by_kind("late"), warehouse, LATE_EVENTS_TABLE, "week"
            ),
        ]

    return load_each_batch(
        with_date_and_week(events.select(*INPUT_COLUMNS)),
        warehouse,
        "attribution_stream",
        build_writes,
    )
