"""Streaming aggregation of the delivery log into daily metrics, hourly metrics and total reach per campaign."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from adloom.functions.dates import calendar_date, epoch_minute, from_epoch_minute
from adloom.functions.sql import case_when
from adloom.operators.frames import (
    aggregate,
    collect_partition_values,
    union_by_name,
    with_columns,
)
from adloom.operators.keys import anti_join, semi_join
from adloom.plans.metrics import DERIVED_METRICS, ADDITIVE_METRICS, build_event_facts
from adloom.plans.reach import filter_known_user_impressions
from adloom.plans.sketches import AUDIENCE_SKETCH
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Mode, Warehouse, Write
from adloom.streaming.events import (
    EVENT_HEADER_COLUMNS,
    IS_LATE,
    read_stored_days,
    filter_new_events,
    with_date_and_week,
)
from adloom.streaming.micro_batch import load_each_batch
from adloom.streaming.shards import (
    DEFAULT_BUCKETS,
    SHARD,
    validate_bucket_count,
    with_shard,
)

CAMPAIGN_KEYS = ("account_id", "campaign_id")

FACTS_TABLE = "events_live.campaign_facts"
DAILY_TABLE = "events_live.campaign_daily"
DAILY_INPUT_COLUMNS = (
    *EVENT_HEADER_COLUMNS,
    *CAMPAIGN_KEYS,
    "user_id",
    "action_type",
    "cost_micros",
)
DAILY_METRICS = (
    "impressions",
    "reach",
    "frequency",
    "clicks",
    "inline_link_clicks",
    "spend",
)
DAILY_SCHEMA = """account_id BIGINT, campaign_id BIGINT, date DATE, shard BIGINT, impressions BIGINT, reach BIGINT,
    clicks BIGINT, inline_link_clicks BIGINT, cost_micros BIGINT, frequency DOUBLE, spend DOUBLE"""
_CAMPAIGN_DAY_KEYS = (*CAMPAIGN_KEYS, "date", SHARD)
_DAILY_SUM_COLUMNS = (
    "impressions",
    "reach",
    "clicks",
    "inline_link_clicks",
    "cost_micros",
)

HOURLY_TABLE = "events_live.campaign_hourly"
HOURLY_SEEN_TABLE = "events_live.hourly_seen"
UNCOUNTED_TABLE = "events_live.hourly_uncounted"
HOURLY_INPUT_COLUMNS = (*EVENT_HEADER_COLUMNS, *CAMPAIGN_KEYS, "cost_micros")
HOURLY_SCHEMA = """account_id BIGINT, campaign_id BIGINT, hour TIMESTAMP_NTZ, shard BIGINT, impressions BIGINT,
    clicks BIGINT, cost_micros BIGINT, spend DOUBLE"""
_CAMPAIGN_HOUR_KEYS = (*CAMPAIGN_KEYS, "hour", SHARD)
_HOURLY_SUM_COLUMNS = ("impressions", "clicks", "cost_micros")

REACH_TABLE = "events_live.campaign_reach"
REACH_INPUT_COLUMNS = (
    "event_time",
    "received_at",
    "event_type",
    "campaign_id",
    "user_id",
)
REACH_SCHEMA = "campaign_id BIGINT, first_date DATE, last_date DATE, reach BIGINT"


def keep_daily_insights(
    events: DataFrame, warehouse: Warehouse, buckets: int = DEFAULT_BUCKETS
) -> DataStreamWriter:
    """Maintain exact daily metrics per campaign, regardless of how late events arrive.

    Each micro-batch adds its new events to the stored totals. A narrow fact table is used to
    deduplicate redelivered events and identify users already reached that day. Both tables are
    sharded by week and campaign, and stored users are semi-joined to the batch's users during the scan.
    """
    validate_bucket_count(buckets, warehouse, DAILY_TABLE)

    def select_reached_users(facts_df: DataFrame) -> DataFrame:
        return facts_df.filter("impressions > 0 AND user_id IS NOT NULL").select(
            *_CAMPAIGN_DAY_KEYS, "user_id"
        )

    def build_writes(batch_df: DataFrame, scratch: Scratch) -> list[Write]:
        new_events_df = filter_new_events(batch_df, warehouse, FACTS_TABLE)
        facts_df = scratch.stage(
            build_event_facts(
                new_events_df, [*_CAMPAIGN_DAY_KEYS, "received_at"], _DAILY_SUM_COLUMNS
            )
        )
        users_df = select_reached_users(facts_df).distinct()
        stored_users_df = select_reached_users(
            read_stored_days(warehouse, FACTS_TABLE, facts_df, facts_df.schema)
        )
        new_users_df = anti_join(
            users_df,
            semi_join(stored_users_df, users_df, users_df.columns),
            users_df.columns,
        )
        stored_df = warehouse.read(
            DAILY_TABLE, collect_partition_values(facts_df, SHARD), DAILY_SCHEMA
        )
        combined_df = union_by_name(
            [stored_df, facts_df, with_columns(new_users_df, reach="1")]
        )
        totals_df = _sum_by_keys(combined_df, _CAMPAIGN_DAY_KEYS, _DAILY_SUM_COLUMNS)
        metrics_df = with_columns(
            totals_df,
            frequency=DERIVED_METRICS["frequency"],
            spend=DERIVED_METRICS["spend"],
        )
        return [
            Write(FACTS_TABLE, facts_df, Mode.APPEND, SHARD),
            Write(DAILY_TABLE, metrics_df, Mode.REPLACE_PARTITIONS, SHARD),
        ]

    campaign_events_df = _shard_campaign_events(
        events.select(*DAILY_INPUT_COLUMNS), buckets
    )
    return load_each_batch(
        campaign_events_df, warehouse, "daily_insights_stream", build_writes
    )


def keep_hourly_delivery(
    events: DataFrame, warehouse: Warehouse, buckets: int = DEFAULT_BUCKETS
) -> DataStreamWriter:
    """Maintain hourly impressions, clicks and spend per campaign for intraday budget monitoring.

    Events received within a day of their event time are counted, regardless of file processing order.
    The rest are quarantined as 'late', or as 'wrong_clock' if `event_time` is after `received_at`.
    """
    validate_bucket_count(buckets, warehouse, HOURLY_TABLE)

    def build_writes(batch_df: DataFrame, scratch: Scratch) -> list[Write]:
        facts_df = scratch.stage(
            filter_new_events(batch_df, warehouse, HOURLY_SEEN_TABLE)
        )
        valid_df = with_columns(
            facts_df.filter("reason IS NULL"),
            **{name: ADDITIVE_METRICS[name] for name in _HOURLY_SUM_COLUMNS},
        )
        stored_df = warehouse.read(
            HOURLY_TABLE, collect_partition_values(valid_df, SHARD), HOURLY_SCHEMA
        )
        totals_df = _sum_by_keys(
            union_by_name([stored_df, valid_df]),
            _CAMPAIGN_HOUR_KEYS,
            _HOURLY_SUM_COLUMNS,
        )
        return [
            Write(
                HOURLY_SEEN_TABLE,
                facts_df.select("event_id", "received_at", "week"),
                Mode.APPEND,
                "week",
            ),
            Write(
                HOURLY_TABLE,
                with_columns(totals_df, spend=DERIVED_METRICS["spend"]),
                Mode.REPLACE_PARTITIONS,
                SHARD,
            ),
            Write(
                UNCOUNTED_TABLE,
                facts_df.filter("reason IS NOT NULL").select(
                    *HOURLY_INPUT_COLUMNS, "reason"
                ),
                Mode.APPEND,
            ),
        ]

    flagged_df = with_columns(
        _shard_campaign_events(events.select(*HOURLY_INPUT_COLUMNS), buckets),
        hour=from_epoch_minute(f"{epoch_minute('event_time')} DIV 60 * 60"),
        reason=case_when({"wrong_clock": "event_time > received_at", "late": IS_LATE}),
    )
    return load_each_batch(
        flagged_df, warehouse, "hourly_delivery_stream", build_writes
    )


def keep_campaign_reach(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain a running estimate of total reach, using one bounded-size HLL sketch per campaign as state."""

    def build_writes(updates_df: DataFrame, scratch: Scratch) -> list[Write]:
        updates_df = scratch.stage(updates_df)
        unchanged_df = warehouse.read(REACH_TABLE, if_absent=REACH_SCHEMA).join(
            updates_df, "campaign_id", "left_anti"
        )
        return [Write(REACH_TABLE, unchanged_df.unionByName(updates_df))]

    reach_df = aggregate(
        filter_known_user_impressions(events.select(*REACH_INPUT_COLUMNS)).filter(
            "campaign_id IS NOT NULL"
        ),
        ["campaign_id"],
        first_date=calendar_date("min(event_time)"),
        last_date=calendar_date("max(event_time)"),
        reach=f"hll_sketch_estimate({AUDIENCE_SKETCH})",
    )
    return load_each_batch(
        reach_df, warehouse, "campaign_reach_stream", build_writes
    ).outputMode("update")


def _shard_campaign_events(events: DataFrame, buckets: int) -> DataFrame:
    return with_shard(
        with_date_and_week(events.filter("campaign_id IS NOT NULL")),
        "date",
        "campaign_id",
        buckets,
    )


def _sum_by_keys(
    df: DataFrame, keys: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    return aggregate(
        df, keys, **{name: f"coalesce(sum({name}), 0)" for name in sum_columns}
    )
