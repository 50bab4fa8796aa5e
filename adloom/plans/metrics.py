"""Delivery log dimensions and metrics shared by all reports.

A report is computed in up to three steps: deduplicate redelivered events, aggregate per user if distinct
user counts are needed, then aggregate per group. To avoid skew, no step sends all events of an account,
campaign or high-volume user to a single task; only their partial aggregates are combined.
"""

import re
from collections.abc import Iterable, Sequence
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pmod, when, xxhash64

from adloom.functions.dates import calendar_date
from adloom.operators.frames import aggregate, with_columns
from adloom.operators.keys import first_per_key

QUARTILES = (25, 50, 75, 100)
# A task counting distinct users holds one entry per user and group, which amounts to several per event.
EVENTS_PER_TASK = 200_000
# Number of hash buckets used to detect skewed user keys without collecting a count for every user.
_NUM_BUCKETS = 4096

DIMENSIONS = {
    "date": calendar_date("event_time"),
    "hour": "hour(event_time)",
    **{
        name: name
        for name in (
            "account_id",
            "campaign_id",
            "ad_group_id",
            "network",
            "device_platform",
        )
    },
    **{
        name: name
        for name in (
            "country",
            "region_name",
            "gender_code",
            "age_code",
            "keyword",
            "action_type",
        )
    },
}


def _event_indicator(event_type: str, condition: str = "true") -> str:
    return f"if(event_type = '{event_type}' AND {condition}, 1, 0)"


# Additive metrics, each defined by a single event's contribution.
ADDITIVE_METRICS = {
    "impressions": _event_indicator("impression"),
    "clicks": _event_indicator("click"),
    "inline_link_clicks": _event_indicator("click", "action_type = 'link_click'"),
    "conversions": _event_indicator("conversion"),
    "conversions_value": "if(event_type = 'conversion', action_value, NULL)",
    "cost_micros": "cost_micros",
    "measured_impressions": _event_indicator("impression", "viewable IS NOT NULL"),
    "active_view_impressions": _event_indicator("impression", "viewable"),
    "video_views": _event_indicator("video_play"),
    **{
        f"p{quartile}": _event_indicator("video_play", f"watched_pct >= {quartile}")
        for quartile in QUARTILES
    },
    **{
        f"{network}_won": _event_indicator("impression", f"network = '{network}'")
        for network in ("search", "content")
    },
    **{
        f"{network}_lost": _event_indicator("rank_lost", f"network = '{network}'")
        for network in ("search", "content")
    },
}

# Exact distinct user counts, each mapped to the additive metric that must be positive for a user to count.
DISTINCT_USER_METRICS = {"reach": "impressions", "unique_clicks": "clicks"}

# Metrics derived from a group's additive metrics and distinct user counts. Division by zero returns null.
DERIVED_METRICS = {
    "spend": "cost_micros / 1e6",
    "frequency": "try_divide(impressions, reach)",
    "ctr": "try_divide(clicks, impressions)",
    "average_cpm": "try_divide(1e3 * cost_micros, impressions)",
    "average_cpc": "try_divide(cost_micros, clicks)",
    "active_view_viewability": "try_divide(active_view_impressions, measured_impressions)",
    "plays": "video_views",
    "play_rate": "try_divide(video_views, impressions)",
    "completion_rate": "try_divide(p100, video_views)",
    "cost_per_completion": "try_divide(cost_micros / 1e6, p100)",
    **{
        f"video_quartile_{quartile}_rate": f"try_divide(p{quartile}, video_views)"
        for quartile in QUARTILES
    },
    "search_eligible": "search_won + search_lost",
    "content_eligible": "content_won + content_lost",
    "search_rank_lost_impression_share": "try_divide(search_lost, search_won + search_lost)",
    "content_rank_lost_impression_share": "try_divide(content_lost, content_won + content_lost)",
}

METRICS = (*ADDITIVE_METRICS, *DISTINCT_USER_METRICS, *DERIVED_METRICS)


def compute_metrics(
    events: DataFrame, dimensions: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute one row of metrics per non-empty group. A dimension is a `DIMENSIONS` key or any column name."""
    _, distinct_metrics = _resolve_base_metrics(metrics)
    if distinct_metrics:
        return aggregate_facts(
            build_user_facts(events, dimensions, metrics, dimensions),
            dimensions,
            metrics,
        )
    return aggregate_facts(
        build_event_facts(events, dimensions, metrics), dimensions, metrics
    )


def build_event_facts(
    events: DataFrame,
    dimensions: Iterable[str],
    metrics: Iterable[str],
    dealt: bool = False,
) -> DataFrame:
    """Deduplicate events, projecting them to their dimensions and metric contributions before the shuffle.

    Set `dealt` if duplicates are already in the same partition, where sort-based deduplication uses less memory.
    """
    additive_metrics, distinct_metrics = _resolve_base_metrics(metrics)
    facts = events.selectExpr(
        "event_id",
        *(["user_id"] if distinct_metrics else []),
        *[f"{DIMENSIONS.get(name, name)} AS {name}" for name in dimensions],
        *[f"{ADDITIVE_METRICS[name]} AS {name}" for name in additive_metrics],
    )
    return (
        first_per_key(facts, facts.columns, "event_id") if dealt else facts.distinct()
    )


def build_user_facts(
    events: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str],
    partition_keys: Sequence[str],
    size: int | None = None,
) -> DataFrame:
    """Build event facts or their partial sums, co-locating each user's rows per group for `aggregate_facts`.

    `partition_keys` lists the dimensions common to every grouping. The partition count scales with the number of
    events, regardless of the session's shuffle partitions; events are counted unless `size` provides the count.
    Events without a user are spread across partitions by the `_lot` salt column.

    Duplicate events share a user, so one shuffle serves both deduplication and distinct user counts. Events in
    skewed hash buckets are salted and pre-aggregated first, as are all events when `size` skips skew profiling.
    """
    user_keys = [
        *(expr(DIMENSIONS.get(name, name)) for name in partition_keys),
        col("user_id"),
    ]
    bucket = when(
        col("user_id").isNotNull(), pmod(xxhash64(*user_keys), _NUM_BUCKETS)
    ).otherwise(-1)
    size, skewed_buckets = (
        _profile_bucket_skew(events, bucket) if size is None else (size, None)
    )

    def get_num_partitions(row_count: int) -> int:
        return max(
            row_count // EVENTS_PER_TASK + 1,
            events.sparkSession.sparkContext.defaultParallelism,
        )

    def preaggregate_with_salt(df: DataFrame, num_partitions: int) -> DataFrame:
        num_salts = get_num_partitions(size)
        df = with_columns(
            df, _lot=f"int(pmod(xxhash64(event_id), {num_salts}))"
        ).repartitionById(num_salts, col("_lot"))
        sum_exprs = {name: f"sum({name})" for name in _resolve_base_metrics(metrics)[0]}
        partial_sums = aggregate(
            build_event_facts(df, [*dimensions, "_lot"], metrics),
            [*dimensions, "_lot", "user_id"],
            **sum_exprs,
        )
        return with_columns(
            partial_sums, _lot="if(user_id IS NULL, _lot, 0)"
        ).repartition(num_partitions, *partition_keys, "user_id", "_lot")

    if skewed_buckets is None:
        return preaggregate_with_salt(events, get_num_partitions(size))
    # A task that both deduplicates and counts distinct users holds each event twice, so halve the partition size.
    num_partitions = get_num_partitions(2 * size)
    is_skewed = bucket.isin(skewed_buckets)
    unskewed_events = with_columns(
        events.filter(~is_skewed), _lot="if(user_id IS NULL, hash(event_id), 0)"
    )
    unskewed_events = unskewed_events.repartition(num_partitions, *user_keys, "_lot")
    facts = build_event_facts(
        unskewed_events, [*dimensions, "_lot"], metrics, dealt=True
    ).drop("event_id")
    return (
        facts.unionByName(
            preaggregate_with_salt(events.filter(is_skewed), num_partitions)
        )
        if skewed_buckets
        else facts
    )


def aggregate_facts(
    facts: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate facts into metrics per key.

    Distinct user counts require facts from `build_user_facts`. Other metrics can also be computed from
    `build_event_facts` or finer-grained aggregates.
    """
    additive_metrics, distinct_metrics = _resolve_base_metrics(metrics)
    if distinct_metrics:
        user_keys = ["user_id", "_lot"] if "_lot" in facts.columns else ["user_id"]
        facts = aggregate(
            facts,
            [*keys, *user_keys],
            **{name: f"sum({name})" for name in additive_metrics},
        )
    aggregated = aggregate(
        facts,
        keys,
        **{
            name: f"count_if(user_id IS NOT NULL AND {DISTINCT_USER_METRICS[name]} > 0)"
            for name in distinct_metrics
        },
        **{name: f"coalesce(sum({name}), 0)" for name in additive_metrics},
    )
    return aggregated.selectExpr(
        *keys, *[f"{DERIVED_METRICS.get(name, name)} AS {name}" for name in metrics]
    )


def _profile_bucket_skew(events: DataFrame, bucket: Column) -> tuple[int, list[int]]:
    """Return the event count and the buckets far enough above the median size that one user could skew a task."""
    counts = dict(events.groupBy(bucket).count().collect())
    bucket_sizes = [counts.get(bucket_id, 0) for bucket_id in range(_NUM_BUCKETS)]
    skew_threshold = median(bucket_sizes) + EVENTS_PER_TASK / 10
    return sum(counts.values()), [
        bucket_id
        for bucket_id, size in enumerate(bucket_sizes)
        if size > skew_threshold
    ]


def _resolve_base_metrics(metrics: Iterable[str]) -> tuple[list[str], list[str]]:
    """Return the additive and distinct user metrics required by `metrics`, directly or through formulas."""
    required = {
        token
        for name in metrics
        for token in re.findall(r"\w+", DERIVED_METRICS.get(name, name))
    }
    distinct_metrics = [name for name in DISTINCT_USER_METRICS if name in required]
    required.update(DISTINCT_USER_METRICS[name] for name in distinct_metrics)
    return [name for name in ADDITIVE_METRICS if name in required], distinct_metrics
