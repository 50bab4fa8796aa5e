"""Social insights load jobs: full refresh, upsert, lookback window refresh and breakdowns."""

from collections import defaultdict
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from adloom.functions.dates import DateRange
from adloom.functions.sql import literal, is_in
from adloom.operators.frames import (
    aggregate,
    collect_bounded,
    empty_frame,
    collect_partition_values,
    union_by_name,
)
from adloom.operators.inference import apply_types
from adloom.operators.keys import INSERTED, KEPT, UPDATED
from adloom.plans import insights, insights_checks
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Loaded, Mode, Warehouse, Write
from adloom.sources.landing import Landing

JOB = "insights_refresh_job"
MERGE_JOB = "insights_upsert_job"
DATASET = "insights"
BREAKDOWN_DATASET = "insights_breakdowns"
INFERRED_DATASET = "insights_inferred"
HISTORY_TABLE = "insights_history.adset_daily"
RECORDS_TABLE = "insights_staging.records"
ACTIONS_TABLE = "insights_staging.actions"
UNUSABLE_TABLE = "ops.insights_unusable_lines"
REJECTS_TABLE = "ops.insights_rejects"
MERGE_REJECTS_TABLE = "ops.insights_merge_rejects"
REPLACED_DAYS_TABLE = "ops.insights_replaced_days"
COLUMN_TYPES_TABLE = "ops.insights_column_types"

# The source keeps restating daily metrics for about this long.
LOOKBACK_PRESET = "last_14d"

_MERGE_COUNTS = {
    action: f"merge_action = '{action}'" for action in (KEPT, UPDATED, INSERTED)
}


def run(
    landing: Landing,
    warehouse: Warehouse,
    run_day: date,
    *,
    merge: Collection[str] = (),
    placeholder: bool = False,
) -> list[Loaded]:
    """Load the pull for `run_day` into the daily and total tables for ad sets and campaigns.

    Tables listed in `merge`, such as 'campaign_daily', are upserted on their report level's key and keep
    their history; the rest are overwritten. Lines that are malformed, missing a key or superseded are
    quarantined. If `placeholder` is set, each overwritten table also gets one row of zeros.
    """
    if unknown_tables := sorted(set(merge) - set(insights.REFRESH_TABLES)):
        raise ValueError(
            f"unknown tables {unknown_tables}; choose from {insights.REFRESH_TABLES}"
        )
    with Scratch(landing.spark) as scratch:
        records, rejects = _split_records_and_rejects(
            insights.filter_base_lines(landing["insight_lines"], run_day), scratch
        )
        accounts_with_data = scratch.stage(
            insights.filter_base_lines(records, table="adset_daily")
            .select("account_id")
            .distinct()
        )
        records = insights.select_table_records(records, accounts_with_data)
        writes = [Write(REJECTS_TABLE, rejects, Mode.APPEND)]
        for name in insights.REFRESH_TABLES:
            table, incoming_df = f"{DATASET}.{name}", insights.filter_base_lines(
                records, table=name
            )
            table_df = insights.fill_omitted_zeros(
                incoming_df.selectExpr("record_key", *insights.TABLE_COLUMNS)
            )
            if name in merge:
                merged_df = insights.upsert_pull(
                    warehouse.read(table, if_absent=table_df.schema), incoming_df, name
                )
                keyed_df = merged_df.selectExpr(
                    f"{insights.record_key(name)} AS record_key", "*"
                )
                writes.append(Write(table, keyed_df, counts=_MERGE_COUNTS))
            else:
                writes.append(
                    Write(
                        table,
                        (
                            insights.with_placeholder_row(table_df, name)
                            if placeholder
                            else table_df
                        ),
                    )
                )
        return warehouse.load(JOB, run_day, writes)


def import_history(source_df: DataFrame, warehouse: Warehouse) -> list[Loaded]:
    """Initialise the history table from an existing table, partitioned by day."""
    return warehouse.load(
        "insights_import_job",
        "initial",
        [Write(HISTORY_TABLE, source_df, partition_by="date_start")],
    )


def merge_into_history(
    landing: Landing, warehouse: Warehouse, run_day: date
) -> list[Loaded]:
    """Upsert the daily ad set pull for `run_day` into the history table and log row counts per merge action.

    The first merge adds columns, so it rewrites the whole table. Later merges read and write only the
    partitions in the pull, so the stored `merge_action` reflects the latest merge of each partition.
    """
    with Scratch(landing.spark) as scratch:
        records, rejects = _split_records_and_rejects(
            insights.filter_base_lines(
                landing["insight_lines"], run_day, "adset_daily"
            ),
            scratch,
        )
        writes = [
            _build_history_upsert(records, warehouse),
            Write(MERGE_REJECTS_TABLE, rejects, Mode.APPEND),
        ]
        return warehouse.load(MERGE_JOB, run_day, writes)


def catch_up_history(landing: Landing, warehouse: Warehouse) -> list[date]:
    """Upsert every landed pull newer than the last merged one, oldest first, and return the pull dates."""
    lines = insights.filter_base_lines(landing["insight_lines"], table="adset_daily")
    if last_merged := warehouse.last_load(MERGE_JOB):
        lines = lines.filter(f"pull_date > {literal(date.fromisoformat(last_merged))}")
    with Scratch(landing.spark) as scratch:
        records, rejects = _split_records_and_rejects(lines, scratch)
        pull_days = collect_partition_values(records, "pull_date")
        for day in pull_days:
            pull_df, pull_rejects = (
                df.filter(f"pull_date = {literal(day)}") for df in (records, rejects)
            )
            writes = [
                _build_history_upsert(pull_df, warehouse),
                Write(MERGE_REJECTS_TABLE, pull_rejects, Mode.APPEND),
            ]
            warehouse.load(MERGE_JOB, day, writes)
        remaining_rejects = rejects.filter(f"NOT {is_in('pull_date', pull_days)}")
        warehouse.load(
            "insights_catch_up_job",
            last_merged,
            [Write(MERGE_REJECTS_TABLE, remaining_rejects, Mode.APPEND)],
        )
    return pull_days


def read_history(warehouse: Warehouse) -> DataFrame:
    """Read the history table, with `merge_action` set to each row's outcome in the latest merge."""
    history_df = warehouse.read(HISTORY_TABLE)
    last_merged = warehouse.last_load(MERGE_JOB)
    added_columns_df = empty_frame(
        warehouse.spark, "unique_clicks BIGINT, merge_action STRING, last_pull DATE"
    )
    action_expr = f"if(last_pull = date({literal(last_merged)}), merge_action, '{KEPT}') AS merge_action"
    return union_by_name([history_df, added_columns_df]).selectExpr(
        *insights.TABLE_COLUMNS, action_expr, "last_pull"
    )


def replace_recent_days(
    landing: Landing,
    warehouse: Warehouse,
    run_day: date,
    *,
    preset: str = LOOKBACK_PRESET,
) -> list[Loaded]:
    """Overwrite the history partitions in the lookback window with the pull for `run_day`.

    Older partitions are untouched. Deleted and added row counts per day go to `REPLACED_DAYS_TABLE`.
    """
    period = DateRange.from_preset(preset, run_day)
    deleted_df = warehouse.read(HISTORY_TABLE, period.days())
    pull_df = insights.get_pull_records(
        landing["insight_lines"], run_day, "adset_daily", insights.TABLE_COLUMNS
    )
    with Scratch(landing.spark) as scratch:
        added_df = scratch.stage(
            pull_df.filter(period.holds_day("date_start")).to(deleted_df.schema)
        )
        dfs_by_metric = {"deleted_rows": deleted_df, "added_rows": added_df}
        changes = union_by_name(
            df.selectExpr("date_start", f"1 AS {metric}")
            for metric, df in dfs_by_metric.items()
        )
        count_exprs = {metric: f"count({metric})" for metric in dfs_by_metric}
        daily_counts = aggregate(
            changes, ["date_start"], **count_exprs, run_day=literal(run_day)
        )
        writes = [
            Write(
                HISTORY_TABLE,
                added_df,
                Mode.REPLACE_PARTITIONS,
                "date_start",
                period.days(),
            ),
            Write(REPLACED_DAYS_TABLE, daily_counts, Mode.APPEND),
        ]
        return warehouse.load("insights_window_job", run_day, writes)


def stage_records(
    landing: Landing, warehouse: Warehouse, run_day: date
) -> list[Loaded]:
    """Overwrite the staging table with typed records from all pulls and quarantine invalid lines in raw form."""
    records = insights.parse_records(landing["insight_lines"], insights.RECORD_COLUMNS)
    loaded = warehouse.load(
        "insights_records_job", run_day, [Write(RECORDS_TABLE, records)]
    )
    rejects_write = Write(
        UNUSABLE_TABLE, insights.get_rejected_lines(warehouse.read(RECORDS_TABLE))
    )
    return loaded + warehouse.load("insights_records_job", run_day, [rejects_write])


def stage_actions(
    landing: Landing, warehouse: Warehouse, run_day: date
) -> list[Loaded]:
    """Overwrite the actions staging table from all pulls and log counts of malformed metric values."""
    malformed_conditions = {
        f"malformed_{name}": f"{name} IS NULL" for name in ("value", "pc", "pv")
    }
    actions_write = Write(
        ACTIONS_TABLE,
        insights.explode_actions(landing["insight_lines"]),
        counts=malformed_conditions,
    )
    return warehouse.load("insights_actions_job", run_day, [actions_write])


def load_breakdowns(
    landing: Landing, warehouse: Warehouse, run_day: date
) -> list[Loaded]:
    """Overwrite one table per breakdown present in the pull for `run_day`, each with its own segment columns."""
    with Scratch(landing.spark) as scratch:
        staged_df = scratch.stage(
            insights.extract_breakdown_rows(landing["insight_lines"], run_day),
            partition_by=["breakdown"],
        )
        writes = []
        for breakdown in collect_partition_values(staged_df, "breakdown"):
            table_df = staged_df.filter(
                f"breakdown = '{breakdown}'"
            ).withColumnsRenamed(insights.segment_names(breakdown))
            writes.append(
                Write(
                    f"{BREAKDOWN_DATASET}.{breakdown}",
                    table_df.drop("breakdown", "segment_2"),
                )
            )
        return warehouse.load("insights_breakdown_job", run_day, writes)


def load_with_inferred_types(
    landing: Landing, warehouse: Warehouse, run_day: date
) -> list[Loaded]:
    """Load all parseable lines into one table per level and grain, inferring each schema from the data."""
    with Scratch(landing.spark) as scratch:
        raw_df = scratch.stage(
            insights.extract_raw_scalars(landing["insight_lines"]),
            partition_by=["report_level", "grain"],
        )
        profile_df = scratch.stage(insights_checks.column_types(raw_df))
        types_by_table = defaultdict(dict)
        for column in collect_bounded(profile_df, "inferred columns"):
            types_by_table[column.report_level, column.grain][
                column.column_name
            ] = column.inferred_type

        writes = [Write(COLUMN_TYPES_TABLE, profile_df)]
        for (level, grain), column_types in types_by_table.items():
            table_df = raw_df.filter(
                f"report_level = {literal(level)} AND grain = {literal(grain)}"
            )
            typed_df = apply_types(table_df, column_types).drop("report_level", "grain")
            writes.append(Write(f"{INFERRED_DATASET}.{level}_{grain}", typed_df))
        return warehouse.load("insights_inference_job", run_day, writes)


def _build_history_upsert(pull_df: DataFrame, warehouse: Warehouse) -> Write:
    is_first_merge = (
        "last_pull" not in warehouse.read(HISTORY_TABLE, partitions=[]).columns
    )
    existing_df = warehouse.read(
        HISTORY_TABLE,
        None if is_first_merge else collect_partition_values(pull_df, "date_start"),
    )
    mode = Mode.REPLACE if is_first_merge else Mode.REPLACE_PARTITIONS
    return Write(
        HISTORY_TABLE,
        insights.upsert_pull(existing_df, pull_df),
        mode,
        "date_start",
        counts=_MERGE_COUNTS,
    )


def _split_records_and_rejects(
    lines: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and split them into deduplicated valid records and rejects.

    Only keys and line ids are shuffled to find the rejects. There are usually few enough for Spark
    to broadcast them, so the anti join doesn't shuffle the wide records.
    """
    records = scratch.stage(
        insights.parse_records(lines), partition_by=["report_level", "grain"]
    )
    rejects = scratch.stage(
        insights.get_rejected_lines(insights.mark_superseded(records))
    )
    return records.join(rejects, "line_id", "left_anti"), rejects
