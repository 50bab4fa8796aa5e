"""Streaming upserts of report files into the linked report tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from adloom.operators.frames import aggregate, collect_bounded, with_columns
from adloom.operators.keys import anti_join, latest_per_key
from adloom.plans import links
from adloom.plans.links import RECENCY_ORDER
from adloom.plans.registry import TargetTable, get_route_entries, parse_target_schemas
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Mode, Warehouse, Write
from adloom.streaming.micro_batch import load_each_batch

DATASET = "dv_links_live"
CURRENT_FILES_TABLE = "ops.link_current_files"
REJECTS_TABLE = "ops.link_stream_rejects"
_CURRENT_FILE_SCHEMA = (
    "report_id STRING, fetched_at TIMESTAMP_NTZ, file_id BIGINT, load_no BIGINT"
)


def upsert_latest_files(
    files: DataFrame,
    registry: DataFrame,
    target_tables: DataFrame,
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Upsert the latest valid file of each report on the link_append route into its target table.

    Newer files that fail validation and late-arriving older files leave existing rows unchanged.
    Rows are partitioned by load number, so replacing a report rewrites one batch's rows rather
    than the whole table.
    """
    route_entries_df = get_route_entries(registry, target_tables, [links.APPEND_ROUTE])

    def build_writes(batch_df: DataFrame, scratch: Scratch) -> list[Write]:
        validated_df = scratch.stage(
            links.validate_files(route_entries_df.join(batch_df, "report_id")),
            partition_by=["target"],
        )
        current_df = warehouse.read(CURRENT_FILES_TABLE, if_absent=_CURRENT_FILE_SCHEMA)
        load_no = f"{warehouse.loads_published() + 1}L"
        updates_df = scratch.stage(
            with_columns(_find_newer_files(validated_df, current_df), load_no=load_no)
        )
        unchanged_df = anti_join(current_df, updates_df, ["report_id"])
        writes = [
            Write(REJECTS_TABLE, links.get_rejected_files(validated_df), Mode.APPEND),
            Write(
                CURRENT_FILES_TABLE,
                unchanged_df.unionByName(updates_df.select(*current_df.columns)),
            ),
        ]
        new_files_df = validated_df.join(
            updates_df, "file_id", "left_semi"
        ).dropDuplicates(["target", "file_id"])
        for table, outdated_loads in _find_affected_tables(updates_df, target_tables):
            table_name = f"{DATASET}.{table.name}"
            rows_df = with_columns(
                links.extract_table_rows(new_files_df, table), load_no=load_no
            )
            if outdated_loads:
                rows_df = rows_df.unionByName(
                    warehouse.read(table_name, outdated_loads).join(
                        updates_df, "report_id", "left_anti"
                    )
                )
            writes.append(
                Write(
                    table_name,
                    rows_df,
                    Mode.REPLACE_PARTITIONS,
                    "load_no",
                    outdated_loads,
                )
            )
        return writes

    return load_each_batch(
        links.filter_linked_files(files), warehouse, "link_stream", build_writes
    )


def _find_newer_files(validated_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return each report's latest valid file, if newer than any loaded one, with the load it supersedes."""
    valid_df = validated_df.filter("outcome = 'ok'").select(
        "report_id", "target", *RECENCY_ORDER
    )
    recency_expr = f"struct({', '.join(RECENCY_ORDER)})"
    loaded_df = current_df.selectExpr(
        "report_id", f"{recency_expr} AS loaded", "load_no AS outdated_load"
    )
    latest_df = latest_per_key(valid_df, ["report_id"], *RECENCY_ORDER).join(
        loaded_df, "report_id", "left"
    )
    return latest_df.filter(f"loaded IS NULL OR {recency_expr} > loaded").drop("loaded")


def _find_affected_tables(
    updates_df: DataFrame, target_tables: DataFrame
) -> list[tuple[TargetTable, Sequence[int]]]:
    """Return each table that receives new rows, with the partitions that contain its outdated rows."""
    affected_df = aggregate(updates_df, ["target"], loads="collect_set(outdated_load)")
    target_rows = collect_bounded(
        affected_df.join(parse_target_schemas(target_tables), "target"), "target tables"
    )
    return [
        (TargetTable(row.target, row.column_names, row.column_types), row.loads)
        for row in target_rows
    ]
