"""Readers for inputs that arrive as plain files rather than as landing tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    element_at,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    split,
    xxhash64,
)

from adloom.operators.numbering import number_rows


def read_report_folder(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    """Read a folder of report files in the format of the `report_files` landing table.

    Each file name starts with its report id, e.g. '900077272.csv' or '900077272_rerun.csv'.
    `fetched_at` is the file's modification time, and `file_id` is a hash of its path.
    """
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    modified_at = convert_timezone(
        None, lit("UTC"), col("_metadata.file_modification_time")
    )
    return files_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        regexp_extract("_metadata.file_name", r"^[^_.]+", 0).alias("report_id"),
        col("_metadata.file_name").alias("report_name"),
        lit(layout).alias("layout"),
        modified_at.alias("fetched_at"),
        col("value").alias("body"),
    )


def read_insight_files(spark: SparkSession, folder: str, pull_date: date) -> DataFrame:
    """Read one day's newline-delimited JSON files in the format of the `insight_lines` landing table.

    Each pull has a subfolder named after its level, grain and optional breakdown, e.g. 'adset_daily' or
    'campaign_total_geo'. Lines are numbered by file path and position, so a later line still
    supersedes an earlier one. Payloads are left unparsed; `plans.insights` parses them with the declared
    schema and retains malformed records.
    """
    lines_df = spark.read.text(folder, recursiveFileLookup=True).select(
        col("value").alias("payload"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place_in_block"),
    )
    folder_parts = split(element_at(split("file_path", "/"), -2), "_", 3)
    return number_rows(
        lines_df, ["file_path", "file_block_start", "place_in_block"], "line_id"
    ).select(
        "line_id",
        lit(pull_date).alias("pull_date"),
        *[
            get(folder_parts, i).alias(name)
            for i, name in enumerate(["report_level", "grain", "breakdown"])
        ],
        "payload",
    )


def read_registry_files(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read `report_registry` and `target_tables` from one or more manually maintained JSON files.

    Each file contains one or both of these objects::

        {"routes": {"cm": {"900121034": "!_cm_delivery"}},
         "targets": {"!_cm_delivery": {"columns": "Date, Clicks", "types": null}}}

    The result can be passed to `Landing` as `overrides`.
    """
    schema = """routes MAP<STRING, MAP<STRING, STRING>>,
                targets MAP<STRING, STRUCT<columns: STRING, types: STRING>>"""
    files_df = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    routes_df = files_df.select(explode("routes").alias("route", "reports"))
    entries_df = routes_df.select(
        "route", explode("reports").alias("report_id", "target")
    )
    targets_df = files_df.select(explode("targets").alias("target", "lists"))
    return {
        "report_registry": entries_df.select("report_id", "route", "target").distinct(),
        "target_tables": targets_df.selectExpr(
            "target", "lists.columns AS column_list", "lists.types AS type_list"
        ).distinct(),
    }
