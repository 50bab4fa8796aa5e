"""CSV exports for consumers outside the warehouse. The output directory must not already exist."""

import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from adloom.functions.text import extract
from adloom.sinks.folder import Folder

_FILE_ID_IN_PATH = r"(-?\d+)(?:\.csv|/part-[^/]*)$"


def write_csv(
    rows: DataFrame, folder: str, header: Sequence[str] | None = None
) -> None:
    """Write a DataFrame as UTF-8 CSV, optionally overriding its column names with `header`."""
    output_df = rows.toDF(*header) if header else rows
    output_df.write.csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_report_files(
    reports: DataFrame,
    folder: str,
    group_by: str | None = None,
    named_files: bool = True,
) -> None:
    """Write each non-null `csv_text` to `<file_id>.csv` as UTF-8, optionally partitioned by `group_by`.

    Spark's writer can't set file names, and a directory per report is slow to commit and list. Instead,
    tasks write each report to a hidden temporary file and rename it, so failed or duplicate attempts
    never leave a partial report. This requires a file system that Arrow supports and fails on others.
    If `named_files` is False, Spark writes each report, plus a trailing newline, to a `file_id=<id>` directory.
    In both modes, the `_SUCCESS` marker is written last.
    """
    destination = Folder(reports.sparkSession, folder)
    if destination.exists("."):
        raise FileExistsError(destination.path)
    partition_exprs = (
        [f"regexp_replace({group_by}, '[^A-Za-z0-9_]', '-') AS {group_by}"]
        if group_by
        else []
    )
    output_df = reports.filter("csv_text IS NOT NULL").selectExpr(
        *partition_exprs, "file_id", "csv_text"
    )
    if not named_files:
        output_df.write.partitionBy(*output_df.columns[:-1]).text(destination.path)
        return
    fs, root = FileSystem.from_uri(quote(destination.path, safe="/:@"))

    # The function is self-contained, so executors can run it without having this package installed.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        created_dirs = set()
        temp_name = f".draft-{uuid.uuid4().hex}"
        for report in (report for batch in batches for report in batch.to_pylist()):
            parent_dir = f"{root}/{group_by}={report[group_by]}" if group_by else root
            if parent_dir not in created_dirs:
                fs.create_dir(parent_dir)
                created_dirs.add(parent_dir)
            with fs.open_output_stream(f"{parent_dir}/{temp_name}") as stream:
                stream.write(report["csv_text"].encode())
            fs.move(
                f"{parent_dir}/{temp_name}", f"{parent_dir}/{report['file_id']}.csv"
            )
        return iter(())

    output_df.mapInArrow(write_partition, "file_id BIGINT").write.format("noop").mode(
        "append"
    ).save()
    destination.create_marker("_SUCCESS")


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `file_id` and `csv_text` of each file written by `write_report_files`."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    file_id_expr = extract("_metadata.file_path", _FILE_ID_IN_PATH)
    return files.selectExpr(f"bigint({file_id_expr}) AS file_id", "value AS csv_text")
