"""Access to the landing zone, where each fetcher writes raw responses to its own table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from adloom.operators.copies import deduplicate, deduplicate_wide_rows
from adloom.sinks.scratch import Scratch
from adloom.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Landing:
    """A reader for landing tables by name, e.g. `landing["ad_events"]`.

    A table is the file or folder `<root>/<name>.<file_format>`, in Parquet or newline-delimited
    JSON. `overrides` supplies tables from other sources, such as a file-based registry.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, table: str) -> DataFrame:
        if table in self.overrides:
            return self.overrides[table]
        return self.spark.read.load(self._path(table), self.file_format, SCHEMAS[table])

    def pages(self, scratch: Scratch) -> DataFrame:
        """Read `ads_pages` deduplicated by `page_id`. The result is valid only until `scratch` is deleted."""
        pages_df = self["ads_pages"]
        if "ads_pages" in self.overrides or self.file_format != "parquet":
            return deduplicate(pages_df, "page_id")
        return deduplicate_wide_rows(pages_df, "page_id", scratch)

    def stream(self, table: str, max_files_per_batch: int = 1000) -> DataFrame:
        """Read the table's folder as a streaming file source."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.load(self._path(table), self.file_format, SCHEMAS[table])

    def files(self, table: str) -> DataFrame:
        """List the `path`, `length` and `modificationTime` of the table's files without opening them."""
        files_df = self.spark.read.load(
            self._path(table), "binaryFile", recursiveFileLookup=True
        )
        return files_df.select("path", "length", "modificationTime")

    def read_files(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read one or more of the table's files, using paths returned by `files`."""
        is_single_file = paths[0].endswith(f"/{table}.{self.file_format}")
        read_options = {} if is_single_file else {"basePath": self._path(table)}
        return self.spark.read.load(
            list(paths), self.file_format, SCHEMAS[table], **read_options
        )

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}.{self.file_format}"
