"""Parquet output tables with atomic, manifest-based commits.

Spark's overwrite mode truncates a table before the new rows exist, so a failed run would leave
dashboards blank. Instead, each load writes to new folders and then commits a small versioned manifest
listing the current folders of every table. Until that commit, readers see the previous snapshot.
Nothing is ever deleted; `Warehouse.unused_folders` lists the folders that can be expired.
"""

import json
import logging
import re
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, inline
from pyspark.sql.types import StructType

from adloom.functions.sql import literal, quoted
from adloom.operators.frames import empty_frame
from adloom.session import run_concurrently
from adloom.sinks.folder import Folder
from adloom.sinks.scratch import Scratch

log = logging.getLogger(__name__)

# Compaction threshold: the number of folders in one partition at the same compaction level (merge count).
FOLDERS_PER_MERGE = 8

_MANIFESTS = "_manifests"
_MANIFEST_LOCK = threading.RLock()
_LOAD_LOG_SCHEMA = """job STRING, load_id STRING, loaded_at TIMESTAMP, loaded ARRAY<STRUCT<
    table: STRING, mode: STRING, row_count: BIGINT, column_count: INT, counts: MAP<STRING, BIGINT>>>"""


class Mode(StrEnum):
    """How a write handles a table's existing rows."""

    REPLACE = "replace"
    """Overwrite the whole table, even if there are no new rows."""
    APPEND = "append"
    """Append, replacing any rows from the same load id so that retries are idempotent."""
    REPLACE_PARTITIONS = "replace_partitions"
    """Overwrite only the partitions that are written or explicitly listed."""


@dataclass(frozen=True)
class Write:
    """A write request for the table 'dataset.name'.

    `partition_by` is a non-null date or integer column, and `partitions` lists the target partition
    values, if known. `counts` maps metric names to conditions whose matches are counted during the
    write, for the load log. `may_add_columns` enables additive schema evolution: new columns read as
    null in existing rows.
    """

    table: str
    rows: DataFrame
    mode: Mode = Mode.REPLACE
    partition_by: str | None = None
    partitions: Collection = ()
    counts: Mapping[str, str] = field(default_factory=dict)
    may_add_columns: bool = False


@dataclass(frozen=True)
class Loaded:
    """Write statistics for one table in a load."""

    table: str
    mode: Mode
    row_count: int
    column_count: int
    counts: dict[str, int]


@dataclass(frozen=True)
class _StagedWrite:
    """The uncommitted output of a `Write`, with folders keyed by partition value (None if unpartitioned)."""

    write: Write
    loaded: Loaded
    folders: dict[str | None, str]
    merged_parts: Sequence[dict] = ()

    def applied_to(self, entry: dict | None, load_key: str) -> dict:
        """Return the table's manifest entry with this write applied."""
        write = self.write
        retained_parts = (
            entry["parts"] if entry and write.mode is not Mode.REPLACE else []
        )
        if write.mode is Mode.APPEND:
            compacted_folders = {part["folder"] for part in self.merged_parts}
            retained_parts = [
                part
                for part in retained_parts
                if part["load"] != load_key and part["folder"] not in compacted_folders
            ]
        else:
            replaced_partitions = {*self.folders, *map(str, write.partitions)}
            retained_parts = [
                part
                for part in retained_parts
                if part["partition"] not in replaced_partitions
            ]
        layout = {
            "columns": write.rows.schema.toNullable().jsonValue(),
            "partition_by": write.partition_by,
        }
        if (
            retained_parts
            and layout != entry["layout"]
            and not (
                write.may_add_columns and _is_compatible_layout(layout, entry["layout"])
            )
        ):
            raise ValueError(
                f"the rows for {write.table} differ in columns or partitioning from those it holds"
            )
        metadata = {
            "load": load_key,
            "merges": max(
                (part.get("merges", 0) + 1 for part in self.merged_parts), default=0
            ),
        }
        new_parts = [
            metadata | {"partition": value, "folder": folder}
            for value, folder in self.folders.items()
        ]
        return {"layout": layout, "parts": retained_parts + new_parts}


class Warehouse:
    """The tables under one root folder. Jobs may run concurrently as long as each table has a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._version = 0
        self._manifest = {"tables": {}, "finished": {}}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse in the shared folder, for a dry run."""
        return cls(spark, Scratch(spark).path)

    def __contains__(self, table: str) -> bool:
        return table in self._current()["tables"]

    def tables(self, *datasets: str) -> list[str]:
        """List the qualified table names in the given datasets, or in all datasets by default."""
        return sorted(
            name
            for name in self._current()["tables"]
            if not datasets or name.split(".")[0] in datasets
        )

    def read(
        self,
        table: str,
        partitions: Collection | None = None,
        if_absent: StructType | str | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or of the given partitions; later loads don't affect the result.

        A missing table raises KeyError, or returns an empty DataFrame if `if_absent` provides a schema.
        """
        entry = self._current()["tables"].get(table)
        if entry is None:
            if if_absent is None:
                raise KeyError(f"no table {table} in {self.root}")
            return empty_frame(self.spark, if_absent)
        partition_values = None if partitions is None else set(map(str, partitions))
        return self._read_parts(
            table,
            entry,
            lambda part: partition_values is None
            or part["partition"] in partition_values,
        )

    def read_load(self, table: str, job: str, load_id: object) -> DataFrame:
        """Read the table's current rows written by the given load, excluding any that have since been compacted."""
        entry = self._current()["tables"][table]
        return self._read_parts(
            table, entry, lambda part: part["load"] == f"{job} {load_id}"
        )

    def select_statement(self, table: str) -> str:
        """Build a SELECT statement that reads the table's current snapshot."""
        entry = self._current()["tables"][table]
        table_dir = _table_folder(table)
        schema = StructType.fromJson(entry["layout"]["columns"])
        folders = ",".join(
            part["folder"].removeprefix(f"{table_dir}/") for part in entry["parts"]
        )
        select_list = ", ".join(
            f"CAST({quoted(column.name) if folders else 'NULL'} AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
            for column in schema
        )
        if not folders:
            return f"SELECT {select_list} WHERE false"
        options = f"'basePath' = {literal(f'{self.root}/{table_dir}')}, 'mergeSchema' = 'true'"
        return f"SELECT {select_list} FROM parquet.{quoted(f'{self.root}/{table_dir}/{{{folders}}}')} WITH ({options})"

    def partition_column(self, table: str) -> str | None:
        """Return the table's partition column, or None if it is unpartitioned."""
        return self._current()["tables"][table]["layout"]["partition_by"]

    def partitions(self, table: str) -> Counter[str]:
        """Count the loads stored in each non-empty partition, keyed by the partition value as a string."""
        parts = self._current()["tables"].get(table, {}).get("parts", [])
        return Counter(
            part["partition"] for part in parts if part["partition"] is not None
        )

    def loads_published(self) -> int:
        """Return the number of committed loads across all jobs."""
        self._current()
        return self._version

    def load(self, job: str, load_id: object, writes: Sequence[Write]) -> list[Loaded]:
        """Write all tables concurrently and commit them atomically. If any write fails, no table changes."""
        if len({write.table for write in writes}) < len(writes):
            raise ValueError(
                f"{job} writes a table twice: {sorted(write.table for write in writes)}"
            )
        staged_writes = run_concurrently(
            self.spark, *[partial(self._write_files, write) for write in writes]
        )
        self._publish(job, str(load_id), staged_writes)
        for staged in staged_writes:
            log.info("%s %s: %s", job, load_id, json.dumps(asdict(staged.loaded)))
        return [staged.loaded for staged in staged_writes]

    def merge_small_folders(self, table: str) -> None:
        """Compact the folders created by appends to keep the manifest small.

        Compaction is tiered: only folders at the same level are merged. Both the folder count per partition
        and the number of times a row is rewritten therefore grow logarithmically with the number of appends.
        """
        partition_col = self.partition_column(table)
        while parts_to_compact := _select_parts_to_compact(
            (entry := self._current()["tables"][table])["parts"]
        ):
            df = self._read_parts(
                table, entry, lambda part: part["folder"] in parts_to_compact
            )
            staged = self._write_files(
                Write(
                    table,
                    df if partition_col else df.hint("rebalance"),
                    Mode.APPEND,
                    partition_col,
                )
            )
            self._publish(
                "merge_folders",
                uuid.uuid4().hex,
                [replace(staged, merged_parts=list(parts_to_compact.values()))],
            )

    def last_load(self, job: str) -> str | None:
        """Return the id of the job's latest committed load, if any."""
        return self._current()["finished"].get(job)

    def has_finished(self, job: str, load_id: object) -> bool:
        """Return whether `load_id` is the job's latest committed load."""
        return self.last_load(job) == str(load_id)

    def load_log(self) -> DataFrame:
        """Return the load history: one row per load and table, with its timestamp, mode, and row and column counts."""
        manifests_df = self.spark.read.json(
            f"{self.root}/{_MANIFESTS}/*.json", _LOAD_LOG_SCHEMA
        )
        return manifests_df.select("job", "load_id", "loaded_at", inline("loaded"))

    def unused_folders(self, table: str) -> list[str]:
        """List the table's folders of replaced or uncommitted data. They are safe to expire while no job is running."""
        table_dir = _table_folder(table)
        parts = [
            part
            for entry in self._current()["tables"].values()
            for part in entry["parts"]
        ]
        referenced = {part["folder"].split("/")[2] for part in parts}
        return [
            f"{self.root}/{table_dir}/{name}"
            for name in self._folder.names_in(table_dir)
            if name not in referenced
        ]

    def _read_parts(
        self, table: str, entry: dict, predicate: Callable[[dict], bool]
    ) -> DataFrame:
        schema = StructType.fromJson(entry["layout"]["columns"])
        paths = [
            f"{self.root}/{part['folder']}"
            for part in entry["parts"]
            if predicate(part)
        ]
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if entry["layout"]["partition_by"]:
            return (
                reader.option("basePath", f"{self.root}/{_table_folder(table)}")
                .parquet(*paths)
                .to(schema)
            )
        return reader.parquet(*paths)

    def _write_files(self, write: Write) -> _StagedWrite:
        folder = f"{_table_folder(write.table)}/write_id=w{uuid.uuid4().hex}"
        df = write.rows
        if write.partition_by and len(write.partitions) != 1:
            # Rebalance to coalesce each small partition into one file and split skewed ones across tasks.
            df = df.hint("rebalance", write.partition_by)
        observation = Observation()
        count_exprs = [
            expr(f"count_if({condition}) AS {name}")
            for name, condition in write.counts.items()
        ]
        observed_df = df.observe(
            observation, expr("count(*) AS row_count"), *count_exprs
        )
        observed_df.write.parquet(
            f"{self.root}/{folder}", partitionBy=write.partition_by
        )
        counts = dict(observation.get)
        stats = Loaded(
            write.table,
            write.mode,
            counts.pop("row_count"),
            len(write.rows.columns),
            counts,
        )
        if write.partition_by:
            partition_dirs = [
                name for name in self._folder.names_in(folder) if "=" in name
            ]
            return _StagedWrite(
                write,
                stats,
                {name.partition("=")[2]: f"{folder}/{name}" for name in partition_dirs},
            )
        return _StagedWrite(write, stats, {None: folder} if stats.row_count else {})

    def _publish(
        self, job: str, load_id: str, staged_writes: Sequence[_StagedWrite]
    ) -> None:
        """Commit the next manifest version. If another process commits it first, retry on top of that manifest."""
        committed = False
        while not committed:
            with _MANIFEST_LOCK:
                current_manifest = self._current()
                tables = dict(current_manifest["tables"])
                for staged in staged_writes:
                    tables[staged.write.table] = staged.applied_to(
                        tables.get(staged.write.table), f"{job} {load_id}"
                    )
                manifest = {
                    "job": job,
                    "load_id": load_id,
                    "loaded_at": datetime.now(UTC).isoformat(timespec="milliseconds"),
                    "loaded": [asdict(staged.loaded) for staged in staged_writes],
                    "finished": current_manifest["finished"] | {job: load_id},
                    "tables": tables,
                }
                committed = self._folder.create_text(
                    _manifest_name(self._version + 1), json.dumps(manifest)
                )

    def _current(self) -> dict:
        with _MANIFEST_LOCK:
            version = self._version or max(
                (int(name[:-5]) for name in self._folder.names_in(_MANIFESTS)),
                default=0,
            )
            while self._folder.exists(_manifest_name(version + 1)):
                version += 1
            if version != self._version:
                self._version, self._manifest = version, json.loads(
                    self._folder.read_text(_manifest_name(version))
                )
            return self._manifest


def _is_compatible_layout(new_layout: dict, old_layout: dict) -> bool:
    has_all_columns = all(
        column in new_layout["columns"]["fields"]
        for column in old_layout["columns"]["fields"]
    )
    return has_all_columns and new_layout["partition_by"] == old_layout["partition_by"]


def _select_parts_to_compact(parts: Sequence[dict]) -> dict[str, dict]:
    """Return the lowest-level parts whose (level, partition) group meets the compaction threshold, keyed by folder."""
    group_sizes = Counter((part.get("merges", 0), part["partition"]) for part in parts)
    candidates = [
        part
        for part in parts
        if group_sizes[part.get("merges", 0), part["partition"]] >= FOLDERS_PER_MERGE
    ]
    min_level = min((part.get("merges", 0) for part in candidates), default=0)
    return {
        part["folder"]: part
        for part in candidates
        if part.get("merges", 0) == min_level
    }


def _manifest_name(version: int) -> str:
    return f"{_MANIFESTS}/{version:010d}.json"


def _table_folder(table: str) -> str:
    """Return the table's relative path, sanitised because names come from a manually maintained registry."""
    dataset, _, name = table.partition(".")
    return "/".join(
        re.sub(r"[^A-Za-z0-9_]", "-", part).lstrip("_") or "-"
        for part in (dataset, name)
    )
