"""Manual table maintenance: create, truncate, delete rows and compact.

Each operation runs as a regular load, so it is logged and atomic for readers. Run them only
while the table's own job or stream is stopped.
"""

from adloom.operators.frames import empty_frame, collect_partition_values
from adloom.sinks.warehouse import Loaded, Mode, Warehouse, Write

JOB = "maintenance"


def create_table(
    warehouse: Warehouse, table: str, schema: str, partition_by: str | None = None
) -> list[Loaded]:
    """Create an empty table if it doesn't exist, along with its dataset if needed."""
    if table in warehouse:
        return []
    empty_df = empty_frame(warehouse.spark, schema)
    return warehouse.load(
        JOB, f"create {table}", [Write(table, empty_df, partition_by=partition_by)]
    )


def build_truncate_write(warehouse: Warehouse, table: str) -> Write:
    """Build a write that removes all rows from a table and preserves its schema."""
    return Write(
        table,
        warehouse.read(table, partitions=[]),
        partition_by=warehouse.partition_column(table),
    )


def truncate(warehouse: Warehouse, *tables: str) -> list[Loaded]:
    """Truncate the tables in a single load."""
    return warehouse.load(
        JOB,
        f"truncate {' '.join(tables)}",
        [build_truncate_write(warehouse, table) for table in tables],
    )


def delete_where(warehouse: Warehouse, table: str, condition: str) -> list[Loaded]:
    """Delete rows matching a SQL condition. Partitions with no matching rows are not rewritten."""
    partition_column = warehouse.partition_column(table)
    affected_partitions = (
        collect_partition_values(
            warehouse.read(table).filter(condition), partition_column
        )
        if partition_column
        else None
    )
    retained_df = warehouse.read(table, affected_partitions).filter(
        f"({condition}) IS NOT TRUE"
    )
    write = (
        Write(
            table,
            retained_df,
            Mode.REPLACE_PARTITIONS,
            partition_column,
            affected_partitions,
        )
        if partition_column
        else Write(table, retained_df)
    )
    return warehouse.load(JOB, f"delete from {table} where {condition}", [write])


def compact(warehouse: Warehouse, table: str) -> list[Loaded]:
    """Compact partitions fragmented into small files by repeated appends, such as streaming writes.

    Compaction loses track of which load wrote each row, so rerunning an earlier batch load
    afterwards appends duplicates. Streams never replay a committed batch.
    """
    partition_column = warehouse.partition_column(table)
    if partition_column is None:
        return warehouse.load(
            JOB,
            f"compact {table}",
            [Write(table, warehouse.read(table).hint("rebalance"))],
        )
    fragmented_partitions = [
        value
        for value, load_count in warehouse.partitions(table).items()
        if load_count > 1
    ]
    write = Write(
        table,
        warehouse.read(table, fragmented_partitions),
        Mode.REPLACE_PARTITIONS,
        partition_column,
    )
    return warehouse.load(JOB, f"compact {table}", [write])
