"""Partition streaming tables by week and key hash bucket, so each batch reads only the affected shards."""

from pyspark.sql import DataFrame

from adloom.functions.dates import start_of_week
from adloom.operators.frames import with_columns
from adloom.sinks.warehouse import Warehouse

SHARD = "shard"
DEFAULT_BUCKETS = 4
_MAX_BUCKETS = 100_000


def with_shard(
    df: DataFrame, date_column: str, key_column: str, buckets: int
) -> DataFrame:
    """Add the shard partition column, whose digits encode the week, the bucket count and the key's hash bucket.

    A batch reads and rewrites whole shards, so choose `buckets` in proportion to the number of keys.
    """
    week_expr = f"bigint(unix_date({start_of_week(date_column)})) * {_MAX_BUCKETS**2}"
    return with_columns(
        df,
        **{
            SHARD: f"{week_expr} + {buckets * _MAX_BUCKETS} + pmod(xxhash64({key_column}), {buckets})"
        },
    )


def validate_bucket_count(buckets: int, warehouse: Warehouse, *tables: str) -> None:
    """Raise ValueError if `buckets` is out of range or differs from the tables' existing bucket count.

    Changing the count would cause shard lookups to miss existing rows.
    """
    stored_counts = {
        int(shard) // _MAX_BUCKETS % _MAX_BUCKETS
        for table in tables
        for shard in warehouse.partitions(table)
    }
    if not 0 < buckets < _MAX_BUCKETS or stored_counts - {buckets}:
        raise ValueError(
            f"{', '.join(tables)} can't take {buckets} buckets; stored so far: {sorted(stored_counts)}"
        )
