"""Pack many small records into a few large rows, since shuffle cost depends far more on row count than on bytes.

A block is a row with a `bucket` and one binary column per field, holding its records' packed numeric values.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from adloom.llm.words import offsets

Fields = dict[str, type[np.generic] | np.dtype]


def block_schema(fields: Fields) -> str:
    """Return the DDL schema for the output of `to_blocks`."""
    return ", ".join(["bucket int", *(f"{name} binary" for name in fields)])


def to_blocks(
    fields: Fields, columns: Sequence[np.ndarray], hashes: np.ndarray, num_buckets: int
) -> list[pa.Array]:
    """Pack records into one block per non-empty bucket. Records with equal hashes go to the same bucket."""
    bucket_ids = ((hashes & 0xFFFFFFFF) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(bucket_sizes)

    def pack_column(values: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(offsets(bucket_sizes[nonempty_buckets]) * values.itemsize),
            pa.py_buffer(values[order]),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(nonempty_buckets), buffers
        ).cast(pa.binary())

    typed_columns = (
        values.astype(dtype, copy=False)
        for values, dtype in zip(columns, fields.values(), strict=True)
    )
    return [pa.array(nonempty_buckets, pa.int32()), *map(pack_column, typed_columns)]


def from_blocks(fields: Fields, blocks: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Unpack `blocks` into one array per field, skipping nulls."""
    return [
        np.frombuffer(b"".join(filter(None, blocks[name].to_pylist())), dtype)
        for name, dtype in fields.items()
    ]


def sum_records(blocks: pa.Table, keys: Fields, counts: Fields) -> pa.Table:
    """Group the records in `blocks` by `keys` and sum the `counts` fields."""
    records = pa.table(from_blocks(keys | counts, blocks), list(keys | counts))
    sums = records.group_by(list(keys), use_threads=False).aggregate(
        [(name, "sum") for name in counts]
    )
    return sums.select([*keys, *(f"{name}_sum" for name in counts)]).rename_columns(
        records.column_names
    )


def sum_blocks(blocks: DataFrame, keys: Fields, counts: Fields) -> DataFrame:
    """Sum `counts` by `keys`, returning one unpacked row per group. Each bucket must fit in a task's memory."""
    dtypes = keys | dict.fromkeys(counts, np.int64)
    schema = pa.schema(
        (name, pa.from_numpy_dtype(dtype)) for name, dtype in dtypes.items()
    )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        sums = sum_records(bucket, keys, counts)
        # Presorted runs make a downstream sort on the first key cheap.
        return sums.take(np.argsort(sums[0].to_numpy()))

    return blocks.groupBy("bucket").applyInArrow(
        aggregate_bucket, from_arrow_schema(schema)
    )
