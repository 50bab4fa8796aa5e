"""Apply vectorised Python functions to a column in chunks of bounded size."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_SIZE = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_SIZE
) -> Iterator[slice]:
    """Slice a string or list array into chunks of about `chunk_size` bytes or elements. Values are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // chunk_size)) + 1).tolist(),
        len(values),
    ]
    return (
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if start < stop
    )


def append_columns(
    df: DataFrame, source: Column, schema: str, compute: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each chunk of `source`.

    Existing columns with the same names are replaced. Only `source` is sent to Python, and nothing is shuffled.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch):
                columns = zip(compute(batch[chunk]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        _release_memory()

    _configure_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so that Spark doesn't evaluate it again for a filter on its result.
    udf = arrow_udf(process_batches, output_schema).asNondeterministic()
    temp_column = f"result_{uuid.uuid4().hex}"
    return (
        df.withColumn(temp_column, udf(source))
        .drop(*output_schema.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def map_pieces(
    df: DataFrame, schema: str, compute: Callable[..., Sequence]
) -> DataFrame:
    """Map each chunk of `df` to any number of rows by passing its columns to `compute`.

    Chunks are sized by the last column, which should be the largest.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.columns[-1]):
                columns = zip(compute(*batch[chunk].columns), fields, strict=True)
                yield pa.record_batch(
                    [pa.array(values, field.type) for values, field in columns],
                    pa.schema(fields),
                )
        _release_memory()

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, output_schema)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a limit.

    The default is up to 64 MB, and both the JVM and Python hold several off-heap buffers of that size.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_SIZE * 9 // 10)


def _release_memory() -> None:
    """Release unused Arrow memory for later stages. Reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
