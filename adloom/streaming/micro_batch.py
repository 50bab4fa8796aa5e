"""Exactly-once loading of a stream into the warehouse.

Each micro-batch commits all of its tables atomically, so a batch replayed after a crash has either
committed nothing or can be skipped.

When duplicates can arrive arbitrarily far apart, no watermark can safely evict them from Spark's state
store, so deduplication state is kept in partitioned tables instead. Duplicates are identical in every
column, so a batch reads only the partitions and files that could contain one of its rows.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from adloom.functions.sql import literal, quoted
from adloom.operators.copies import deduplicate
from adloom.operators.frames import aggregate, collect_bounded
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Warehouse, Write

BatchWrites = Callable[[DataFrame, Scratch], Sequence[Write]]


def load_each_batch(
    stream_df: DataFrame, warehouse: Warehouse, job: str, build_writes: BatchWrites
) -> DataStreamWriter:
    """Return a writer that commits the result of `build_writes` for each batch and checkpoints in the warehouse.

    The caller sets the trigger and starts the query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_id = f"{query_id} batch {batch_id}"
        if warehouse.has_finished(job, load_id):
            # Stateful operators save their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with _adaptive_execution(batch_df.sparkSession, like=warehouse.spark), Scratch(
            warehouse.spark
        ) as scratch:
            for load_result in warehouse.load(
                job, load_id, build_writes(batch_df, scratch)
            ):
                warehouse.merge_small_folders(load_result.table)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{job}"
    )


def filter_new_rows(
    df: DataFrame, warehouse: Warehouse, table: str, id_column: str, rising: str
) -> DataFrame:
    """Return one row per ID that is not yet in the partitioned table. `df` must include its partition column.

    `rising` names a column that tends to increase across batches. Duplicates share its value, so
    Parquet min/max statistics skip most earlier batches. Correctness does not depend on arrival order.
    """
    deduplicated_df = deduplicate(df, id_column)
    if not warehouse.partitions(table):
        return deduplicated_df
    partition_bounds = aggregate(
        df,
        [warehouse.partition_column(table)],
        least=f"min({rising})",
        greatest=f"max({rising})",
    )
    partition_bounds = collect_bounded(partition_bounds, f"partitions of {table}")
    if not partition_bounds:
        return deduplicated_df
    min_value = min(row.least for row in partition_bounds)
    max_value = max(row.greatest for row in partition_bounds)
    stored_df = warehouse.read(table, [row[0] for row in partition_bounds])
    candidates_df = stored_df.filter(
        f"{rising} BETWEEN {literal(min_value)} AND {literal(max_value)}"
    )
    return deduplicated_df.join(
        candidates_df.select(id_column), id_column, "left_anti"
    ).selectExpr(*map(quoted, df.columns))


@contextmanager
def _adaptive_execution(
    stream_session: SparkSession, like: SparkSession
) -> Iterator[None]:
    """Temporarily apply the adaptive query execution (AQE) setting of `like` to `stream_session`.

    Spark disables AQE for stateful streams, but within a batch it mitigates join skew.
    """
    config_key = "spark.sql.adaptive.enabled"
    original_value = stream_session.conf.get(config_key)
    stream_session.conf.set(config_key, like.conf.get(config_key))
    try:
        yield
    finally:
        stream_session.conf.set(config_key, original_value)
