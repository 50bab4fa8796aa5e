"""Assign global row numbers without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from adloom.operators.frames import collect_bounded, with_columns
from adloom.sinks.scratch import materialise


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive 0-based row numbers, ordered by `order_by`, which must uniquely identify each row.

    Each range partition is numbered independently, then offset by the row count of the preceding
    partitions. Spark samples the range bounds, so the partitions are materialised before they are counted.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_exprs = {
        "_range": "spark_partition_id()",
        output_column: "monotonically_increasing_id()",
    }
    indexed = materialise(with_columns(sorted_df, **id_exprs))
    stats = sorted(
        collect_bounded(
            indexed.groupBy("_range").agg(F.min(output_column), count("*")),
            "sorted ranges",
        )
    )

    offsets = [0] * (stats[-1][0] + 1 if stats else 1)
    cumulative_count = 0
    for partition_id, min_id, row_count in stats:
        offsets[partition_id] = cumulative_count - min_id
        cumulative_count += row_count
    return indexed.withColumn(
        output_column, col(output_column) + get(lit(offsets), "_range")
    ).drop("_range")
