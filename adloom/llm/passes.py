"""Helpers for shuffles larger than their input, which process one shard per pass against bucketed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

# A shuffle below this size is not worth another pass.
PASS_BYTES = 128 << 20
# Each join task holds one bucket as a hash table, which takes about 100 MB for this many keys.
KEYS_PER_BUCKET = 1_000_000


def count_passes(shuffled_bytes: int, max_passes: int) -> int:
    """Return the number of passes for a shuffle of this size.

    Each pass rescans the input, so `max_passes` keeps the work linear in the input size. Beyond that cap,
    the shards grow instead.
    """
    return min(shuffled_bytes // PASS_BYTES + 1, max_passes)


def count_buckets(spark: SparkSession, keys: int) -> int:
    """Return a bucket count high enough to use the whole cluster and fit each bucket in a task's memory."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), keys // KEYS_PER_BUCKET + 1
    )


def count_tasks(spark: SparkSession, keys: int) -> int:
    """Return the fewest tasks that use all cores and each fit in memory, since task startup overhead recurs every pass."""
    return max(spark.sparkContext.defaultParallelism, keys // KEYS_PER_BUCKET + 1)


def shard_by_hash(rows: DataFrame, hash_col: str, n_shards: int) -> list[DataFrame]:
    """Split `rows` by `hash_col` so that each row is in exactly one shard."""
    return [
        rows.filter(pmod(hash_col, lit(n_shards)) == shard) for shard in range(n_shards)
    ]
