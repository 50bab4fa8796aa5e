"""Join, sample and filter large tables without shuffling their text columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, struct, xxhash64

# A hash table of this many (id, label) rows takes about 64 MB.
MAX_BROADCAST_IDS = 2_000_000


def join_with_auto_broadcast(
    rows: DataFrame, ids: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `ids` by broadcast if it is small enough, otherwise by shuffle. It should be narrow and cheap to count."""
    return rows.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, key, how
    )


def sample_ids(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically downsample a narrow table if it exceeds `max_rows`, and add a broadcast hint."""
    if (count := rows.count()) > max_rows:
        rows = (
            rows.filter(is_sampled(xxhash64(key), max_rows / count))
            .orderBy(*rows.columns)
            .limit(max_rows)
        )
    return broadcast(rows)


def is_sampled(hash_col: Column, fraction: Column | float) -> Column:
    """Return whether a hash is in the sampled fraction. A limit alone would shuffle rows from every task to one."""
    return pmod(hash_col, lit(2**48)) < fraction * 2**48


def filter_by_derived_columns(
    docs: DataFrame, add_columns: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter `docs` by `condition` on the columns that `add_columns` derives from `text`, returning rows unchanged."""
    return (
        add_columns(docs.select(struct("*").alias("row"), "text"))
        .filter(condition)
        .select("row.*")
    )


def assign_fold(key: str, n_folds: int) -> Column:
    """Assign a deterministic fold in [0, n_folds) from the key alone, for train/holdout splits."""
    return crc32(col(key).cast("string")) % n_folds
