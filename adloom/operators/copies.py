"""Deduplication of redelivered rows, for tables where rows with the same id are identical."""

from pyspark.sql import DataFrame

from adloom.operators.frames import aggregate
from adloom.operators.keys import first_per_key, join_skewed
from adloom.sinks.scratch import Scratch

# An id and its file position take about 200 bytes, so this caps the broadcast at a few hundred megabytes.
MAX_BROADCAST_IDS = 1_000_000


def deduplicate(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id. Each task deduplicates locally first, and a later join on the id needs no extra shuffle."""
    return first_per_key(df, [id_column], id_column)


def deduplicate_wide_rows(
    df: DataFrame,
    id_column: str,
    scratch: Scratch,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Keep one row per id like `deduplicate`, but avoid shuffling wide rows read directly from Parquet.

    Only ids and their file positions are shuffled, to find the duplicate ids and the first
    occurrence of each. If there are at most `max_broadcast_ids`, they are broadcast and duplicates
    are dropped during the scan. Otherwise this falls back to a sort-merge join, which shuffles the rows.
    """
    indexed = df.selectExpr(
        "*", "struct(_metadata.file_path, _metadata.row_index) AS _place"
    )
    id_stats = aggregate(
        indexed, [id_column], copies="count(*)", _first_place="min(_place)"
    )
    duplicate_ids, duplicate_id_count = scratch.stage_and_count(
        id_stats.filter("copies > 1").drop("copies")
    )
    if duplicate_id_count == 0:
        return df
    lookup = duplicate_ids.hint(
        "broadcast" if duplicate_id_count <= max_broadcast_ids else "merge"
    )
    deduped = join_skewed(indexed, lookup, [id_column], "left").filter(
        "_first_place IS NULL OR _place = _first_place"
    )
    return deduped.drop("_place", "_first_place")
