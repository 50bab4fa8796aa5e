"""Sum term weights per text, using a weight table of any size."""

import uuid
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import accumulate, groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    floor,
    log2,
    rint,
    xxhash64,
)

from adloom.llm.batches import append_columns, map_pieces
from adloom.llm.blocks import block_schema, from_blocks, to_blocks
from adloom.llm.passes import count_passes, count_tasks, shard_by_hash
from adloom.llm.selection import join_with_auto_broadcast
from adloom.operators.frames import union_by_name
from adloom.sinks.scratch import Scratch, short_lived_shuffles

# This many (key, weight) pairs take 32 MB per Python worker. Weights beyond the limit are joined instead.
MAX_BROADCAST_WEIGHTS = 2_000_000
# Weights and terms are larger than the texts, so they are shuffled in up to this many shards, one at a time.
MAX_PASSES = 8
NO_TERM = 0

# Multiples of a power of two add exactly, so the result doesn't depend on summation order.
_QUANTIZATION_STEP = 2.0**-26
# Approximate shuffle bytes per weight and per byte of text.
_PER_WEIGHT, _PER_TEXT_BYTE = 60, 2
# Approximate bytes of text per non-broadcast term.
_TEXT_PER_TERM = 10
# Buffer Arrow batches, since a single batch would give each bucket only a few weights.
_MAX_BUFFERED_BATCHES = 25
# Number of partial sums a task buffers before merging them (16 MB).
_SUMS_AT_ONCE = 500_000

_WEIGHT_FIELDS = {"key": np.int64, "weight": np.float64, "magnitude": np.int8}
_TERM_FIELDS = {"owner": np.int64, "key": np.int64, "times": np.int32}
_TEXT_FIELDS = {
    "text_id": np.int64,
    "total": np.float64,
    "words": np.int64,
    "copies": np.int64,
}
_RUN_SCHEMA = "bucket int, magnitude long, size long, gaps binary, weights binary"
_SUM_SCHEMA = "text_id long, total double, words long"


class Terms(NamedTuple):
    """Word `i` belongs to text `owners[i]` and has the term `keys[codes[i]]` for each (keys, codes) in `kinds`."""

    owners: np.ndarray
    kinds: list[tuple[np.ndarray, np.ndarray]]


class _WeightLookup:
    """In-memory weight lookup table, sorted by key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.values = values[order]
        self._bits = len(keys).bit_length()

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's weight (0 if missing) and a mask of the keys that were found."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        positions = self._starts[self._slots(keys)].astype(np.int64)
        pending = np.flatnonzero(self.keys.take(positions, mode="clip") < keys)
        for _ in range(2):
            positions[pending] += 1
            pending = pending[
                self.keys.take(positions[pending], mode="clip") < keys[pending]
            ]
        positions[pending] = np.searchsorted(self.keys, keys[pending])
        found = self.keys.take(positions, mode="clip") == keys
        return np.where(found, self.values.take(positions * found), 0), found

    @cached_property
    def _starts(self) -> np.ndarray:
        """Start offset of each hash prefix. Hashes are uniform, so most keys are within two probes of that offset."""
        return np.bincount(
            self._slots(self.keys) + 1, minlength=1 << self._bits
        ).cumsum(dtype=np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (64 - self._bits)) + (1 << (self._bits - 1))


def sum_weights(
    docs: DataFrame,
    weights: DataFrame,
    terms_of: Callable[[pa.Array], Terms],
    results: Callable[[Column, Column], dict[str, Column]],
    size: int | None = None,
) -> DataFrame:
    """Add or replace the columns that `results` derives from each `text`'s weight sum and word count.

    `weights` (key, uses, weight) is counted unless `size` is given. Terms missing from it have zero weight.
    The most frequent weights are broadcast to keep hot keys out of the shuffle. If any weights are left, each text's
    remaining terms are counted and joined to them, which scans `docs` several times. Both paths give the same sums.
    """
    weights = weights.select(
        "key",
        (rint(col("weight") / _QUANTIZATION_STEP) * _QUANTIZATION_STEP).alias("weight"),
        "uses",
    )
    size = weights.count() if size is None else size
    text_id_col, total_col, length_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("text", "total", "length")
    )
    if size <= MAX_BROADCAST_WEIGHTS:
        lookup_table = _WeightLookup(
            *(column.to_numpy() for column in weights.select("key", "weight").toArrow())
        )
        look_up = _broadcast_lookup(docs.sparkSession, lookup_table, terms_of)
        summed_df = append_columns(
            docs,
            col("text"),
            f"{total_col} double, {length_col} long",
            lambda texts: look_up(texts)[:2],
        )
    else:
        text_sums_df = _sum_weights_by_join(docs, weights, size, terms_of).toDF(
            text_id_col, total_col, length_col
        )
        summed_df = join_with_auto_broadcast(
            docs.withColumn(text_id_col, xxhash64("text")),
            text_sums_df,
            text_id_col,
            "left",
        )
    result_cols = results(col(total_col), col(length_col))
    return (
        summed_df.drop(*result_cols)
        .withColumns(result_cols)
        .drop(text_id_col, total_col, length_col)
    )


def _broadcast_lookup(
    spark: SparkSession, weights: _WeightLookup, terms_of: Callable[[pa.Array], Terms]
) -> Callable:
    """Broadcast `weights` and return a function that computes each text's weight sum, word count and unmatched terms."""
    broadcast_weights = spark.sparkContext.broadcast(weights)

    def look_up(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Terms]:
        text_indices, term_kinds = terms_of(texts)
        word_weights = np.zeros(len(text_indices))
        unmatched = []
        for keys, codes in term_kinds:
            values, found = broadcast_weights.value.look_up(keys)
            word_weights += values[codes]
            unmatched.append((np.where(found, NO_TERM, keys), codes))
        return (
            np.bincount(text_indices, word_weights, len(texts)),
            np.bincount(text_indices, minlength=len(texts)),
            Terms(text_indices, unmatched),
        )

    return look_up


def _sum_weights_by_join(
    docs: DataFrame,
    weights: DataFrame,
    size: int,
    terms_of: Callable[[pa.Array], Terms],
) -> DataFrame:
    """Return a staged table of each distinct text's hash, weight sum and word count.

    The weights are bucketed once, so each pass shuffles only the terms of one text shard, packed into blocks.
    A task keeps one bucket's weights in memory and streams its terms, so the number of terms is not limited.
    Each bucket that matches any of a text's terms emits a partial sum, giving at most one per term. These are
    also shuffled in blocks, to a task that keeps one running sum per text.
    """
    spark = docs.sparkSession
    texts_df = docs.select(xxhash64("text").alias("text_id"), "text")
    n_texts, text_bytes = texts_df.selectExpr(
        "count(*)", "zeroifnull(sum(octet_length(text)))"
    ).first()
    weight_shards = shard_by_hash(
        weights, "key", count_passes(_PER_WEIGHT * size, MAX_PASSES)
    )
    text_shards = shard_by_hash(
        texts_df, "text_id", count_passes(_PER_TEXT_BYTE * text_bytes, MAX_PASSES)
    )
    buckets = count_tasks(spark, size)
    n_tasks = count_tasks(spark, text_bytes // _TEXT_PER_TERM // len(text_shards))
    text_buckets = count_tasks(spark, n_texts // len(text_shards))
    with short_lived_shuffles(spark), Scratch(spark) as scratch:
        runs_df = scratch.stage_bucketed(
            (_build_weight_runs(shard, buckets) for shard in weight_shards),
            "bucket",
            buckets,
            dealt=True,
        )
        frequent_df, rare_df = _split_by_frequency(runs_df)
        build_blocks = partial(
            _build_term_and_sum_blocks,
            _broadcast_lookup(spark, _decode_runs(frequent_df.toArrow()), terms_of),
            buckets,
        )
        # Join the weights to one sentinel row per bucket, to avoid copying them onto every block.
        sentinels_df = spark.range(buckets, numPartitions=1).selectExpr(
            "int(id) AS bucket", "true AS leads"
        )
        rare_df = rare_df.withColumnRenamed("bucket", "stored_in").hint("shuffle_hash")

        def sum_shard(shard: DataFrame) -> DataFrame:
            blocks_df = union_by_name(
                [
                    map_pieces(
                        shard.coalesce(n_tasks),
                        block_schema(_TERM_FIELDS | _TEXT_FIELDS),
                        build_blocks,
                    ),
                    sentinels_df,
                ]
            )
            blocks_df = blocks_df.repartition(buckets, "bucket").join(
                rare_df, expr("bucket = stored_in AND leads"), "left"
            )
            blocks_df = blocks_df.sortWithinPartitions(
                "bucket", desc_nulls_last("leads")
            )
            blocks_df = blocks_df.mapInArrow(
                partial(_partition_by_text, text_buckets), block_schema(_TEXT_FIELDS)
            )
            return blocks_df.repartition(text_buckets, "bucket").mapInArrow(
                _finalize_sums, _SUM_SCHEMA
            )

        output_scratch = Scratch(spark)
        return union_by_name(
            output_scratch.stage(sum_shard(shard)) for shard in text_shards
        )


def _build_term_and_sum_blocks(
    look_up: Callable, buckets: int, ids: pa.Array, texts: pa.Array
) -> list[pa.Array]:
    """Build blocks of each text's unmatched terms and blocks of its partial sum from the broadcast weights."""
    ids, (sums, word_counts, unmatched), term_counts = (
        ids.to_numpy(),
        look_up(texts),
        [],
    )
    for keys, codes in unmatched.kinds:
        word_indices = np.flatnonzero((keys != NO_TERM)[codes])
        pairs, counts = np.unique(
            unmatched.owners[word_indices] << 32 | codes[word_indices],
            return_counts=True,
        )
        term_counts.append((ids[pairs >> 32], keys[pairs & 0xFFFFFFFF], counts))
    text_ids, keys, counts = map(np.concatenate, zip(*term_counts))
    term_blocks = pa.table(
        to_blocks(_TERM_FIELDS, [text_ids, keys, counts], keys, buckets),
        ["bucket", *_TERM_FIELDS],
    )
    sum_blocks = pa.table(
        to_blocks(
            _TEXT_FIELDS, [ids, sums, word_counts, np.ones_like(ids)], ids, buckets
        ),
        ["bucket", *_TEXT_FIELDS],
    )
    return [
        column.combine_chunks()
        for column in pa.concat_tables(
            [term_blocks, sum_blocks], promote_options="default"
        )
    ]


def _partition_by_text(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial sums as blocks bucketed by text id."""
    for sums in _buffer_batches(_compute_partial_sums(batches)):
        columns = [column.to_numpy() for column in _merge_partial_sums(sums)]
        yield pa.record_batch(
            to_blocks(_TEXT_FIELDS, columns, columns[0], buckets),
            ["bucket", *_TEXT_FIELDS],
        )


def _finalize_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial sums into one row per text, dividing by `copies` because every duplicate adds to the total."""
    running_sums = []
    for sums in _buffer_batches(
        pa.record_batch(from_blocks(_TEXT_FIELDS, blocks), list(_TEXT_FIELDS))
        for blocks in batches
    ):
        running_sums = _merge_partial_sums(running_sums + sums).to_batches()
    for sums in running_sums:
        total = pc.divide(sums["total"], sums["copies"])
        yield pa.record_batch(
            {"text_id": sums["text_id"], "total": total, "words": sums["words"]}
        )


def _buffer_batches(parts: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    buffer, n_rows = [], 0
    for batch in filter(len, parts):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _SUMS_AT_ONCE:
            yield buffer
            buffer, n_rows = [], 0
    if buffer:
        yield buffer


def _merge_partial_sums(sums: list[pa.RecordBatch]) -> pa.Table:
    per_text = pa.Table.from_batches(sums).group_by("text_id", use_threads=False)
    per_text = per_text.aggregate(
        [("total", "sum"), ("words", "max"), ("copies", "sum")]
    )
    return per_text.select(
        ["text_id", "total_sum", "words_max", "copies_sum"]
    ).rename_columns(list(_TEXT_FIELDS))


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums per text. Rows must be sorted by bucket, with each bucket's weight runs before its blocks."""
    for _, bucket_batches in groupby(
        _split_by_bucket(batches), lambda batch: batch["bucket"][0]
    ):
        runs, weights = [], None
        for batch in bucket_batches:
            if batch["gaps"].null_count < len(batch):
                runs.append(batch)
            yield pa.record_batch(from_blocks(_TEXT_FIELDS, batch), list(_TEXT_FIELDS))
            text_ids, keys, counts = from_blocks(_TERM_FIELDS, batch)
            if len(keys):
                weights, runs = weights or _decode_runs(*runs), []
                values, found = weights.look_up(keys)
                found = np.flatnonzero(found)
                encoded_ids = pc.dictionary_encode(text_ids[found])
                totals = np.bincount(
                    encoded_ids.indices.to_numpy(), counts[found] * values[found]
                ).astype(np.float64)
                zeros = np.zeros(len(totals), np.int64)
                yield pa.record_batch(
                    [encoded_ids.dictionary, totals, zeros, zeros], list(_TEXT_FIELDS)
                )


def _split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(
            np.diff(batch["bucket"].to_numpy(), prepend=-1, append=-1)
        )
        yield from (batch[start:stop] for start, stop in pairwise(boundaries.tolist()))


def _build_weight_runs(weights: DataFrame, buckets: int) -> DataFrame:
    """Pack keys and weights into one row per bucket and magnitude (log2 of uses), encoded to compress well.

    All rows of a bucket are produced by a single task.
    """

    def partition_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffer := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            columns = [column.to_numpy() for column in pa.Table.from_batches(buffer)]
            yield pa.record_batch(
                to_blocks(_WEIGHT_FIELDS, columns, columns[0], buckets),
                ["bucket", *_WEIGHT_FIELDS],
            )

    with_magnitude_df = weights.select(
        "key", "weight", floor(log2("uses")).alias("magnitude")
    ).coalesce(buckets)
    blocks_df = with_magnitude_df.mapInArrow(
        partition_by_key, block_schema(_WEIGHT_FIELDS)
    ).repartition(buckets, "bucket")
    return blocks_df.groupBy("bucket").applyInArrow(_encode_runs, _RUN_SCHEMA)


def _encode_runs(bucket: pa.Table) -> pa.Table:
    """Byte-stream-split the delta-encoded keys and quantized weights, grouping their zero bytes for compression."""
    (keys, weights, magnitudes), runs = from_blocks(_WEIGHT_FIELDS, bucket), []
    order = np.argsort(keys)
    keys = keys[order]
    weights = weights[order]
    magnitudes = magnitudes[order]
    for magnitude in np.unique(magnitudes).tolist():
        indices = np.flatnonzero(magnitudes == magnitude)
        arrays = {
            "gaps": np.diff(keys[indices], prepend=0),
            "weights": weights[indices],
        }
        packed = {
            name: values.view(np.uint8).reshape(-1, 8).T.tobytes()
            for name, values in arrays.items()
        }
        runs.append({"magnitude": magnitude, "size": len(indices)} | packed)
    return pa.Table.from_pylist(runs).add_column(
        0, "bucket", pa.repeat(bucket["bucket"][0], len(runs))
    )


def _decode_runs(*runs: pa.Table | pa.RecordBatch) -> _WeightLookup:
    def decode_column(name: str, dtype: type) -> Iterator[np.ndarray]:
        yield np.empty(0, dtype)
        for packed in (
            value.as_buffer()
            for batch in runs
            for value in batch[name]
            if value.is_valid
        ):
            yield np.column_stack(np.frombuffer(packed, np.uint8).reshape(8, -1)).view(
                dtype
            ).ravel()

    keys = np.concatenate(
        [np.cumsum(deltas) for deltas in decode_column("gaps", np.int64)]
    )
    return _WeightLookup(
        keys, np.concatenate(list(decode_column("weights", np.float64)))
    )


def _split_by_frequency(runs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the runs into the most frequent weights that fit within the broadcast limit, and the rest."""
    magnitude_counts = sorted(
        runs_df.groupBy("magnitude").sum("size").collect(), reverse=True
    )
    cumulative_counts = zip(
        magnitude_counts, accumulate(count for _, count in magnitude_counts)
    )
    cutoff = next(
        (
            magnitude
            for (magnitude, _), total in cumulative_counts
            if total > MAX_BROADCAST_WEIGHTS
        ),
        -1,
    )
    return runs_df.filter(col("magnitude") > cutoff), runs_df.filter(
        col("magnitude") <= cutoff
    )
