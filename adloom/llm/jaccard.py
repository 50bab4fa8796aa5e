"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

Each shingle is XORed into a sketch, so shared shingles cancel out: the Hamming distance between two
sketches, in bits or in cells, is at most the size of the sets' symmetric difference. Sets that differ in
at most `d` shingles therefore differ in at most `d` cells, and by the pigeonhole principle their `d + 1`
rarest cells overlap (prefix filtering). The join generates candidates per size band from these cells, and
verifies the pairs whose sketches are within the distance threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from adloom.llm.batches import append_columns, map_pieces
from adloom.llm.components import connected_components
from adloom.llm.selection import join_with_auto_broadcast
from adloom.llm.words import offsets, mix64, shingle_hashes, tokenize_whitespace
from adloom.operators.keys import join_skewed
from adloom.sinks.scratch import Scratch, materialise

_SKETCH_BITS_PER_SHINGLE = 8
# Minimum weight of a set, so that a tile is bounded in number of sets as well as in bytes.
_MIN_WEIGHT = 500
# First-pass tiles are smaller by this factor, which is enough for connectivity and increases parallelism.
_FIRST_PASS_SPLIT = 8


class SimilarityConfig(NamedTuple):
    """Shingle `width` in words, and the minimum Jaccard similarity in `percent` for two sets to match."""

    width: int = 5
    percent: int = 75

    def distance(self, size, other_size):
        """Return the maximum symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Yield (band, cell count, maximum distance) for each size band in which a set of this size is joined.

        A band covers all sizes with the same bit length. A pair is compared in the band of its smaller set.
        """
        for band in range(
            (-(-size * self.percent // 100)).bit_length(), size.bit_length() + 1
        ):
            max_size = (1 << band) - 1
            n_cells = 2 * self.distance(max_size, max_size * 100 // self.percent) + 1
            yield band, n_cells, self.distance(
                size, size * 100 // self.percent if size <= max_size else max_size
            )


def find_similar_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Group documents (doc_id, text) that match directly or transitively, with no false negatives.

    Text is split on ASCII whitespace and ASCII-lowercased. Each document becomes the set of distinct
    64-bit shingle hashes of its full text; a text shorter than the shingle width is a single shingle. Each
    comparison task holds about twice `tile_shingles` shingles, regardless of group size.

    Returns doc_id, n_shingles and component_id (the smallest ID in the group). Null and blank texts have
    no shingles and form singleton groups. Duplicate rows produce one row, and if an ID has several texts,
    the matches of all of them count. Rows with a null ID are dropped, other columns are ignored, and empty
    input produces empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        sizes, sets, duplicate_edges, members = _generate_candidates(
            docs, config, scratch
        )

        # A cheap first pass clusters near-duplicates, so the full pass can skip comparisons within a cluster.
        initial_edges = _verify_candidates(
            scratch.stage(_build_initial_tiles(members, tile_shingles)), sets, config
        )
        roots = connected_components(
            initial_edges.drop("jaccard").union(duplicate_edges), scratch
        )
        remaining_edges = _verify_candidates(
            scratch.stage(
                _build_remaining_tiles(members, roots, tile_shingles, scratch)
            ),
            sets,
            config,
        )
        roots = connected_components(
            remaining_edges.drop("jaccard").union(roots), scratch
        )

        grouped = sizes.join(roots, col("doc_id") == col("node"), "left")
        return materialise(
            grouped.selectExpr(
                "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Return the pairs that `find_similar_groups` treats as matches: doc_id, `similar_to` (the smaller ID) and `jaccard`.

    Documents with identical sets are paired only with the smallest ID among them, which represents them in
    all other pairs. Every matching pair of distinct sets is returned, so the output is quadratic in the
    size of a near-duplicate group.
    """
    with Scratch(docs.sparkSession) as scratch:
        _, sets, duplicate_edges, members = _generate_candidates(docs, config, scratch)
        tiles = scratch.stage(
            _build_remaining_tiles(
                members, duplicate_edges.distinct(), tile_shingles, scratch
            )
        )
        edges = _verify_candidates(tiles, sets, config, every_link=True).union(
            duplicate_edges.withColumn("jaccard", lit(1.0))
        )
        return materialise(edges.distinct().toDF("doc_id", "similar_to", "jaccard"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest ID in each `find_similar_groups` group, and rows with a null ID."""
    duplicate_ids = (
        find_similar_groups(docs, config)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return join_with_auto_broadcast(docs, duplicate_ids, "doc_id", "left_anti")


def parity_sketch(shingles: np.ndarray, n_cells: int) -> np.ndarray:
    """Build a set's parity sketch, in which each shingle flips one of 64 bits in one of `n_cells` cells."""
    return _build_xor_sketch(
        shingles, np.uint64(1) << (shingles >> np.uint64(58)), n_cells
    )


def _build_xor_sketch(
    shingles: np.ndarray, bit_masks: np.ndarray, n_cells: int
) -> np.ndarray:
    sketch = np.zeros(n_cells, np.uint64)
    np.bitwise_xor.at(
        sketch, (shingles % np.uint64(n_cells)).astype(np.intp), bit_masks
    )
    return sketch


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    hashes, counts = shingle_hashes(tokenize_whitespace(pc.ascii_lower(texts)), width)
    bounds = offsets(counts).tolist()
    for start, stop in zip(bounds, bounds[1:]):
        hashes[start:stop].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[bounds] = True
    return [
        hashes[start:stop][is_new[start:stop]]
        for start, stop in zip(bounds, bounds[1:])
    ]


def _generate_candidates(
    docs: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> tuple[DataFrame, ...]:
    """Return shingle counts per document, distinct candidate sets, exact-duplicate edges and neighbourhood members."""
    if config.width < 1 or not 0 < config.percent <= 100:
        raise ValueError(
            "a shingle needs a word, and similarity must be above 0 and at most 100 percent"
        )
    texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    singletons = scratch.stage(_find_singletons(texts, config))
    candidates = scratch.stage(
        texts.select("doc_id").exceptAll(singletons.select("doc_id"))
    )
    candidates = scratch.stage(
        _build_document_sets(
            join_with_auto_broadcast(texts, candidates, "doc_id", "left_semi"), config
        )
    )
    sizes = (
        singletons.union(candidates.select("doc_id", "size"))
        .groupBy("doc_id")
        .agg(F.max("size").alias("n_shingles"))
    )
    sets, duplicate_edges = _deduplicate_sets(candidates, scratch)
    return (
        sizes,
        sets,
        duplicate_edges,
        scratch.stage(_build_neighbourhoods(sets, config, scratch)),
    )


def _find_singletons(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (doc_id, size) for documents that cannot match because too many of their shingles occur nowhere else.

    Most documents have no near-duplicate, and probing one range of hash values is enough to prove it. The
    range is 1.5 times the fraction of shingles allowed to be unshared. Inconclusive cases go on to the join.
    """
    hash_limit = np.uint64(
        (2**64 - 1) * min(200, 3 * (100 - config.percent) + 1) // 200
    )

    def extract_probes(doc_ids: pa.Array, batch: pa.Array) -> list[np.ndarray]:
        sets = _build_shingle_sets(batch, config.width)
        probes = [shingles[: shingles.searchsorted(hash_limit)] for shingles in sets]
        counts = [len(doc_probes) for doc_probes in probes]
        sizes = np.repeat([len(shingles) for shingles in sets], counts)
        return [
            np.concatenate(probes).view(np.int64),
            doc_ids.to_numpy().repeat(counts),
            sizes,
        ]

    by_shingle = map_pieces(
        texts, "shingle long, doc_id long, size long", extract_probes
    ).groupBy("shingle")
    shingle_counts = by_shingle.agg(
        count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
    )
    shingle_counts = (
        shingle_counts.filter("holders = 1").groupBy("doc_id", "size").count()
    )
    return shingle_counts.filter(f"100 * count > {100 - config.percent} * size").drop(
        "count"
    )


def _build_document_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> list[list]:
        packed = [
            shingles.tobytes() for shingles in _build_shingle_sets(batch, config.width)
        ]
        return [
            [len(shingles) // 8 for shingles in packed],
            list(map(xxhash.xxh3_128_digest, packed)),
            packed,
        ]

    sets = append_columns(
        texts, col("text"), "size long, digest binary, shingles binary", shingle_batch
    )
    return sets.drop("text").withColumn("set_id", monotonically_increasing_id())


def _deduplicate_sets(sets: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Return the distinct non-empty sets, and edges from each duplicate document to its canonical document."""
    non_empty = sets.filter("size > 0").select("digest", "doc_id", "set_id")
    canonical = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("root"), F.min("set_id").alias("set_id")
    )
    canonical = scratch.stage(canonical)
    duplicate_edges = (
        non_empty.join(canonical, "digest")
        .filter("doc_id > root")
        .selectExpr("doc_id AS node", "root")
    )
    return join_with_auto_broadcast(
        sets, canonical.select("set_id"), "set_id", "left_semi"
    ), scratch.stage(duplicate_edges)


def _build_neighbourhoods(
    sets: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Build (leader, set_id) memberships such that any two matching sets share a leader.

    Sets that share one of their rarest cells form a bucket. Buckets with the same leader (smallest set_id) are merged.
    """

    def compute_cell_keys(set_ids: pa.Array, batch: pa.Array) -> list[np.ndarray]:
        keys, key_set_ids, band_skip_counts = [], [], []
        for set_id, shingles in zip(set_ids.to_pylist(), _unpack_shingles(batch)):
            for band, n_cells, distance in config.bands(len(shingles)):
                # XOR in the full hash rather than a single bit, to avoid collisions between different cells.
                sketch = _build_xor_sketch(shingles, shingles, n_cells)
                # Empty cells are the most frequent, so emit them only if there are too few non-empty ones.
                cell_indices = np.argsort(sketch == 0, kind="stable")[
                    : max(np.count_nonzero(sketch), distance + 1)
                ]
                keys.append(
                    sketch[cell_indices]
                    ^ mix64((cell_indices * 64 + band).astype(np.uint64))
                )
                key_set_ids.append(set_id)
                band_skip_counts.append((band, len(cell_indices) - distance - 1))
        counts = [len(band_keys) for band_keys in keys]
        return [
            np.concatenate(keys).view(np.int64),
            np.repeat(key_set_ids, counts),
            *np.repeat(band_skip_counts, counts, axis=0).T,
        ]

    cells = map_pieces(
        sets.select("set_id", "shingles"),
        "cell long, set_id long, band long, spare long",
        compute_cell_keys,
    )
    shared_cells = join_skewed(
        cells,
        cells.groupBy("cell").count().filter("count > 1").hint("shuffle_hash"),
        ["cell"],
    )
    frequency_window = Window.partitionBy("set_id", "band").orderBy(
        desc("count"), "cell"
    )
    rarest_cells = shared_cells.withColumn(
        "rank", row_number().over(frequency_window)
    ).filter("rank > spare")
    rarest_cells = scratch.stage(rarest_cells.select("cell", "set_id"))
    leaders = (
        rarest_cells.groupBy("cell")
        .agg(F.min("set_id").alias("leader"), count("*").alias("sets"))
        .filter("sets > 1")
    )
    members = (
        join_skewed(rarest_cells, leaders, ["cell"])
        .select("leader", "set_id")
        .distinct()
    )
    return members.join(
        sets.selectExpr("set_id", "doc_id", f"greatest(size, {_MIN_WEIGHT}) AS weight"),
        "set_id",
    )


def _build_initial_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Tile each set in its largest neighbourhood only. Large ones are hash-partitioned twice so their tiles overlap."""
    totals = members.groupBy("leader").agg(F.sum("weight").alias("total"))
    largest_neighbourhood = F.max(struct("total", "leader")).alias("home")
    assignments = (
        join_skewed(members, totals, ["leader"])
        .groupBy("set_id", "doc_id")
        .agg(largest_neighbourhood)
    )
    n_blocks_sql = f"ceil({_FIRST_PASS_SPLIT} * home.total / {tile_shingles})"
    return assignments.selectExpr(
        "*", f"explode(sequence(1, least({n_blocks_sql}, 2))) AS deal"
    ).selectExpr(
        f"xxhash64(home.leader, deal, pmod(xxhash64(set_id, deal), {n_blocks_sql})) AS tile",
        "set_id",
        "doc_id AS component",
        "true AS is_left",
        "true AS is_right",
    )


def _build_remaining_tiles(
    members: DataFrame, roots: DataFrame, tile_shingles: int, scratch: Scratch
) -> DataFrame:
    """Build tiles that cover every pair of neighbours in different components.

    Neighbourhoods whose leaders are connected mostly overlap, so they are merged. Each is split into
    blocks, with those of its largest component last. That component's blocks are never paired with each other.
    """
    labelled = members.join(roots, col("doc_id") == col("node"), "left")
    labelled = labelled.selectExpr(
        "leader", "set_id", "weight", "coalesce(root, doc_id) AS component"
    )
    leaders = labelled.filter("set_id = leader").selectExpr(
        "leader", "component AS own"
    )
    merged = join_skewed(labelled, leaders, ["leader"])
    labelled = scratch.stage(
        merged.selectExpr("own AS leader", "set_id", "weight", "component").distinct()
    )
    component_weights = labelled.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_component = F.max(struct("weight", "component")).alias("core")
    block_plans = component_weights.groupBy("leader").agg(
        largest_component, F.sum("weight").alias("total")
    )
    block_plans = block_plans.filter("total > core.weight").selectExpr(
        "leader",
        "core.component AS core",
        f"ceil((total - core.weight) / {tile_shingles}) AS outer_blocks",
        f"if(total > {tile_shingles}, ceil(core.weight / {tile_shingles}), 0) AS core_blocks",
    )
    block_sql = """if(component = core AND core_blocks > 0,
                  outer_blocks + pmod(xxhash64(set_id), core_blocks), pmod(xxhash64(set_id), outer_blocks))"""
    partner_block = expr(
        "explode(sequence(0, outer_blocks + if(block < outer_blocks, core_blocks, 0) - 1))"
    )
    assignments = (
        join_skewed(labelled, block_plans, ["leader"])
        .withColumn("block", expr(block_sql))
        .withColumn("partner", partner_block)
    )
    return assignments.selectExpr(
        "xxhash64(leader, least(block, partner), greatest(block, partner)) AS tile",
        "set_id",
        "component",
        "block <= partner AS is_left",
        "block >= partner AS is_right",
    )


def _verify_candidates(
    tiles: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
    every_link: bool = False,
) -> DataFrame:
    """Return the verified edges (node, root, jaccard) of each tile: all if `every_link`, otherwise a spanning forest."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"node": pa.int64(), "root": pa.int64(), "jaccard": pa.float64()}
        )
        return pa.Table.from_struct_array(
            pa.array(
                list(_iter_tile_edges(tile, config, every_link)), pa.struct(schema)
            )
        )

    tiled_sets = join_with_auto_broadcast(
        sets.select("set_id", "shingles"), tiles, "set_id"
    ).drop("set_id")
    return tiled_sets.groupBy("tile").applyInArrow(
        verify_tile, "node long, root long, jaccard double"
    )


def _iter_tile_edges(
    tile: pa.Table, config: SimilarityConfig, every_link: bool
) -> Iterator[tuple[int, int, float]]:
    sets = _unpack_shingles(tile["shingles"])
    components = tile["component"].to_numpy().copy()
    sizes = np.array([len(shingles) for shingles in sets])
    n_cells = int(sizes.max()) * _SKETCH_BITS_PER_SHINGLE // 64 + 1
    sketches = np.stack([parity_sketch(shingles, n_cells) for shingles in sets])
    is_pending = tile["is_right"].to_numpy().copy()
    for left in np.flatnonzero(tile["is_left"].to_numpy()):
        is_pending[left], max_distances = False, config.distance(sizes[left], sizes)
        candidates = np.flatnonzero(
            is_pending
            & (components != components[left])
            & (abs(sizes - sizes[left]) <= max_distances)
        )
        candidates = candidates[
            np.bitwise_count(sketches[candidates] ^ sketches[left]).sum(axis=1)
            <= max_distances[candidates]
        ]
        while len(candidates):
            right, candidates = candidates[0], candidates[1:]
            distance = len(np.setxor1d(sets[left], sets[right], True))
            total_size = sizes[left] + sizes[right]
            if distance <= max_distances[right]:
                root, node = sorted((components[left], components[right]))
                yield node, root, (total_size - distance) / (total_size + distance)
                if not every_link:
                    components[components == node] = root
                    candidates = candidates[components[candidates] != root]


def _unpack_shingles(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(shingles, np.uint64) for shingles in packed.to_pylist()]
