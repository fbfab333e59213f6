"""Near-duplicate detection: circulant MinHash, LSH banding, and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated before any comparison.
2. Sets that match in a band share a bucket. Buckets with the same minimum doc_id are merged into a
   candidate group, so that a cluster of near-duplicates is verified once rather than once per band.
3. Each candidate group is split into blocks of bounded size. A task computes a block's exact
   intersection sizes with one matrix product, and returns at most one edge per member. Candidate
   pairs are never materialized as rows.
4. If a group spans multiple blocks, members outside its largest connected component are also
   compared with the other blocks, unless an upper bound on shared shingles rules out a match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
)

from playledger.llm.arrays import sizes_to_offsets, offsets_to_group_ids, run_offsets
from playledger.llm.frames import (
    Columns,
    map_blocks,
    deduplicate_by_key,
    hash_partition_id,
    split_by_ids,
    stored,
    select_texts,
)
from playledger.llm.minhash import (
    compute_band_keys,
    draw_permutations,
    shingle_sets,
    compute_signatures,
)
from playledger.llm.texts import byte_view, to_list_array
from playledger.operators.frames import lookup
from playledger.operators.graphs import with_components

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands: by
    default five in a million at the threshold, and far less above it. `universe` is the size of the
    two permutations, and should be much larger than the largest shingle set.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    universe: int = 1 << 21
    seed: int = 0
    block_members: int = 256
    block_shingles: int = 1 << 20


def near_copy_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    Near-duplicates are grouped into connected components. Each component is identified by its
    minimum doc_id, and that document is kept. The similarity threshold is inclusive. Null, empty
    and blank texts have no shingles and never match; texts are never truncated. Rows with a null id
    are dropped, and duplicate ids resolve to the maximum text value. No other column is read.
    """
    return _groups(select_texts(deduplicate_by_key(docs)), similarity)


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_copy_groups` keeps, with all their columns unchanged."""
    docs = deduplicate_by_key(docs)
    duplicate_ids = stored(
        _groups(select_texts(docs), similarity).filter("NOT kept").select("doc_id")
    )
    _, deduplicated = split_by_ids(docs, duplicate_ids)
    return deduplicated


def _groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches = _compute_sketches(texts, similarity)
    distinct_sets = stored(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), any_value("bands").alias("bands"))
    )
    members = stored(_build_candidate_groups(distinct_sets))
    components = _find_components(
        members, _shingle_candidates(texts, members, similarity), similarity
    )
    labels = distinct_sets.join(components, "doc_id", "left").selectExpr(
        "digest", "coalesce(component, doc_id) AS component"
    )
    return lookup(sketches, labels, "digest").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "doc_id = component_id AS kept",
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    local_permutations = draw_permutations(similarity.universe, similarity.seed)
    permutations = texts.sparkSession.sparkContext.broadcast(local_permutations)
    schema = "doc_id long, n_shingles long, digest string, bands array<long>"
    sketches = stored(
        map_blocks(texts, partial(_sketch_block, similarity, permutations), schema)
    )
    permutations.destroy()
    return sketches


def _sketch_block(
    similarity: SimilarityConfig, permutations: Broadcast, block: pa.RecordBatch
) -> Columns:
    sets = list(shingle_sets(block["text"], similarity.shingle_words))
    signatures = compute_signatures(
        sets, permutations.value, similarity.bands * similarity.band_rows
    )
    band_keys = compute_band_keys(signatures, similarity.bands)
    return {
        "doc_id": block["doc_id"],
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_hexdigest(shingles) for shingles in sets],
        "bands": to_list_array(
            band_keys.ravel(), np.arange(len(sets) + 1) * similarity.bands
        ),
    }


def _build_candidate_groups(distinct_sets: DataFrame) -> DataFrame:
    """Group the members of multi-document buckets by the bucket's minimum doc_id (`leader`)."""
    bucket_members = distinct_sets.select(
        "doc_id", "n_shingles", explode("bands").alias("bucket")
    )
    buckets = bucket_members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    shared_buckets = stored(buckets.filter("n > 1").select("bucket", "leader"))
    return (
        bucket_members.join(shared_buckets, "bucket")
        .select("leader", "doc_id", "n_shingles")
        .distinct()
    )


def _shingle_candidates(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute the candidates' shingle sets, which are too large to persist for all documents."""

    def shingle_block(block: pa.RecordBatch) -> Columns:
        sets = shingle_sets(block["text"], similarity.shingle_words)
        return {
            "doc_id": block["doc_id"],
            "shingles": [shingles.tobytes() for shingles in sets],
        }

    candidates, _ = split_by_ids(texts, members)
    return stored(map_blocks(candidates, shingle_block, "doc_id long, shingles binary"))


def _find_components(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sizes = stored(
        members.groupBy("leader").agg(_blocks_needed(similarity).alias("blocks"))
    )
    # Replicate the leader to every block, which connects most of a large group in the first pass.
    block_ids = when(expr("doc_id = leader"), _all_block_ids("blocks")).otherwise(
        _assigned_block_ids("blocks")
    )
    initial_tiles = lookup(members, sizes, "leader").withColumn(
        "tile", explode(block_ids)
    )
    nodes = sets.select("doc_id")
    components = with_components(
        nodes, "doc_id", _verified_links(initial_tiles, sets, similarity)
    )

    split_groups = sizes.filter("blocks > 1")
    if split_groups.isEmpty():
        return components
    components = stored(components)
    candidates = stored(
        members.join(split_groups, "leader", "left_semi").join(components, "doc_id")
    )
    tiles = _build_remaining_tiles(
        _filter_linkable_candidates(candidates, sets, similarity), similarity
    )
    edges = _verified_links(tiles, sets, similarity)
    return with_components(nodes, "doc_id", edges.union(components))


def _filter_linkable_candidates(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the candidates that could still match a document in another component of their group.

    The intersection with such a document is bounded by the number of the candidate's shingles that
    occur in any other component. That bound must meet the threshold against the group's smallest
    eligible set. This prunes documents that only share a passage, however many there are.
    """
    labelled_sets = sets.join(
        candidates.select("doc_id", "component").distinct(), "doc_id"
    )
    schema = "doc_id long, component long, shingle long"
    doc_shingles = stored(
        map_blocks(labelled_sets, _explode_shingles, schema, sized_by="shingles")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS several")
    )
    shared_shingles = lookup(
        doc_shingles, shingle_flags.filter("several"), "shingle", "left_semi"
    )
    overlap_bounds = shared_shingles.groupBy("doc_id").agg(count("*").alias("overlap"))
    min_percent = similarity.min_percent
    eligible = stored(
        candidates.join(overlap_bounds, "doc_id").filter(
            f"100 * overlap >= {min_percent} * n_shingles"
        )
    )
    min_sizes = eligible.groupBy("leader").agg(F.min("n_shingles").alias("smallest"))
    meets_threshold = (
        f"100 * overlap >= {min_percent} * (n_shingles + smallest - overlap)"
    )
    return stored(
        lookup(eligible, min_sizes, "leader", "left_semi", where=meets_threshold)
    )


def _explode_shingles(block: pa.RecordBatch) -> Columns:
    data, offsets = byte_view(block["shingles"])
    parent_rows = block.select(["doc_id", "component"]).take(
        offsets_to_group_ids(offsets // 8)
    )
    return dict(
        zip(parent_rows.column_names, parent_rows.columns), shingle=data.view(np.int64)
    )


def _build_remaining_tiles(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each block of candidates outside the largest component with every block in its group."""
    component_sizes = candidates.groupBy("leader", "component").count()
    largest = component_sizes.groupBy("leader").agg(
        expr("max_by(component, (count, component)) AS main")
    )
    is_unmatched = expr("component <> main")
    flagged = stored(
        lookup(candidates, largest, "leader").withColumn("stray", is_unmatched)
    )
    grid_sizes = flagged.groupBy("leader").agg(
        _blocks_needed(similarity, among="stray").alias("rows"),
        _blocks_needed(similarity).alias("columns"),
    )
    grid_members = stored(
        lookup(flagged, grid_sizes.filter("rows > 0"), "leader", "inner")
    )

    def assign_tiles(
        members: DataFrame, row_ids: Column, column_ids: Column
    ) -> DataFrame:
        exploded = members.withColumn("row", explode(row_ids)).withColumn(
            "col", explode(column_ids)
        )
        return exploded.selectExpr("leader", "row * columns + col AS tile", "doc_id")

    unmatched_tiles = assign_tiles(
        grid_members.filter("stray"),
        _assigned_block_ids("rows"),
        _all_block_ids("columns"),
    )
    return unmatched_tiles.union(
        assign_tiles(
            grid_members, _all_block_ids("rows"), _assigned_block_ids("columns")
        )
    )


def _blocks_needed(similarity: SimilarityConfig, among: str = "true") -> Column:
    by_members = expr(f"count_if({among})") / similarity.block_members
    by_shingles = expr(f"sum(IF({among}, n_shingles, 0))") / similarity.block_shingles
    return ceil(greatest(by_members, by_shingles))


def _assigned_block_ids(block_count_col: str) -> Column:
    return array(hash_partition_id("doc_id", col(block_count_col)))


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0), col(block_count_col) - 1)


def _verified_links(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tile_shingles = tiles.select("leader", "tile", "doc_id").join(sets, "doc_id")
    return tile_shingles.groupBy("leader", "tile").applyInArrow(
        lambda tile: _find_tile_edges(tile, similarity.min_percent),
        "doc_id long, component long",
    )


def _find_tile_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Link each member to the minimum doc_id of its connected component within this tile."""
    doc_ids = tile["doc_id"].to_numpy()
    data, offsets = byte_view(tile["shingles"].combine_chunks())
    sizes = np.diff(offsets) // 8
    overlap = _count_shared_shingles(data.view(np.uint64), sizes)
    adjacency = 100 * overlap >= min_percent * (sizes[:, None] + sizes - overlap)
    labels = doc_ids
    while not np.array_equal(
        new_labels := _propagate_min_labels(adjacency, labels), labels
    ):
        labels = new_labels
    changed = labels != doc_ids
    return pa.table({"doc_id": doc_ids[changed], "component": labels[changed]})


def _propagate_min_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.minimum(labels, np.where(adjacency, labels, labels.max()).min(axis=1))


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets, skipping shingles that occur only once."""
    order = np.argsort(shingles)
    counts = np.diff(run_offsets(shingles[order]))
    set_ids = offsets_to_group_ids(sizes_to_offsets(sizes))[
        order[np.repeat(counts > 1, counts)]
    ]
    offsets = sizes_to_offsets(counts[counts > 1])
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, len(offsets) - 1, _COLUMN_BATCH_SIZE):
        batch_offsets = offsets[start : start + _COLUMN_BATCH_SIZE + 1]
        incidence = np.zeros((len(sizes), len(batch_offsets) - 1), np.float32)
        incidence[
            set_ids[batch_offsets[0] : batch_offsets[-1]],
            offsets_to_group_ids(batch_offsets),
        ] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
