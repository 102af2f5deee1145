"""Near-duplicate detection with BagMinHash signatures, LSH banding and exact verification.

Two texts share an *edge* if the weighted Jaccard similarity of their bags of word shingles is at
least the threshold. A *cluster* is a connected component of that graph, identified by ``class_id``.

1. A single scan computes signatures and hashes their bands to buckets. Exact duplicates are
   connected to their first document directly and skip verification.
2. Texts that share a bucket go to the same candidate *pool*, which groups buckets that have a
   common member.
3. Each pool is partitioned into *blocks* of bounded size. A task computes exact overlaps within a
   *tile* of one or two blocks and emits one edge per text, so pairs are never materialized as rows.
4. The connected components of the edges form the clusters.

Comparing all block pairs in a *skewed* pool would be quadratic. Its texts are first compared only
with the pool's most typical member (the *hub*) and two random samples, which merges a large group
of duplicates into one cluster. Only cross-cluster edges can then be missing. A text can have one
only if enough of its shingles occur in other clusters, which prunes texts that merely share a
passage. The few remaining candidates are compared block by block, so no cap is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrays import MEBIBYTE, RaggedArray, map_texts, random_bits
from sensorlake.llm.bags import ShingleBags, bag_min_hash, pairwise_intersection_sizes
from sensorlake.llm.columns import ColumnNamespace, text_or_empty
from sensorlake.operators.identity import find_connected_components
from sensorlake.operators.joins import broadcast_if_small
from sensorlake.session import materialize, shuffle_partitions

_CHUNK_BYTES = 2 * MEBIBYTE
_TEXTS_PER_BLOCK = 1024
_EPSILON = 1e-9

# Composite key of doc_id and text hash, which identifies a text even when doc_id is not unique.
_TEXT_KEY_COLUMNS = ["doc_id", "variant"]


@dataclass(frozen=True)
class DedupConfig:
    """Similarity and partitioning settings for near-duplicate detection.

    With the defaults, the LSH false negative rate is 1 in 20,000 for a pair at the threshold and 1
    in five billion at 0.9. A block holds about ``block_shingles`` shingles, and a pool with more
    than ``crowded_blocks`` blocks is treated as skewed. Neither setting affects recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    block_shingles: int = 2**19
    crowded_blocks: int = 8


def cluster_near_duplicates(
    documents: DataFrame, matching: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return one row per document: ``doc_id`` and ``class_id``, the smallest doc_id in its cluster.

    Matching ignores case and whitespace differences. A text shorter than a shingle matches only
    texts with the same words, so all null, empty and blank texts form one cluster. Rows that share
    a doc_id count as one document, and rows with a null doc_id are dropped. Other columns are
    ignored.
    """
    sketches = _compute_sketches(documents, matching)
    clusters = _compute_clusters(documents, sketches, matching)
    return _with_class_id(sketches.select("doc_id").distinct(), clusters)


def drop_near_duplicates(
    documents: DataFrame, matching: DedupConfig = DedupConfig()
) -> DataFrame:
    """Deduplicate ``documents``, keeping the row with the smallest doc_id per cluster unchanged.

    Ties on doc_id are broken by the smallest text. Rows with a null doc_id are always kept.
    """
    sketches = _compute_sketches(documents, matching)
    duplicate_ids = _compute_clusters(documents, sketches, matching).select("doc_id")
    namespace = ColumnNamespace(
        documents, doc_id=F.col("doc_id"), text=text_or_empty("text")
    )
    deduped = namespace.rows.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    if not sketches.groupBy("doc_id").count().where("count > 1").isEmpty():
        first_row = F.min_by(F.struct("*"), "text").alias("row")
        unique_by_id = (
            deduped.where("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(first_row)
            .select("row.*")
        )
        deduped = deduped.where("doc_id IS NULL").union(unique_by_id)
    return namespace.result(deduped)


def _prepare_texts(documents: DataFrame) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return texts.where("doc_id IS NOT NULL").withColumn("variant", F.xxhash64("text"))


def _compute_sketches(documents: DataFrame, matching: DedupConfig) -> DataFrame:
    """Compute each row's shingle count and its LSH bucket in each band."""
    sketch_chunk = partial(_sketch_chunk, matching=matching)
    sketch = map_texts(
        sketch_chunk, "text", "size long, buckets array<long>", _CHUNK_BYTES
    )
    sketches = _prepare_texts(documents).select(
        *_TEXT_KEY_COLUMNS, sketch.alias("sketch")
    )
    return materialize(sketches.select(*_TEXT_KEY_COLUMNS, "sketch.*"))


def _sketch_chunk(texts: pa.Array, matching: DedupConfig) -> pa.Array:
    bags = ShingleBags.of(texts, matching.shingle_words)
    num_hashes = matching.bands * matching.band_rows
    hashes = random_bits(
        bag_min_hash(bags, num_hashes).astype(np.uint64), np.arange(num_hashes)
    )
    buckets = hashes.reshape(-1, matching.band_rows).sum(axis=1).view(np.int64)
    buckets_by_text = RaggedArray(buckets, np.arange(len(texts) + 1) * matching.bands)
    return pa.StructArray.from_arrays(
        [bags.sizes, buckets_by_text.to_arrow()], ["size", "buckets"]
    )


def _compute_clusters(
    documents: DataFrame, sketches: DataFrame, matching: DedupConfig
) -> DataFrame:
    """Return doc_id and class_id for all documents except each cluster's smallest doc_id."""
    unique_sketches, exact_edges = _split_exact_duplicates(sketches)
    members = _assign_candidate_pools(unique_sketches)
    candidate_keys = materialize(members.select(_TEXT_KEY_COLUMNS).distinct())
    texts = materialize(
        _prepare_texts(documents)
        .join(broadcast_if_small(candidate_keys), _TEXT_KEY_COLUMNS, "left_semi")
        .distinct()
    )

    hub = F.max(F.struct("typicality", *_TEXT_KEY_COLUMNS)).alias("hub")
    multi_block_pools = materialize(
        members.groupBy("pool")
        .agg(_required_block_count(F.lit(True), matching).alias("blocks"), hub)
        .where("blocks > 1")
    )
    with_block_counts = members.join(
        broadcast_if_small(multi_block_pools), "pool", "left"
    ).fillna({"blocks": 1})
    is_skewed = F.col("blocks") > matching.crowded_blocks
    tiles = _build_paired_tiles(
        with_block_counts.where(~is_skewed), _hash_to_block("blocks"), F.col("blocks")
    )
    if multi_block_pools.where(is_skewed).isEmpty():
        return _connected_components(
            exact_edges.union(_verify_candidates(tiles, texts, matching))
        )

    skewed_members = with_block_counts.where(is_skewed)
    tiles = tiles.union(_build_sampled_tiles(skewed_members))
    clusters = _connected_components(
        exact_edges.union(_verify_candidates(tiles, texts, matching))
    )
    candidates = _find_cross_cluster_candidates(
        _with_class_id(skewed_members, clusters), texts, matching
    )
    if candidates.isEmpty():
        return clusters
    return _connected_components(
        clusters.union(
            _verify_candidates(
                _build_cross_cluster_tiles(candidates, matching), texts, matching
            )
        )
    )


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of each distinct text's first document, and edges to it from duplicates."""
    with_signatures = sketches.withColumn("signature", F.xxhash64("buckets"))
    duplicate_groups = materialize(
        with_signatures.groupBy("variant", "signature")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("last > first")
    )
    joined = with_signatures.join(
        broadcast_if_small(duplicate_groups), ["variant", "signature"], "left"
    )
    exact_edges = joined.where("doc_id > first").select("doc_id", "first")
    return joined.where("doc_id = coalesce(first, doc_id)"), exact_edges


def _assign_candidate_pools(unique_sketches: DataFrame) -> DataFrame:
    """Return one row per pool and text, with ``typicality`` as the sum of its bucket sizes there.

    A bucket's pivot is its smallest doc_id, and its pool is the smallest doc_id that shares any
    bucket with that pivot. The many buckets of a group of duplicates therefore mostly map to one
    pool, and each text is compared about once.
    """
    bucket_entries = unique_sketches.select(
        *_TEXT_KEY_COLUMNS, "size", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        bucket_entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("texts"))
        .where("texts > 1")
    )
    text_pivots = materialize(
        bucket_entries.join(broadcast_if_small(shared_buckets), "bucket")
        .groupBy(*_TEXT_KEY_COLUMNS, "size", "pivot")
        .agg(F.sum("texts").alias("texts"))
    )
    pools = materialize(
        text_pivots.groupBy("doc_id").agg(F.min("pivot")).toDF("pivot", "pool")
    )
    return materialize(
        text_pivots.join(broadcast_if_small(pools), "pivot")
        .groupBy("pool", *_TEXT_KEY_COLUMNS, "size")
        .agg(F.sum("texts").alias("typicality"))
    )


def _required_block_count(condition: Column, matching: DedupConfig) -> Column:
    """Count the blocks needed for a group's texts matching ``condition``, by size and number."""
    block_fraction = F.greatest(
        F.col("size") / matching.block_shingles, F.lit(1 / _TEXTS_PER_BLOCK)
    )
    return F.ceil(
        F.sum(F.when(condition, F.least(block_fraction, F.lit(1.0))).otherwise(0.0))
    )


def _hash_to_block(block_count_col: str, deal: int = 0) -> Column:
    return F.pmod(F.xxhash64(*_TEXT_KEY_COLUMNS, F.lit(deal)), F.col(block_count_col))


def _build_paired_tiles(
    members: DataFrame, block: Column, partners: Column
) -> DataFrame:
    """Replicate each text to the tiles that pair its block with the first ``partners`` blocks."""
    partner = F.explode(F.sequence(F.lit(0), partners - 1)).alias("partner")
    return members.select(
        "pool", *_TEXT_KEY_COLUMNS, block.alias("block"), partner
    ).select(
        *_TEXT_KEY_COLUMNS,
        "pool",
        F.least("block", "partner"),
        F.greatest("block", "partner")
    )


def _build_sampled_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each pool under two salts, replicating its hub to every block of the first."""
    is_hub = F.struct(*_TEXT_KEY_COLUMNS) == F.struct("hub.doc_id", "hub.variant")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    first_round_block = F.explode(
        F.when(is_hub, all_blocks).otherwise(F.array(_hash_to_block("blocks")))
    )
    return members.select(
        *_TEXT_KEY_COLUMNS, "pool", F.lit(0), first_round_block
    ).union(
        members.select(
            *_TEXT_KEY_COLUMNS, "pool", F.lit(1), _hash_to_block("blocks", deal=1)
        )
    )


def _find_cross_cluster_candidates(
    members: DataFrame, texts: DataFrame, matching: DedupConfig
) -> DataFrame:
    """Return the members that share enough shingles with other clusters to possibly match one."""
    members = materialize(
        members.select("pool", *_TEXT_KEY_COLUMNS, "size", "class_id")
    )
    spans_clusters = F.min("class_id") < F.max("class_id")
    multi_cluster_pools = materialize(
        members.groupBy("pool").agg(spans_clusters.alias("mixed")).where("mixed")
    )
    members = members.join(broadcast_if_small(multi_cluster_pools), "pool", "left_semi")
    if multi_cluster_pools.isEmpty():
        return members

    def extract_shingles(chunk: pa.Array) -> pa.Array:
        shingle_sets = ShingleBags.of(chunk, matching.shingle_words).as_sets()
        return RaggedArray(
            shingle_sets.values.view(np.int64), shingle_sets.offsets
        ).to_arrow()

    shingle = F.explode_outer(
        map_texts(extract_shingles, "text", "array<long>", _CHUNK_BYTES)
    )
    clustered_texts = texts.join(
        broadcast_if_small(materialize(members.drop("pool").distinct())),
        _TEXT_KEY_COLUMNS,
    )
    text_shingles = clustered_texts.select(
        *_TEXT_KEY_COLUMNS, "size", "class_id", shingle.alias("element")
    )
    shared_shingles = materialize(
        text_shingles.groupBy("element")
        .agg(spans_clusters.alias("mixed"))
        .where("mixed")
    )
    candidates = materialize(
        text_shingles.join(broadcast_if_small(shared_shingles), "element", "left_semi")
        .groupBy(*_TEXT_KEY_COLUMNS, "size")
        .count()
        .where(F.col("count") >= matching.threshold * F.col("size") - _EPSILON)
    )
    return members.join(broadcast_if_small(candidates), _TEXT_KEY_COLUMNS, "left_semi")


def _build_cross_cluster_tiles(
    candidates: DataFrame, matching: DedupConfig
) -> DataFrame:
    """Build tiles for all block pairs in a pool, skipping pairs within its largest cluster."""
    largest_clusters = materialize(
        candidates.groupBy("pool", "class_id")
        .count()
        .groupBy("pool")
        .agg(F.max(F.struct("count", "class_id")).class_id.alias("largest"))
    )
    members = candidates.join(broadcast_if_small(largest_clusters), "pool")
    in_largest = F.col("class_id") == F.col("largest")
    block_counts = materialize(
        members.groupBy("pool")
        .agg(
            _required_block_count(in_largest, matching),
            _required_block_count(~in_largest, matching),
        )
        .toDF("pool", "inner", "outer")
        .where(F.col("outer") > 0)
    )
    return _build_paired_tiles(
        members.join(broadcast_if_small(block_counts), "pool"),
        block=F.when(in_largest, F.col("outer") + _hash_to_block("inner")).otherwise(
            _hash_to_block("outer")
        ),
        partners=F.col("outer") + F.when(in_largest, 0).otherwise(F.col("inner")),
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, matching: DedupConfig
) -> DataFrame:
    """Return an edge from each text to the smallest doc_id it is connected to within its tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        bags = ShingleBags.of(tile["text"].combine_chunks(), matching.shingle_words)
        ids = tile["doc_id"].to_numpy()
        root_ids = ids[_label_bag_components(bags, matching.threshold)]
        return pa.table({"high": ids[ids > root_ids], "low": root_ids[ids > root_ids]})

    tile_keys = ("pool", "first_block", "second_block")
    tile_texts = texts.join(
        broadcast_if_small(materialize(tiles.toDF(*_TEXT_KEY_COLUMNS, *tile_keys))),
        _TEXT_KEY_COLUMNS,
    )
    repartitioned = tile_texts.repartition(
        shuffle_partitions(texts.sparkSession), *tile_keys
    )
    return repartitioned.groupBy(*tile_keys).applyInArrow(
        find_edges, "high long, low long"
    )


def _label_bag_components(bags: ShingleBags, threshold: float) -> np.ndarray:
    """Label each bag with the smallest index in its connected component."""
    intersection_sizes = pairwise_intersection_sizes(bags.as_sets())
    sizes = bags.sizes
    labels = np.arange(len(sizes))
    unvisited = np.arange(len(sizes))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            node = frontier.pop()
            overlap = intersection_sizes[node, unvisited]
            is_similar = (
                overlap
                >= threshold * (sizes[node] + sizes[unvisited] - overlap) - _EPSILON
            )
            frontier += unvisited[is_similar].tolist()
            labels[unvisited[is_similar]] = root
            unvisited = unvisited[~is_similar]
    return labels


def _connected_components(edges: DataFrame) -> DataFrame:
    return find_connected_components(edges.toDF("high", "low")).toDF(
        "doc_id", "class_id"
    )


def _with_class_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(clusters), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))
