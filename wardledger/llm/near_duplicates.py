"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Exact duplicates are collapsed into one `node` id per distinct text.
2. Nodes whose signatures match in a band share an LSH bucket. Buckets with the same minimum node
   (the `leader`) form one candidate group, so a text is shuffled once per group, not once per band.
3. Each group is verified in tiles of bounded size. A tile emits at most one edge per text, and
   candidate pairs are never materialized as rows. The connected components are the clusters.
4. A group too large for one tile is first split into parts that each include the leader, which
   merges near duplicates of one text at linear cost. The remaining clusters are then resolved
   exactly. Each text's overlap with all other clusters combined bounds its pairwise similarity,
   which also prunes boilerplate-only matches at linear cost. Only the remaining candidates are
   compared, tile by tile.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    flatten,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from wardledger.llm.executors import map_texts, matrix_to_list_array, text_or_empty
from wardledger.llm.probminhash import ROUNDING_TOLERANCE, Shingles, merge_clusters
from wardledger.operators.components import connected_components
from wardledger.operators.joins import join_skewed, prevent_broadcast
from wardledger.workspace import checkpoint

# Each text counts as at least this many bytes, which also bounds the number of texts per tile.
_MIN_TEXT_SIZE = 2048
# Parts of an oversized group are smaller than a tile by this factor, to increase parallelism.
_PARTS_PER_TILE = 8
# A group member's stratum is the sum of its bit flags.
_HIGH_SHARE, _IN_LARGEST_CLASS, _STRATA = 1, 2, 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands: with the
    defaults, 1 in 20,000 at 0.8 and 1 in 2 million at 0.85. `tile_bytes` is the approximate amount
    of text that a task verifies at once; it does not affect which texts match.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    tile_bytes: int = 1 << 20


DEFAULT_SIMILARITY = SimilarityConfig()


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the minimum id in its connected component.

    Two texts match if the exact probability Jaccard similarity of their full shingle sets is at
    least the threshold. Null, empty and blank texts form one cluster. A text shorter than a shingle
    only matches texts with the same words. Clustering depends on the text alone, so rows with
    duplicate or null ids are preserved; `class_id` is null if every id in the cluster is null.
    Other columns are ignored.
    """
    rows = _with_dedup_keys(docs.select("doc_id", "text"))
    clustered_texts = _cluster_texts(rows, similarity)
    cluster_ids = clustered_texts.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    cluster_by_digest = join_skewed(
        clustered_texts.select("digest", "root"), cluster_ids, ["root"]
    ).drop("root")
    return join_skewed(
        rows.select("doc_id", "digest"), cluster_by_digest, ["digest"]
    ).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the minimum id and preserving all columns."""
    rows = _with_dedup_keys(docs)
    representatives = (
        _cluster_texts(rows, similarity)
        .groupBy("root")
        .agg(_min_doc_key().alias("key"))
    )
    return _select_rows_by_key(
        rows.select("key", "row"), representatives.select("key")
    ).select("row.*")


def _with_dedup_keys(docs: DataFrame) -> DataFrame:
    """Wrap each document in a `row` struct and add its text `digest` and a digest-plus-id `key`."""
    rows = docs.select(
        struct("*").alias("row"), "doc_id", text_or_empty("text").alias("text")
    )
    doc_id_bytes = coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    return rows.withColumn("digest", unhex(md5("text"))).withColumn(
        "key", concat("digest", doc_id_bytes)
    )


def _min_doc_key() -> Column:
    return F.min(struct(col("doc_id").isNull(), "doc_id", "key"))["key"]


def _select_rows_by_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per key in `keys`. Duplicates are combined map-side to avoid hot keys."""
    return rows.dropDuplicates(["key"]).join(keys, "key")


def _cluster_texts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's `digest`, minimum `doc_id` with its `key`, and cluster `root`."""
    sketches = checkpoint(_sketch_texts(rows, similarity))
    members = checkpoint(_find_candidate_groups(sketches))
    candidate_keys = sketches.select("node", "key").join(
        members.select("node").distinct(), "node"
    )
    bodies = checkpoint(
        _select_rows_by_key(rows.select("key", "text"), candidate_keys).drop("key")
    )

    components = connected_components(
        _verify(_parts(members, similarity), bodies, similarity)
    )
    oversized_groups = members.filter(col("group_size") > similarity.tile_bytes)
    if not oversized_groups.isEmpty():
        unresolved_groups = checkpoint(
            _filter_multi_cluster_groups(_with_root(oversized_groups, components))
        )
        candidates = checkpoint(
            _prune_candidates(unresolved_groups, bodies, similarity)
        )
        if not candidates.isEmpty():
            cross_cluster_edges = _verify(
                _build_cross_cluster_tiles(candidates, similarity), bodies, similarity
            )
            components = connected_components(
                components.unionByName(cross_cluster_edges)
            )
    return _with_root(sketches.select("node", "digest", "doc_id", "key"), components)


def _sketch_texts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_lsh_buckets(texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, similarity.shingle_words)
        return matrix_to_list_array(
            shingles.band_keys(similarity.bands, similarity.rows)
        )

    sketches = rows.select(
        "digest",
        "doc_id",
        "key",
        greatest(octet_length("text"), lit(_MIN_TEXT_SIZE)).alias("size"),
        map_texts(rows, "text", compute_lsh_buckets, "array<long>").alias("buckets"),
    )
    return (
        sketches.groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            _min_doc_key().alias("key"),
            first("size").alias("size"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return `leader`, `node`, `size` and `group_size` for nodes that share an LSH bucket."""
    bucket_entries = sketches.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("nodes"))
        .filter("nodes > 1")
        .drop("nodes")
    )
    members = (
        join_skewed(bucket_entries, prevent_broadcast(shared_buckets), ["bucket"])
        .drop("bucket")
        .distinct()
    )
    members = checkpoint(members)
    group_sizes = members.groupBy("leader").agg(F.sum("size").alias("group_size"))
    return join_skewed(members, prevent_broadcast(group_sizes), ["leader"])


def _with_root(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_skewed(nodes, prevent_broadcast(components), ["node"], "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _parts(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign one tile per small group; hash-partition large groups with the leader in each part."""
    num_tiles = col("group_size") / similarity.tile_bytes
    num_parts = when(num_tiles > 1, ceil(num_tiles * _PARTS_PER_TILE)).otherwise(1)
    tile_key = struct(
        "leader", pmod(xxhash64("leader", "node"), num_parts).alias("part")
    )
    assignments = members.select(
        tile_key.alias("tile"), explode(array("node", "leader")).alias("node")
    )
    return assignments.distinct().withColumn("root", col("node"))


def _verify(
    tiles: DataFrame, bodies: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between the clusters (`root`) of similar nodes within each `tile`."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles = Shingles.of(tile["text"].combine_chunks(), similarity.shingle_words)
        old_roots = tile["root"].to_numpy()
        new_roots = merge_clusters(shingles, old_roots, similarity.threshold)
        changed_indices = np.unique(old_roots, return_index=True)[1]
        changed_indices = changed_indices[
            old_roots[changed_indices] != new_roots[changed_indices]
        ]
        return pa.table(
            {"node": old_roots[changed_indices], "root": new_roots[changed_indices]}
        )

    return (
        join_skewed(tiles, prevent_broadcast(bodies), ["node"])
        .select("tile", "root", "text")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "node long, root long")
    )


def _filter_multi_cluster_groups(members: DataFrame) -> DataFrame:
    """Keep the members of groups that span more than one cluster."""
    return join_skewed(
        members,
        prevent_broadcast(_find_multi_cluster_keys(members, "leader")),
        ["leader"],
    )


def _find_multi_cluster_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur in more than one cluster."""
    flagged_keys = rows.groupBy(key).agg((F.min("root") < F.max("root")).alias("mixed"))
    return flagged_keys.filter("mixed").select(key)


def _prune_candidates(
    members: DataFrame, bodies: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that could still match another cluster, and add their `share`.

    A text's similarity to another is at most the weight of their common shingles. Its `share`, the
    total weight of its shingles that also occur in other clusters, must therefore meet the threshold.
    """

    def extract_weighted_shingles(texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, similarity.shingle_words)
        columns = [shingles.keys.view(np.int64), shingles.weights]
        entries = pa.StructArray.from_arrays(columns, ["shingle", "weight"])
        return pa.LargeListArray.from_arrays(shingles.offsets, entries)

    texts = bodies.join(
        prevent_broadcast(members.select("node", "root").distinct()), "node"
    )
    entries = map_texts(
        texts,
        "text",
        extract_weighted_shingles,
        "array<struct<shingle: long, weight: double>>",
    )
    shingles = texts.select("node", "root", inline_outer(entries))
    candidates = (
        join_skewed(
            shingles.drop("root"),
            prevent_broadcast(_find_multi_cluster_keys(shingles, "shingle")),
            ["shingle"],
        )
        .groupBy("node")
        .agg(F.sum("weight").alias("share"))
        .filter(col("share") >= similarity.threshold - ROUNDING_TOLERANCE)
    )
    return join_skewed(members, prevent_broadcast(candidates), ["node"])


def _build_cross_cluster_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles covering every pair of group members that could merge two clusters.

    Each stratum of a group is hash-partitioned into blocks, and a tile is a pair of blocks. Pairs
    within the largest cluster are skipped, as are pairs of low-share members, because every edge
    has at least one high-share endpoint.
    """
    cluster_sizes = members.groupBy("leader", "root").agg(F.sum("size").alias("size"))
    largest_root = F.max(struct("size", "root"))["root"].alias("largest")
    members = join_skewed(
        members,
        prevent_broadcast(cluster_sizes.groupBy("leader").agg(largest_root)),
        ["leader"],
    )
    has_high_share = _may_be_similar(col("share"), col("share"), similarity).cast(
        "long"
    )
    in_largest_cluster = (col("root") == col("largest")).cast("long")
    members = members.withColumn(
        "stratum", has_high_share * _HIGH_SHARE + in_largest_cluster * _IN_LARGEST_CLASS
    )

    layout = prevent_broadcast(_stratum_layout(members, similarity))
    block_id = pmod(xxhash64("node"), col("blocks")) * _STRATA + col("stratum")
    partner_blocks = transform(
        "partners",
        lambda partner: sequence(
            partner.stratum, partner.blocks * _STRATA - 1, lit(_STRATA)
        ),
    )
    block_pairs = join_skewed(members, layout, ["leader", "stratum"]).select(
        "leader",
        "node",
        "root",
        block_id.alias("own"),
        explode(flatten(partner_blocks)).alias("partner"),
    )
    tile_key = struct("leader", least("own", "partner"), greatest("own", "partner"))
    return block_pairs.select(tile_key.alias("tile"), "node", "root")


def _stratum_layout(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the number of `blocks` and the `partners` to compare for each `leader` and `stratum`."""
    strata = members.groupBy("leader", "stratum").agg(
        F.max("share").alias("share"),
        ceil(F.sum("size") / similarity.tile_bytes).alias("blocks"),
    )

    def should_compare(other: Column) -> Column:
        may_span_clusters = least("stratum", other.stratum) < _IN_LARGEST_CLASS
        return may_span_clusters & _may_be_similar(
            col("share"), other.share, similarity
        )

    return (
        strata.groupBy("leader")
        .agg(collect_list(struct("stratum", "share", "blocks")).alias("strata"))
        .select("leader", "strata", inline("strata"))
        .select(
            "leader",
            "stratum",
            "blocks",
            F.filter("strata", should_compare).alias("partners"),
        )
    )


def _may_be_similar(
    share: Column, other_share: Column, similarity: SimilarityConfig
) -> Column:
    """Check whether two texts can meet the threshold, given upper bounds on their shared weight."""
    return (
        1 / (1 / share + 1 / other_share - 1)
        >= similarity.threshold - ROUNDING_TOLERANCE
    )
