"""Candidate verification within LSH buckets of any size, without enumerating all pairs.

1. The most central member of a bucket is its centre, and all buckets with the same centre form one
   neighbourhood.
2. Each member is compared with the centre, which connects a near-duplicate group in linear time.
3. Members that do not match the centre (``is_stray``) are compared with the other members in tiles,
   bounded-size pairs of blocks that emit spanning trees rather than matching pairs.
4. Neighbourhoods with many unmatched members, such as pages built from one template, would need too
   many tiles. These oversized neighbourhoods are rebucketed by their members' rarest shingles and
   processed once more. This is positional prefix filtering (Xiao, Wang, Lin and Yu, 2008), which is
   exact.

No match within a bucket is lost, regardless of bucket size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.arrays import list_sizes, parent_indices
from platewise.llm.components import union_find
from platewise.llm.grouping import filter_duplicate_keys
from platewise.llm.similarity import SimilarityConfig
from platewise.sources.scratch import stage

# Per-row overhead added to a node's shingle count, so blocks are bounded in rows as well as bytes.
_ROW_WEIGHT = 1024
# Tiling shuffles a set once per unmatched block. Above this limit, prefix filtering is cheaper.
_MAX_STRAY_BLOCKS = 8
_SHINGLES_PER_PRODUCT = 2048


def assign_centres(memberships: DataFrame, min_buckets: int = 1) -> DataFrame:
    """Return the ``centres`` of each node that shares at least ``min_buckets`` buckets.

    ``memberships`` has ``node`` and ``bucket`` columns. A node's centrality is the total size of
    its shared buckets.
    """
    node_window = Window.partitionBy("node")
    scored = filter_duplicate_keys(memberships, ["bucket"]).select(
        "node",
        "bucket",
        F.count("*").over(node_window).alias("buckets"),
        F.sum("occurrences").over(node_window).alias("centrality"),
    )
    members = stage(scored.filter(F.col("buckets") >= min_buckets))
    most_central = F.max(F.struct("centrality", "node"))["node"]
    with_centres = filter_duplicate_keys(members, ["bucket"], centre=most_central)
    return with_centres.groupBy("node").agg(F.collect_set("centre").alias("centres"))


def _get_neighbourhood_members(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each ``centre`` with its other members, flagging those that don't match as ``is_stray``."""
    centres = shingle_sets.filter(F.array_contains("centres", F.col("node"))).select(
        F.col("node").alias("centre"), F.col("shingles").alias("of_centre")
    )
    pairs = (
        shingle_sets.select("node", "shingles", F.explode("centres").alias("centre"))
        .filter(F.col("node") != F.col("centre"))
        .join(centres, "centre")
        .withColumn(
            "shared", F.size(F.array_intersect("shingles", "of_centre")).cast("long")
        )
    )
    is_match = similarity.links(
        F.col("shared"), F.size("shingles") + F.size("of_centre")
    )
    return pairs.select("centre", "node", "shingles", (~is_match).alias("is_stray"))


def _count_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Count the blocks of unmatched (``strays``) and matched (``others``) members per ``centre``.

    Centres with no unmatched members are omitted.
    """

    def count_blocks_where(condition: Column) -> Column:
        weight = F.when(condition, F.size("shingles") + _ROW_WEIGHT).otherwise(0)
        return F.ceil(F.sum(weight) / block_weight)

    is_unmatched = F.col("is_stray")
    counts = count_blocks_where(is_unmatched).alias("strays"), count_blocks_where(
        ~is_unmatched
    ).alias("others")
    return members.groupBy("centre").agg(*counts).filter(F.col("strays") > 0)


def _intersection_sizes(sets: pa.Array, query_indices: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each set in ``query_indices`` with every other set."""
    _, ids, freqs = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = freqs[ids] > 1
    rows = parent_indices(list_sizes(sets))[is_shared]
    chunks, columns = np.divmod(
        np.cumsum(freqs > 1)[ids[is_shared]] - 1, _SHINGLES_PER_PRODUCT
    )
    counts = np.zeros((len(query_indices), len(sets)), np.int64)
    for chunk in range(chunks.max(initial=-1) + 1):
        in_chunk = chunks == chunk
        incidence = np.zeros((len(sets), columns[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        counts += (incidence[query_indices] @ incidence.T).astype(np.int64)
    return counts


def _build_tile_trees(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    shingles = tile["shingles"].combine_chunks()
    is_unmatched = tile["is_stray"].to_numpy()
    sizes = list_sizes(shingles).astype(np.int64)
    unmatched = np.flatnonzero(is_unmatched)
    matches = similarity.links(
        _intersection_sizes(shingles, unmatched), sizes[unmatched, None] + sizes
    )
    # Index 0 is the centre, which represents all members that match it.
    node_ids = np.append(tile["centre"][0].as_py(), tile["node"].to_numpy()[unmatched])
    left, right = np.nonzero(matches)
    roots = node_ids[
        union_find(
            len(node_ids), left + 1, (is_unmatched.cumsum() * is_unmatched)[right]
        )
    ]
    return pa.table(
        {"node": node_ids[node_ids != roots], "root": roots[node_ids != roots]}
    )


def _build_unmatched_trees(
    members: DataFrame, block_counts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Hash members into blocks and compare each unmatched block with all in its neighbourhood."""
    is_unmatched = F.col("is_stray")
    n_unmatched = F.col("strays")
    n_matched = F.col("others")
    node_hash = F.xxhash64("node")
    block = F.when(is_unmatched, F.pmod(node_hash, n_unmatched)).otherwise(
        n_unmatched + F.pmod(node_hash, n_matched)
    )
    partners = F.sequence(
        F.lit(0), n_unmatched + F.when(is_unmatched, n_matched).otherwise(0) - 1
    )
    tile_key = ["centre", "low", "high"]
    return (
        members.join(block_counts, "centre")
        .withColumn("partner", F.explode(partners))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select(*members.columns, "low", "high")
        # The join partitions by centre, so a neighbourhood's tiles would otherwise share one task.
        .repartition(*tile_key)
        .groupBy(tile_key)
        .applyInArrow(
            lambda tile: _build_tile_trees(similarity, tile), "node long, root long"
        )
    )


def select_prefix_shingles(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Emit each ``node``'s prefix shingles as ``bucket`` rows, so that matching nodes share one.

    Shingles are ordered rarest first. At the first shingle two sets share, their overlap is bounded
    by the number either has remaining (``left``), and all earlier shingles are mismatches. A
    shingle is kept only if these bounds still allow a match with the best-case set containing it.
    """
    size, remaining = F.col("size"), F.col("left")
    exploded = shingle_sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS bucket"
    )
    by_frequency = Window.partitionBy("node").orderBy(F.desc("occurrences"), "bucket")
    prefixes = stage(
        filter_duplicate_keys(exploded, ["bucket"])
        .select(
            *exploded.columns,
            F.row_number().over(by_frequency).cast("long").alias("left")
        )
        .filter(similarity.links(remaining, size + remaining))
    )
    shared = filter_duplicate_keys(
        prefixes, ["bucket"], passed=F.min(size - remaining), smallest=F.min(size)
    )
    min_partner_size = F.greatest(remaining + F.col("passed"), "smallest")
    return shared.filter(similarity.links(remaining, size + min_partner_size)).select(
        "node", "bucket"
    )


def build_spanning_trees(
    shingle_sets: DataFrame, similarity: SimilarityConfig, thin_out: bool = True
) -> DataFrame:
    """Return an edge from each matched ``node`` to the ``root`` of every star or tree containing it.

    ``shingle_sets`` must be a staged table of each node's ``shingles`` and ``centres``. Oversized
    neighbourhoods are prefix-filtered if ``thin_out`` is set, and otherwise tiled like the rest.
    """
    members = stage(_get_neighbourhood_members(shingle_sets, similarity))
    star_edges = members.filter(~F.col("is_stray")).select(
        "node", F.col("centre").alias("root")
    )
    block_counts = stage(_count_blocks(members, similarity.block_weight))
    is_oversized = F.col("strays") > _MAX_STRAY_BLOCKS
    if not thin_out or block_counts.filter(is_oversized).isEmpty():
        return star_edges.union(
            _build_unmatched_trees(members, block_counts, similarity)
        )

    oversized_members = members.join(
        block_counts.filter(is_oversized), "centre"
    ).select("node")
    member_sets = stage(
        shingle_sets.select("node", "shingles").join(
            oversized_members, "node", "left_semi"
        )
    )
    rebucketed = stage(
        member_sets.join(
            assign_centres(stage(select_prefix_shingles(member_sets, similarity))),
            "node",
        )
    )
    first_pass_edges = star_edges.union(
        _build_unmatched_trees(members, block_counts.filter(~is_oversized), similarity)
    )
    return first_pass_edges.union(
        build_spanning_trees(rebucketed, similarity, thin_out=False)
    )
