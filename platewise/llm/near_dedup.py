"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Nodes whose signatures match in a band share a bucket.
3. Candidate edges within each bucket are verified against the full sets of 64-bit shingle hashes.
   Only the candidates' sets are shuffled; see ``neighbourhoods``.
4. The verified edges, emitted as stars and spanning trees, are merged into connected components.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm import superminhash
from platewise.llm.arrays import to_list_array, sizes_to_offsets, matrix_to_list_array
from platewise.llm.components import connected_components
from platewise.llm.documents import (
    KEY_TYPE,
    document_key,
    join_annotations,
    deduplicate_by_key,
)
from platewise.llm.neighbourhoods import assign_centres, build_spanning_trees
from platewise.llm.similarity import SimilarityConfig
from platewise.llm.tasks import map_texts
from platewise.sources.scratch import stage, staged


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc`` key, shingle set size and ``digest``, and LSH ``buckets``."""
    length = similarity.signature_length

    def hash_batch(batch: pa.RecordBatch) -> dict:
        shingles, sizes = superminhash.compute_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        signatures = superminhash.compute_signatures(shingles, sizes, length)
        shingle_sets = np.split(shingles, sizes_to_offsets(sizes)[1:-1])
        return {
            "doc": batch["doc"],
            "n_shingles": sizes,
            "digest": [
                xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets
            ],
            "buckets": matrix_to_list_array(
                superminhash.compute_band_hashes(signatures, similarity.band_size)
            ),
        }

    schema = f"doc {KEY_TYPE}, n_shingles long, digest binary, buckets array<long>"
    return map_texts(docs.select(document_key(), "text"), hash_batch, schema)


@staged
def _find_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc`` and ``centres`` for each ``node`` sharing enough buckets to be a candidate."""
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    centres = assign_centres(memberships, similarity.agreeing_bands)
    return centres.join(nodes.select("node", "doc"), "node")


def _with_shingles(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidates with their ``shingles``, recomputed from one text per node."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingles, sizes = superminhash.compute_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        shingle_sets = to_list_array(shingles.view(np.int64), sizes_to_offsets(sizes))
        return {
            "node": batch["node"],
            "centres": batch["centres"],
            "shingles": shingle_sets,
        }

    annotated, annotation = join_annotations(
        docs.select("doc_id", "text"), candidates, "inner"
    )
    texts = annotated.select(
        annotation["node"].alias("node"), annotation["centres"].alias("centres"), "text"
    )
    schema = "node long, centres array<long>, shingles array<long>"
    return map_texts(texts.distinct(), shingle_batch, schema)


@staged
def _build_spanning_trees(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    shingle_sets = stage(
        _with_shingles(docs, _find_candidates(nodes, similarity), similarity)
    )
    return build_spanning_trees(shingle_sets, similarity)


@staged
def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles`` and the ``first`` document in its group."""
    signatures = stage(_compute_signatures(docs, similarity))
    agg_exprs = F.min("doc").alias("doc"), F.any_value("buckets").alias("buckets")
    nodes = stage(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(*agg_exprs, F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    group_members = stage(
        nodes.join(
            connected_components(_build_spanning_trees(docs, nodes, similarity)),
            "node",
            "left",
        )
        .filter(F.col("label").isNotNull() | (F.col("copies") > 1))
        .select("digest", "doc", F.coalesce("label", "node").alias("group"))
    )
    first_docs = stage(group_members.groupBy("group").agg(F.min("doc").alias("first")))
    first_by_digest = group_members.join(first_docs, "group").select("digest", "first")
    return signatures.join(first_by_digest, "digest", "left").select(
        "doc", "n_shingles", F.coalesce("first", "doc").alias("first")
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle yields a single shingle. Null texts and texts without words never match anything.

    ``component_id`` is the lowest id in the connected component, or null if none of its documents
    has an id. ``kept`` is true for the group's first document, including all its duplicate rows.
    """
    return _assign_groups(docs, similarity).select(
        "doc.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("doc") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row for the first document in each of the ``near_duplicate_groups``."""
    groups = _assign_groups(docs, similarity)
    is_first = F.col("doc") == F.col("first")
    first_docs, _ = join_annotations(
        docs, stage(groups.filter(~is_first).select("doc").distinct()), "left_anti"
    )
    return deduplicate_by_key(
        first_docs,
        groups.filter(is_first).groupBy("doc").agg(F.count("*").alias("rows")),
    )
