"""Near-duplicate detection and clustering using a similarity self-join on word shingles.

1. Exact duplicates are collapsed into one row with a count.
2. Texts whose MinHash signatures match in a band share an LSH bucket. A similar pair shares several, so each text
   can skip its largest buckets, which is where boilerplate ends up.
3. Buckets with the same minimum member form a *bucket group* (the ``venue`` column). Each text is shuffled to a few
   groups instead of dozens of buckets, and a pair is compared only in the first group that contains both texts.
4. Within a group, MinHash values are compared incrementally. A candidate pair is pruned once its posterior
   probability of reaching the threshold falls below the tolerance, and the remaining pairs are verified exactly.

Large groups are split into tiles with bounded row and byte counts. Counting the links among m distinct near duplicates
takes m * m / 2 comparisons, but tiles distribute the work evenly and return only one row per member. Dropping near
duplicates needs no link counts and runs in O(m) time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitmetry.llm.common.batches import limit_batch_bytes
from pitmetry.llm.common.components import component_roots, connected_component_labels
from pitmetry.llm.common.ragged import lengths_to_offsets, pack_lists
from pitmetry.llm.common.rows import (
    ROW_KEY,
    row_id_to_doc_id,
    with_row_key,
    row_key,
    unique_column_name,
)
from pitmetry.llm.common.scratch import SaveFn, scratch_tables
from pitmetry.llm.common.text import iter_text_blocks
from pitmetry.llm.minhash import (
    EXTRA_BANDS,
    SimilarityConfig,
    exact_jaccard,
    pairwise_intersection_sizes,
    prune_candidate_pairs,
    compute_signatures,
)
from pitmetry.session import IntSetting, materialize

TILE_ROWS = IntSetting("spark.pitmetry.llm.tileRows", 768)
TILE_BYTES = IntSetting("spark.pitmetry.llm.tileBytes", 2 * 2**20)

_NODE_TYPE = "struct<row_id: long, row_hash: long>"
_SUMMARY_SCHEMA = f"node {_NODE_TYPE}, root {_NODE_TYPE}, links long"
_PAIR_BATCH_SIZE = 2**14


def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents (doc_id, text) by similarity, returning one row per document. Other columns are ignored.

    - ``class_id``: the minimum doc_id in the document's connected component;
    - ``n_links``: the number of other documents it is linked to, including exact duplicates;
    - ``copy_of``: the minimum doc_id with identical text.

    A text that is null or has no words forms a singleton cluster with no links. Duplicate rows count as exact
    duplicates, and null ids sort last. Texts are never truncated, the threshold is inclusive, and empty input returns
    an empty result.
    """
    with scratch_tables(docs.sparkSession) as save:
        sketches = save(_compute_sketches(docs, similarity))
        texts = save(_distinct_texts(sketches))
        tile_summaries = save(
            _verify_tiles(
                _assign_all_tiles(_build_bucket_members(docs, texts, save)),
                similarity,
                _VerifiedPairs.summary,
                _SUMMARY_SCHEMA,
            )
        )
        roots = component_roots(save(_extract_edges(tile_summaries)), save)
        link_counts = tile_summaries.groupBy("node").agg(F.sum("links").alias("links"))
        text_clusters = (
            texts.join(link_counts, "node", "left")
            .join(roots, "node", "left")
            .withColumnRenamed("node", "first")
        )
        return materialize(
            sketches.join(text_clusters, "digest", "left").select(
                row_id_to_doc_id(F.col("node.row_id")).alias("doc_id"),
                row_id_to_doc_id(F.coalesce("root", "first", "node")["row_id"]).alias(
                    "class_id"
                ),
                (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                    "n_links"
                ),
                row_id_to_doc_id(F.coalesce("first", "node")["row_id"]).alias(
                    "copy_of"
                ),
            )
        )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair of distinct texts once, as ``doc_id``, the larger ``other_id`` and ``jaccard``.

    Each text is identified by its ``copy_of`` id from :func:`similarity_classes`. Prefer that function when clusters
    can be large, since the number of pairs is quadratic in cluster size.
    """
    with scratch_tables(docs.sparkSession) as save:
        texts = save(_distinct_texts(_compute_sketches(docs, similarity)))
        schema = f"node {_NODE_TYPE}, other {_NODE_TYPE}, jaccard double"
        pairs = materialize(
            _verify_tiles(
                _assign_all_tiles(_build_bucket_members(docs, texts, save)),
                similarity,
                _VerifiedPairs.pairs,
                schema,
            )
        )
    id_cols = row_id_to_doc_id(F.col("node.row_id")).alias("doc_id"), row_id_to_doc_id(
        F.col("other.row_id")
    ).alias("other_id")
    return pairs.select(*id_cols, "jaccard")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`similarity_classes` cluster, unchanged.

    Ties between rows with the same id and text are broken by sorting on the other columns cast to a string.
    """
    with scratch_tables(docs.sparkSession) as save:
        sketches = save(_compute_sketches(docs, similarity))
        texts = save(_distinct_texts(sketches))
        roots = _find_cluster_roots(
            save(_build_bucket_members(docs, texts, save)), similarity, save
        )
        canonical_nodes = texts.join(roots, "node", "left").select(
            "digest", F.coalesce("root", "node").alias("keeper")
        )
        duplicate_keys = materialize(
            sketches.join(canonical_nodes, "digest")
            .filter("node != keeper")
            .select("node.*")
        )
    docs, key_cols = with_row_key(docs)
    row_number_col = unique_column_name(docs, "copy")
    dedup_window = Window.partitionBy(key_cols).orderBy(
        F.expr("CAST(struct(* EXCEPT (text)) AS string)")
    )
    ranked_docs = docs.join(
        duplicate_keys.toDF(*key_cols), key_cols, "left_anti"
    ).withColumn(row_number_col, F.row_number().over(dedup_window))
    return ranked_docs.filter(F.col(row_number_col) == 1).drop(
        *key_cols, row_number_col
    )


def _find_cluster_roots(
    members: DataFrame, similarity: SimilarityConfig, save: SaveFn
) -> DataFrame:
    """Find cluster roots, skipping comparisons between texts already known to be connected.

    The first pass compares each slice of a bucket group only with itself and the group's representative (``host``),
    which connects almost all near duplicates. In multi-slice groups, a second pass compares the unmatched members,
    those still outside the representative's cluster, with every member of the group.
    """
    num_slices = F.col("slices")
    is_unmatched = F.col("is_stray")
    assigned_slices = F.when(F.col("is_host"), _index_sequence(num_slices)).otherwise(
        F.array(_slice_index(num_slices))
    )
    diagonal_tiles = members.withColumn("slice", F.explode(assigned_slices)).selectExpr(
        "*", "slice AS low", "slice AS high"
    )
    roots = component_roots(
        save(
            _extract_edges(
                _verify_tiles(
                    diagonal_tiles, similarity, _VerifiedPairs.summary, _SUMMARY_SCHEMA
                )
            )
        ),
        save,
    )
    if members.filter(num_slices > 1).isEmpty():
        return roots

    large_groups = (
        members.filter(num_slices > 1)
        .withColumn("node", F.struct(*ROW_KEY))
        .join(roots, "node", "left")
    )
    representative_roots = save(
        large_groups.filter("is_host").select(
            "venue", F.coalesce("root", "node").alias("host_root")
        )
    )
    large_groups = save(
        large_groups.join(representative_roots, "venue").withColumn(
            "is_stray", F.coalesce("root", "node") != F.col("host_root")
        )
    )
    unmatched_slice_counts = (
        large_groups.filter(is_unmatched)
        .groupBy("venue")
        .agg(_required_slice_count(large_groups).alias("stray_slices"))
    )
    num_unmatched_slices = F.col("stray_slices")
    slice_index = F.when(is_unmatched, _slice_index(num_unmatched_slices)).otherwise(
        num_unmatched_slices + _slice_index(num_slices)
    )
    tiles = _assign_tiles(
        large_groups.join(save(unmatched_slice_counts), "venue"),
        slice_index,
        num_unmatched_slices + F.when(is_unmatched, num_slices).otherwise(0),
    )
    extra_edges = save(
        _extract_edges(
            _verify_tiles(tiles, similarity, _VerifiedPairs.summary, _SUMMARY_SCHEMA)
        )
    )
    return (
        roots
        if extra_edges.isEmpty()
        else component_roots(save(roots.union(extra_edges).distinct()), save)
    )


def _extract_edges(tile_summaries: DataFrame) -> DataFrame:
    return tile_summaries.filter("node != root").select("node", "root").distinct()


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    num_bands = similarity.bands

    @F.arrow_udf("array<long>")
    def signature_udf(texts: pa.Array) -> pa.Array:
        signatures, has_signature = zip(
            *(
                compute_signatures(texts[rows], similarity.shingle_words, num_bands)
                for rows in iter_text_blocks(texts)
            )
        )
        return pack_lists(
            np.concatenate(signatures).ravel(),
            lengths_to_offsets(np.concatenate(has_signature) * num_bands),
        )

    limit_batch_bytes(docs.sparkSession)
    return docs.select(
        F.struct(*row_key()).alias("node"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("bytes"),
        signature_udf("text").alias("bands"),
    )


def _distinct_texts(sketches: DataFrame) -> DataFrame:
    shared_cols = (F.any_value(name).alias(name) for name in ("bytes", "bands"))
    texts = sketches.groupBy("digest").agg(
        F.min("node").alias("node"), F.count("*").alias("copies"), *shared_cols
    )
    return texts.filter(F.size("bands") > 0)


def _build_bucket_members(docs: DataFrame, texts: DataFrame, save: SaveFn) -> DataFrame:
    """Return one row per text and bucket group, with the text's preceding groups in ``earlier``."""
    texts = texts.withColumn("member", F.xxhash64("digest"))
    assignments = texts.join(_assign_buckets(texts, save), "member").select(
        "node.*", "member", "bytes", "copies", "bands", "visits"
    )
    # Duplicate rows share a row key, so deduplicate before exploding into bucket groups.
    row_number = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY))
    assigned_docs = (
        docs.select(*row_key(), "text")
        .join(save(assignments), ROW_KEY)
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return assigned_docs.select(
        "*", F.posexplode("visits").alias("earlier_visits", "visit")
    ).select(
        *ROW_KEY,
        *("text", "bytes", "copies", "bands", "visit.venue", "visit.slices"),
        (F.col("member") == F.col("visit.host")).alias("is_host"),
        F.slice("visits.venue", 1, F.col("earlier_visits")).alias("earlier"),
    )


def _assign_buckets(texts: DataFrame, save: SaveFn) -> DataFrame:
    """Return each candidate text's sorted bucket groups, with the slice count and representative of each group."""
    entries = texts.select(
        "member", "bytes", F.posexplode("bands").alias("band", "value")
    )
    entries = entries.select(
        "member", "bytes", F.xxhash64("band", "value").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("member").alias("venue")
    )
    # Materialize the counts first: AQE can only split the join on a skewed bucket once the aggregation has finished.
    buckets = save(buckets.filter("size > 1"))
    ranked_groups = F.sort_array(F.collect_list(F.struct("size", "bucket", "venue")))[
        "venue"
    ].alias("ranked")
    candidates = (
        entries.join(buckets, "bucket").groupBy("member", "bytes").agg(ranked_groups)
    )
    selected_groups = F.array_distinct(
        F.slice("ranked", 1, F.greatest(F.size("ranked") - EXTRA_BANDS, F.lit(0)))
    )
    memberships = save(
        candidates.select("member", "bytes", F.explode(selected_groups).alias("venue"))
    )

    agg_exprs = (
        F.count("*").alias("size"),
        _required_slice_count(memberships).alias("slices"),
        F.min("member").alias("host"),
    )
    group_stats = memberships.groupBy("venue").agg(*agg_exprs).filter("size > 1")
    sorted_groups = F.sort_array(F.collect_set(F.struct("venue", "slices", "host")))
    return (
        memberships.join(save(group_stats), "venue")
        .groupBy("member")
        .agg(sorted_groups.alias("visits"))
    )


def _required_slice_count(df: DataFrame) -> Column:
    spark, row_count = df.sparkSession, F.count("*")
    return F.least(
        F.ceil(
            F.greatest(
                row_count / TILE_ROWS.of(spark), F.sum("bytes") / TILE_BYTES.of(spark)
            )
        ),
        row_count,
    )


def _slice_index(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64(*ROW_KEY), num_slices)


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _assign_tiles(
    members: DataFrame, slice_index: Column, num_slices: Column
) -> DataFrame:
    """Replicate each member to the tiles (low, high) pairing its ``slice_index`` with slices below ``num_slices``."""
    slice_pairs = members.withColumn("slice", slice_index).withColumn(
        "other", F.explode(_index_sequence(num_slices))
    )
    return slice_pairs.withColumns(
        {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
    )


def _assign_all_tiles(members: DataFrame) -> DataFrame:
    return _assign_tiles(members, _slice_index(F.col("slices")), F.col("slices"))


@dataclass(frozen=True)
class _VerifiedPairs:
    """The verified pairs of one tile, stored as indices into ``members``, which is sorted by row key."""

    members: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray

    def pairs(self) -> pa.Table:
        """Return one row per verified pair."""
        return pa.table(
            {
                "node": self._nodes(self.left),
                "other": self._nodes(self.right),
                "jaccard": self.jaccard,
            }
        )

    def summary(self) -> pa.Table:
        """Return each linked member's root (minimum connected member) and linked document count within this tile."""
        copy_counts = self.members["copies"].to_numpy()
        link_counts = np.zeros(len(self.members), np.int64)
        np.add.at(link_counts, self.left, copy_counts[self.right])
        np.add.at(link_counts, self.right, copy_counts[self.left])
        linked_indices = np.flatnonzero(link_counts)
        roots = connected_component_labels(len(link_counts), self.left, self.right)
        return pa.table(
            {
                "node": self._nodes(linked_indices),
                "root": self._nodes(roots[linked_indices]),
                "links": link_counts[linked_indices],
            }
        )

    def _nodes(self, indices: np.ndarray) -> pa.StructArray:
        return self.members.select(ROW_KEY).take(indices).to_struct_array()


def _verify_tiles(
    tiles: DataFrame,
    similarity: SimilarityConfig,
    to_table: Callable[[_VerifiedPairs], pa.Table],
    schema: str,
) -> DataFrame:
    min_matches = similarity.fewest_matches

    def verify_tile(tile: pa.Table) -> pa.Table:
        (members,) = (
            tile.sort_by([(name, "ascending") for name in ROW_KEY])
            .combine_chunks()
            .to_batches()
        )
        return to_table(_links(members, similarity, min_matches))

    return tiles.groupBy("venue", "low", "high").applyInArrow(verify_tile, schema)


def _links(
    members: pa.RecordBatch, similarity: SimilarityConfig, min_matches: list[int]
) -> _VerifiedPairs:
    left, right = _find_candidate_pairs(members)
    bands = members["bands"].flatten().to_numpy().reshape(len(members), -1)
    keep_mask = np.zeros(len(left), bool)
    for batch_start in range(0, len(left), _PAIR_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _PAIR_BATCH_SIZE)
        keep_mask[
            batch_start
            + prune_candidate_pairs(
                bands, left[batch_slice], right[batch_slice], min_matches
            )
        ] = True
    left, right = left[keep_mask], right[keep_mask]
    if not len(left):
        return _VerifiedPairs(members, left, right, np.empty(0))
    is_candidate = np.zeros(len(members), bool)
    is_candidate[left] = is_candidate[right] = True
    filtered_indices = np.cumsum(is_candidate) - 1
    jaccard = exact_jaccard(
        members["text"].filter(is_candidate),
        filtered_indices[left],
        filtered_indices[right],
        similarity.shingle_words,
    )
    is_similar = jaccard >= similarity.threshold
    return _VerifiedPairs(
        members, left[is_similar], right[is_similar], jaccard[is_similar]
    )


def _find_candidate_pairs(members: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs between this tile's slices, excluding pairs that share an earlier bucket group."""
    earlier_groups = members["earlier"]
    slice_indices = members["slice"].to_numpy()
    candidate_mask = (
        pairwise_intersection_sizes(
            earlier_groups.flatten(),
            lengths_to_offsets(pc.list_value_length(earlier_groups)),
        )
        == 0
    )
    if members["low"][0] != members["high"][0]:
        candidate_mask &= slice_indices[:, None] != slice_indices
    return np.nonzero(np.triu(candidate_mask, 1))
