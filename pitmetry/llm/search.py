"""Exact top-k maximum inner product search, using one ball tree per vector shard.

Shards are searched in rounds that grow by a factor of eight. After each round, a query's current kth score becomes a
lower bound for the remaining shards, which prune against it and return only candidates that can still make the top k.
The id for that score is passed as a tie-breaker; otherwise every shard would return its duplicates of a very common
vector. Queries are shuffled in blocks, so neither side is ever broadcast or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitmetry.llm.ball_tree import SENTINEL_ID, NO_SCORE, BallTree
from pitmetry.llm.common.scratch import scratch_tables
from pitmetry.session import materialize

_QUERY_KEY = ["query_id", "query_hash"]
_ROUND_GROWTH_FACTOR = 8


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize components to ``floor(scale * x)``. Return null for a null vector or any null or non-finite value."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find the ``k`` vectors (vec_id, vector) with the highest integer inner product for each query (vec_id, vector).

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller vec_id. A query never
    matches its own id, and returns all other vectors if there are fewer than ``k``. Rows with a null id, vector or
    component are skipped. Shorter vectors are zero-padded. Duplicate vectors are returned once per occurrence, while
    queries are deduplicated. Other columns are ignored, and the result is empty if either input is. Raises an error if
    a product could overflow 64 bits.

    Each task holds a shard of about ``shard_rows`` vectors and a block of about ``block_rows`` queries, regardless of
    skew in ids, vectors or both.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df = (
        _prepare_vectors(queries)
        .select(F.col("vec_id").alias("query_id"), "vector")
        .distinct()
    )
    query_df = query_df.withColumn("query_hash", F.xxhash64("vector"))
    with scratch_tables(vectors.sparkSession) as save:
        query_df, vector_df = save(query_df), save(_deduplicate_vectors(vectors, k))
        num_shards = math.ceil(
            (vector_df.agg(F.sum("places")).first()[0] or 1) / shard_rows
        )
        num_blocks = max(math.ceil(query_df.count() / block_rows), 1)
        query_df = query_df.withColumn(
            "block", F.pmod(F.xxhash64(*_QUERY_KEY), F.lit(num_blocks))
        )
        vector_df = vector_df.withColumn(
            "shard", F.pmod("lot", F.lit(num_shards))
        ).drop("lot")
        vector_df = vector_df.withColumn("block", F.explode(_long_range(0, num_blocks)))

        unbounded_queries = query_df.withColumns(
            {"floor": F.lit(NO_SCORE), "last_id": F.lit(SENTINEL_ID)}
        )
        shards_searched, top_matches = 1, _rank_top_k(
            _search(unbounded_queries, vector_df, 0, 1, k), k
        )
        while shards_searched < num_shards:
            top_matches, stop = save(top_matches), min(
                shards_searched * _ROUND_GROWTH_FACTOR, num_shards
            )
            lower_bounds = top_matches.filter(F.col("rank") == k).selectExpr(
                *_QUERY_KEY, "score AS floor", "vec_id AS last_id"
            )
            candidates = _search(
                query_df.join(lower_bounds, _QUERY_KEY, "left"),
                vector_df,
                shards_searched,
                stop,
                k,
            )
            shards_searched, top_matches = stop, _rank_top_k(
                top_matches.drop("rank").unionByName(candidates), k
            )
        return materialize(top_matches.select("query_id", "rank", "vec_id", "score"))


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).filter("vec_id IS NOT NULL")


def _deduplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Deduplicate rows, adding an occurrence count capped at ``k`` (``places``) and a sharding hash (``lot``)."""
    vector_counts = (
        _prepare_vectors(vectors)
        .groupBy("vec_id", "vector")
        .agg(F.least(F.count("*"), F.lit(k)).alias("places"))
    )
    return vector_counts.withColumn("lot", F.xxhash64("vec_id", "vector"))


def _long_range(start: int, stop: int) -> Column:
    return F.sequence(F.lit(start).cast("long"), F.lit(stop - 1).cast("long"))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy(_QUERY_KEY).orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _search(
    query_df: DataFrame, vector_df: DataFrame, start: int, stop: int, k: int
) -> DataFrame:
    """Search the shards in ``[start, stop)`` for candidates that meet each query's lower bound (``floor``)."""

    def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        queries, shard = _drop_null_vectors(queries), _drop_null_vectors(shard)
        scores = vec_ids = np.empty((0, k), np.int64)
        if len(queries) and len(shard):
            shard = shard.take(
                np.repeat(np.arange(len(shard)), shard["places"].to_numpy())
            )
            num_dims = max(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (queries, shard)
            )
            tree = BallTree(
                shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], num_dims)
            )
            query_ids = queries["query_id"].to_numpy()
            query_matrix = _to_matrix(queries["vector"], num_dims)
            lower_bounds = queries["floor"].fill_null(NO_SCORE)
            tiebreak_ids = queries["last_id"].fill_null(SENTINEL_ID)
            scores, vec_ids = tree.search(
                query_ids,
                query_matrix,
                lower_bounds.to_numpy(),
                k,
                tiebreak_ids.to_numpy(),
            )
        match_indices = np.nonzero(scores > NO_SCORE)
        query_keys = {name: queries[name].take(match_indices[0]) for name in _QUERY_KEY}
        return pa.table(
            {
                **query_keys,
                "vec_id": vec_ids[match_indices],
                "score": scores[match_indices],
            }
        )

    grouped_queries = query_df.withColumn(
        "shard", F.explode(_long_range(start, stop))
    ).groupBy("shard", "block")
    grouped_vectors = vector_df.filter(F.col("shard").between(start, stop - 1)).groupBy(
        "shard", "block"
    )
    return grouped_queries.cogroup(grouped_vectors).applyInArrow(
        search_shard, "query_id long, query_hash long, vec_id long, score long"
    )


def _drop_null_vectors(rows: pa.Table) -> pa.Table:
    """Drop rows whose vector is null or contains a null component."""
    vectors = rows["vector"].combine_chunks()
    valid_mask = np.array(vectors.is_valid())
    valid_mask[
        vectors.value_parent_indices().filter(vectors.flatten().is_null()).to_numpy()
    ] = False
    return rows.filter(valid_mask)


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
