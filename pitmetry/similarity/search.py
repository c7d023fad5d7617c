"""Exact nearest-neighbor join by cosine similarity, for a library of any size.

If the library's estimated size is within the broadcast limit, it is broadcast and the queries aren't
shuffled. A larger library is partitioned into tiles of nearby vectors, and only the hot (most queried)
tiles are broadcast, up to the same limit. The first pass searches each query's home tile to get a cutoff
score, which resolves most queries. For the rest, a second pass searches the tiles that could contain an
equal or better match. Neither strategy needs a cross join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructType

from pitmetry.operators.ranking import get_top_n_per_key
from pitmetry.session import IntSetting, materialize
from pitmetry.similarity.kernel import (
    Matcher,
    MatchCondition,
    Tiling,
    normalize_vectors,
    rebatch_to_tables,
    score_to_max_distance,
    get_cutoff_scores,
)
from pitmetry.similarity.vectors import DIMENSIONS, is_nonzero_vector, unit_components

# Maximum library bytes to broadcast, and the rows per task from each side when the library exceeds that.
BROADCAST_BYTES = IntSetting("spark.pitmetry.search.broadcastBytes", 16 * 2**20)
BLOCK_ROWS = IntSetting("spark.pitmetry.search.blockRows", 50_000)

_MAX_DEPTH = 16
_SAMPLES_PER_TILE = 16


def find_nearest_neighbors(
    queries: DataFrame,
    library: DataFrame,
    threshold: float,
    count: int = 1,
    rules: Sequence[MatchCondition] = (),
    keep_vector: bool = True,
) -> DataFrame:
    """Left join each query to its ``count`` most similar signatures.

    Both sides need a unique ``id`` and a ``vector``. Scores are cosine similarities rounded to nine
    decimal places. A match must score at least ``threshold`` and satisfy all ``rules``. Ties are broken
    by lowest signature id, and zero vectors never match.

    Args:
        keep_vector: whether to return the query's ``vector``. A large search writes far less data without it.

    Returns:
        The query's columns, the library's non-vector columns prefixed with ``signature_``, ``score`` and
        ``rank_no``. An unmatched query has one row, with a null signature and score.
    """
    signatures = library.where(is_nonzero_vector(F.col("vector"))).toDF(
        *(f"signature_{c}" for c in library.columns)
    )
    num_signatures, size_bytes = signatures.agg(
        F.count("*"), _estimate_total_bytes(signatures)
    ).first()
    if size_bytes <= BROADCAST_BYTES.of(queries.sparkSession):
        matches = _search_broadcast(queries, signatures, threshold, count, rules)
    else:
        matches = _search_tiled(
            queries,
            signatures,
            num_signatures,
            float(threshold),
            count,
            rules,
            keep_vector,
        )
    return matches if keep_vector else matches.drop("vector")


def _estimate_total_bytes(signatures: DataFrame) -> Column:
    string_bytes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in signatures.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_bytes, F.lit(8 * (DIMENSIONS + len(signatures.columns))))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _build_match_schema(queries: DataFrame, signatures: DataFrame) -> StructType:
    fields = [
        *queries.schema.fields,
        *signatures.drop("signature_vector").schema.fields,
    ]
    return (
        StructType(fields).add("score", "double").add("rank_no", "integer").toNullable()
    )


def _search_broadcast(
    queries: DataFrame,
    signatures: DataFrame,
    threshold: float,
    count: int,
    rules: Sequence[MatchCondition],
) -> DataFrame:
    """Search a broadcast library. Python workers get only the signature columns they need; the rest are joined afterwards."""
    required_columns = dict.fromkeys(
        ("signature_id", "signature_vector", *(rule.signature_column for rule in rules))
    )
    library = signatures.toArrow()
    broadcast_library = queries.sparkSession.sparkContext.broadcast(
        library.select(list(required_columns))
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = None
        for table in rebatch_to_tables(batches):
            matcher = matcher or Matcher(broadcast_library.value, count, rules)
            yield from matcher.match(table, threshold).to_batches()

    matches = queries.mapInArrow(
        match_partition,
        _build_match_schema(queries, signatures.select(*required_columns)),
    )
    signature_details = queries.sparkSession.createDataFrame(
        library.drop_columns(list(required_columns)[1:])
    )
    return matches.join(F.broadcast(signature_details), "signature_id", "left").select(
        _build_match_schema(queries, signatures).names
    )


def _search_tiled(
    queries: DataFrame,
    signatures: DataFrame,
    num_signatures: int,
    threshold: float,
    count: int,
    rules: Sequence[MatchCondition],
    keep_vector: bool,
) -> DataFrame:
    spark = queries.sparkSession
    block_rows = BLOCK_ROWS.of(spark)
    tiling, tiled_signatures = _tile_library(signatures, num_signatures, block_rows)
    output_columns = _build_match_schema(queries, signatures).names

    # One row per tile, so at most 2 ** _MAX_DEPTH rows.
    tile_sizes = materialize(
        tiled_signatures.groupBy("tile").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks"),
            _estimate_total_bytes(signatures).alias("bytes"),
        )
    )
    layout = materialize(
        _plan_tile_layout(
            _assign_tiles(queries.select("vector"), "vector", tiling),
            tile_sizes,
            block_rows,
        )
    )
    layout_rows = layout.collect()
    hot_tiles = _select_hot_tiles(layout_rows, BROADCAST_BYTES.of(spark))
    multi_block_tiles = {row.tile for row in layout_rows if row.blocks > 1}

    def search_home_tile(
        matcher: Matcher, query_table: pa.Table, searched_tiles: Sequence[int]
    ) -> pa.Table:
        matches = matcher.match(query_table.drop_columns("tile"), threshold)
        cutoffs = get_cutoff_scores(matches, count, threshold)
        pending_tiles = tiling.others_near(
            normalize_vectors(matches["vector"]),
            score_to_max_distance(cutoffs),
            searched_tiles,
        )
        return matches.append_column("floor", pa.array(cutoffs)).append_column(
            "open_tiles", pending_tiles
        )

    def search_first_block(
        query_table: pa.Table, signature_table: pa.Table
    ) -> pa.Table:
        home_tile = query_table["tile"][0].as_py()
        searched_tiles = (
            [home_tile]
            if len(signature_table) and home_tile not in multi_block_tiles
            else []
        )
        return search_home_tile(
            Matcher(signature_table, count, rules), query_table, searched_tiles
        )

    first_pass_schema = (
        _build_match_schema(queries, signatures)
        .add("floor", "double")
        .add("open_tiles", ArrayType(LongType()))
    )
    cold_queries = _assign_tiles(queries, "vector", tiling).where(
        ~F.col("tile").isin(hot_tiles)
    )
    cold_layout = layout.where(~F.col("tile").isin(hot_tiles))
    first_pass = _match_in_tiles(
        cold_queries,
        tiled_signatures,
        cold_layout,
        search_first_block,
        first_pass_schema,
        whole_tiles=False,
    )

    if hot_tiles:
        broadcast_signatures = spark.sparkContext.broadcast(
            tiled_signatures.where(F.col("tile").isin(hot_tiles)).drop("tile").toArrow()
        )
        arrow_schema = to_arrow_schema(first_pass_schema)

        def search_hot_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matcher = None
            for table in rebatch_to_tables(batches):
                home_tiles = tiling.home(normalize_vectors(table["vector"]))
                hot_queries = table.append_column("tile", pa.array(home_tiles)).filter(
                    np.isin(home_tiles, hot_tiles)
                )
                if len(hot_queries):
                    matcher = matcher or Matcher(
                        broadcast_signatures.value, count, rules
                    )
                    yield from search_home_tile(matcher, hot_queries, hot_tiles).cast(
                        arrow_schema
                    ).to_batches()

        first_pass = queries.mapInArrow(search_hot_tiles, first_pass_schema).union(
            first_pass
        )

    is_unresolved = F.size("open_tiles") > 0
    masked_columns = {
        "vector": F.when(is_unresolved | F.lit(keep_vector), F.col("vector")),
        "floor": F.when(is_unresolved, F.col("floor")),
    }
    first_pass = materialize(first_pass.withColumns(masked_columns))

    def search_block(query_table: pa.Table, signature_table: pa.Table) -> pa.Table:
        cutoffs = query_table["floor"].to_numpy()
        matches = Matcher(signature_table, count, rules).match(
            query_table.drop_columns(["floor", "tile"]), cutoffs
        )
        return matches.filter(matches["score"].is_valid())

    unresolved = first_pass.where(is_unresolved)
    tiled_queries = unresolved.where("rank_no = 1").select(
        *queries.columns, "floor", F.explode("open_tiles").alias("tile")
    )
    layout = _plan_tile_layout(tiled_queries, tile_sizes, block_rows)
    second_pass = _match_in_tiles(
        tiled_queries,
        tiled_signatures,
        layout,
        search_block,
        _build_match_schema(queries, signatures),
        whole_tiles=True,
    )
    return (
        first_pass.where(~is_unresolved)
        .select(output_columns)
        .union(
            _select_top_matches(
                unresolved.select(output_columns).union(second_pass), count
            )
        )
    )


def _plan_tile_layout(
    tiled_queries: DataFrame, tile_sizes: DataFrame, block_rows: int
) -> DataFrame:
    """Compute the size and salting of each queried tile.

    Returns:
        One row per tile with its ``blocks`` and ``bytes`` (0 if the tile is empty), its query count
        (``visitors``) and its number of query salt buckets (``lanes``).
    """
    query_counts = tiled_queries.groupBy("tile").agg(F.count("*").alias("visitors"))
    return (
        query_counts.join(tile_sizes, "tile", "left")
        .fillna(0)
        .withColumn("lanes", F.ceil(F.col("visitors") / block_rows))
    )


def _select_hot_tiles(layout: Sequence[Row], budget_bytes: int) -> list[int]:
    """Greedily select the tiles with the most queries per byte that fit within ``budget_bytes``."""
    hot_tiles = []
    for row in sorted(layout, key=lambda row: (row.bytes / row.visitors, row.tile)):
        if 0 < row.bytes <= budget_bytes:
            hot_tiles.append(row.tile)
            budget_bytes -= row.bytes
    return hot_tiles


def _select_top_matches(candidates: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` matches per query, keeping a null row only for unmatched queries."""
    if count > 1:
        # Deduplicate because both passes search the first block of a multi-block home tile.
        candidates = candidates.dropDuplicates(["id", "signature_id"])
    top_matches = get_top_n_per_key(
        candidates, "id", count, F.desc("score"), "signature_id"
    )
    return top_matches.where((F.col("rank_no") == 1) | F.col("score").isNotNull())


def _tile_library(
    signatures: DataFrame, num_signatures: int, block_rows: int
) -> tuple[Tiling, DataFrame]:
    """Build at most ``2 ** _MAX_DEPTH`` tiles from a sample, then compute their bounding boxes from the full library."""
    parallelism = signatures.sparkSession.sparkContext.defaultParallelism
    depth = min(
        math.ceil(math.log2(max(2 * num_signatures / block_rows, parallelism, 2))),
        _MAX_DEPTH,
    )
    sample_size = max(_SAMPLES_PER_TILE * 2**depth, 4096)
    sample = signatures.select("signature_vector").sample(
        fraction=min(1.0, sample_size / num_signatures), seed=0
    )
    tiling = Tiling(
        normalize_vectors(sample.limit(2 * sample_size).toArrow()[0]), depth
    )

    tiled_signatures = materialize(
        _assign_tiles(signatures, "signature_vector", tiling)
    )
    components = unit_components(F.col("signature_vector"))
    bounding_boxes = tiled_signatures.groupBy("tile").agg(
        F.array(*map(F.min, components)), F.array(*map(F.max, components))
    )
    tiling.enclose(*map(np.array, zip(*bounding_boxes.collect())))
    return tiling, tiled_signatures


def _schema_with_tile(df: DataFrame) -> StructType:
    return StructType(list(df.schema.fields)).add("tile", "long")


def _assign_tiles(df: DataFrame, vector_column: str, tiling: Tiling) -> DataFrame:
    def add_tile_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "tile", pa.array(tiling.home(normalize_vectors(batch[vector_column])))
            )

    return df.mapInArrow(add_tile_column, _schema_with_tile(df))


def _match_in_tiles(
    tiled_queries: DataFrame,
    tiled_signatures: DataFrame,
    layout: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    whole_tiles: bool,
) -> DataFrame:
    """Cogroup queries and signatures by tile and apply ``search_fn`` to each group.

    Every signature block of a tile is searched if ``whole_tiles`` is set, otherwise only the first.
    Skewed tiles are salted on both sides, signatures by ``block`` and queries by ``lane``, so a task never
    holds much more than one block of either. Queries in an empty tile get an empty signature table.
    """

    def hash_salt(id_column: str, bucket_count_column: str) -> Column:
        return F.pmod(F.xxhash64(id_column), F.coalesce(bucket_count_column, F.lit(1)))

    def explode_salts(bucket_count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(bucket_count_column) - 1))

    # One row per tile, so at most 2 ** _MAX_DEPTH rows.
    layout = F.broadcast(layout.select("tile", "lanes", "blocks"))
    salted_queries = tiled_queries.join(layout, "tile", "left").withColumn(
        "lane", hash_salt("id", "lanes")
    )
    salted_queries = salted_queries.withColumn(
        "block", explode_salts("blocks") if whole_tiles else F.lit(0).cast("long")
    )
    salted_signatures = tiled_signatures.join(layout, "tile").withColumn(
        "block", hash_salt("signature_id", "blocks")
    )
    salted_signatures = salted_signatures.where(
        F.lit(whole_tiles) | (F.col("block") == 0)
    ).withColumn("lane", explode_salts("lanes"))

    group_keys = ["tile", "block", "lane"]
    query_columns = tiled_queries.drop("tile").columns
    signature_columns = tiled_signatures.drop("tile").columns
    arrow_schema = to_arrow_schema(schema)

    def match_group(query_table: pa.Table, signature_table: pa.Table) -> pa.Table:
        if not len(query_table):
            return arrow_schema.empty_table()
        matches = search_fn(
            query_table.select([*query_columns, "tile"]).combine_chunks(),
            signature_table.select(signature_columns),
        )
        # Timestamps arrive in the session time zone but must be returned tagged as UTC.
        return matches.cast(arrow_schema)

    return (
        salted_queries.select(*group_keys, *query_columns)
        .groupBy(*group_keys)
        .cogroup(
            salted_signatures.select(*group_keys, *signature_columns).groupBy(
                *group_keys
            )
        )
        .applyInArrow(match_group, schema)
    )
