"""Test similarity search against brute force, and check signature cover and clustering invariants."""

import numpy as np
import pyarrow as pa
import pytest

from pitmetry.jobs import signatures as job
from pitmetry.plans import similarity
from pitmetry.plans.sql import get_statement
from pitmetry.schemas import READINGS
from pitmetry.session import materialize
from pitmetry.similarity import matching
from pitmetry.similarity.clusters import cluster_faults
from pitmetry.similarity.cover import select_covering_signatures
from pitmetry.similarity.kernel import MatchCondition
from pitmetry.similarity.search import (
    BLOCK_ROWS,
    BROADCAST_BYTES,
    find_nearest_neighbors,
)
from pitmetry.similarity.vectors import FULL_SCALE, compute_fleet_scaling
from pitmetry.sources.store import Store
from pitmetry.sources.tables import ParquetFolder
from tests.builders import make_df, make_reading, collect_sorted, write_table
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["broadcast", "tiled"])
def strategy(request, settings):
    """Run with each search strategy. Tiled search uses small blocks to force salting of skewed tiles."""
    if request.param == "tiled":
        settings(BROADCAST_BYTES.name, 0)
        settings(BLOCK_ROWS.name, 40)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_unit_vectors(data_dir):
    """Return the readings with a non-zero vector, indexed by id, and their unit vectors in the same order."""
    nonzero_sql = f"FROM ({get_statement('parts/vectors')}) WHERE list_dot_product(vector, vector) > 0"
    readings = run_sql(data_dir, nonzero_sql).to_pandas()
    vectors = np.stack(readings["vector"])
    readings["is_fault"] = readings["alert_label"].notna() & (
        readings["alert_label"] != "Normal"
    )
    return readings.set_index("id"), vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )


def make_fault(reading_id, vector, machine_id="A", seconds=0, label="Fuite"):
    return make_reading(
        reading_id,
        seconds,
        machine_id,
        alert_label=label,
        **dict(zip(FULL_SCALE, vector)),
    )


@pytest.mark.parametrize("count, threshold", [(1, 0.98), (3, -1.0)])
def test_nearest_neighbors_match_brute_force(spark, strategy, count, threshold):
    rng = np.random.default_rng(3)

    def make_vector_columns(size):
        """Generate vectors of which a third are exact duplicates and the rest are near-duplicates, zero or random."""
        vectors = rng.normal(size=(size, 5))
        vectors[::3] = [1, 2, 3, 0, 0]
        vectors[1::6] = [1, 2, 3, 0, 0] + rng.normal(
            scale=1e-4, size=vectors[1::6].shape
        )
        vectors[2::50] = 0
        return {
            "id": rng.permutation(size),
            "vector": vectors.tolist(),
            "owner": rng.choice(list("xyz"), size),
        }

    queries = make_vector_columns(200)
    library = make_vector_columns(900)
    expected = []
    for query_id, vector, owner in zip(*queries.values()):
        scores = [
            (
                -round(
                    np.dot(vector, other)
                    / np.linalg.norm(vector)
                    / np.linalg.norm(other),
                    9,
                ),
                other_id,
            )
            for other_id, other, other_owner in zip(*library.values())
            if any(vector) and any(other) and owner != other_owner
        ]
        top_matches = [
            (other_id, -score)
            for score, other_id in sorted(scores)[:count]
            if -score >= threshold
        ]
        expected += [
            (query_id, rank, *match)
            for rank, match in enumerate(top_matches or [(None, None)], start=1)
        ]

    input_dfs = (
        spark.createDataFrame(pa.table(columns)) for columns in (queries, library)
    )
    matches = find_nearest_neighbors(
        *input_dfs,
        threshold,
        count,
        [MatchCondition("owner", np.not_equal, "signature_owner")],
    )
    assert collect_sorted(matches, "id", "rank_no", "signature_id", "score") == sorted(
        expected
    )


def make_vectors_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": vectors.tolist()})
    )


@pytest.mark.parametrize("count, threshold", [(1, 0.98), (3, 0.9)])
def test_partial_broadcast_matches_full_broadcast(spark, settings, count, threshold):
    rng = np.random.default_rng(7)
    queries = rng.normal(size=(600, 5))
    library = rng.normal(size=(900, 5))
    queries[::7] = library[::3] = [1, 2, 3, 0, 0]
    queries[1::50] = 0
    input_dfs = make_vectors_df(spark, queries), make_vectors_df(spark, library)
    columns = "id", "rank_no", "signature_id", "score", "vector"
    expected = collect_sorted(
        find_nearest_neighbors(*input_dfs, threshold, count), *columns
    )

    settings(BROADCAST_BYTES.name, 15_000)
    settings(BLOCK_ROWS.name, 40)
    assert (
        collect_sorted(find_nearest_neighbors(*input_dfs, threshold, count), *columns)
        == expected
    )


def test_large_library_search_does_not_materialize_all_readings_twice(
    spark, settings, monkeypatch
):
    vectors = (
        np.random.default_rng(9)
        .integers(1, (10, 300, 150, 50, 100), size=(400, 5))
        .tolist()
    )
    rows = [
        make_fault(i, vectors[i % 400], label="Fuite" if i < 800 else "Normal")
        for i in range(4000)
    ]
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("pitmetry.similarity.search.materialize", materialize_spy)
    settings(BROADCAST_BYTES.name, 20_000)
    matches = matching.search_all_faults(make_df(spark, READINGS, rows))

    expected = [(i, i + 400 if i < 400 else i % 400) for i in range(4000)]
    assert collect_sorted(matches, "id", "signature_id") == expected
    reading_dfs = [df for df in materialized_dfs if "vector" in df.columns]
    assert sum(df.count() for df in reading_dfs) == len(rows)
    assert (
        sum(df.where("vector IS NOT NULL").count() for df in reading_dfs)
        < len(rows) / 10
    )


def test_precedents_are_exact_with_many_duplicate_vectors(spark, strategy, tmp_path):
    rng = np.random.default_rng(5)
    vectors = [(9, 0, 80, 0, 20), (2, 200, 70, 0, 0), (0, 0, 0, 0, 0)]
    rows = [
        make_fault(
            i,
            vectors[i % 3],
            f"M{min(rng.integers(24), 12)}",
            int(i + rng.integers(-90, 90)) // 10,
        )
        for i in range(300)
    ]
    rows += [
        make_fault(i, (5, 0, 99, 25, 30), "alone", int(rng.integers(30)))
        for i in range(300, 340)
    ]
    rows += [
        make_fault(400 + i, (5, 0, 99, 25, 30.01), f"late{i}", i * 4) for i in range(6)
    ]
    rows += [make_fault(500 + i, vectors[0], f"early{i}", i - 8) for i in range(12)]
    write_table(tmp_path, READINGS, rows)
    expected = run_sql(tmp_path, get_statement("latest_fault_precedents"))
    assert_same_rows(similarity.latest_fault_precedents(spark, str(tmp_path)), expected)


def test_probe_below_threshold_returns_nearest_signature_as_unmatched(spark, tmp_path):
    write_table(
        tmp_path,
        READINGS,
        [make_fault(1, similarity.EXAMPLE_PROBES["danger"]), make_fault(0, [None] * 5)],
    )
    result = similarity.signature_probe_search(spark, str(tmp_path))
    actual = collect_sorted(result, "probe", "matched", "signature_id", "score")
    assert actual == [
        ("danger", True, 1, 1.0),
        ("healthy", False, 1, pytest.approx(0.622715, abs=1e-6)),
    ]


def test_rebuild_library_overwrites_existing_signatures(spark, store):
    assert job.rebuild_library(store, store, size=7) == 7
    store.replace(READINGS, make_df(spark, READINGS, [make_reading(1)]))
    assert job.rebuild_library(store, store) == 0
    assert store.exists(job.SIGNATURES)


def test_standardized_matches_do_not_depend_on_units(awkward):
    def find_matches(df):
        scaling = compute_fleet_scaling(df)
        matches = matching.match_signatures(
            df, matching.build_signatures(df, 50, scaling), scaling=scaling
        )
        return matches.select("id", "signature_id")

    readings = awkward.read(READINGS)
    assert_same_rows(
        find_matches(readings.withColumn("amperage", readings["amperage"] * 1000)),
        find_matches(readings),
    )


def test_approximate_search_is_within_tolerance_of_brute_force(spark, folder):
    readings, unit_vectors = load_unit_vectors(folder)
    fault_idx = np.flatnonzero(readings["is_fault"])
    best_scores = np.concatenate(
        [
            np.where(
                chunk[:, None] == fault_idx,
                -1,
                unit_vectors[chunk] @ unit_vectors[fault_idx].T,
            ).max(axis=1)
            for chunk in np.array_split(np.arange(len(unit_vectors)), 100)
        ]
    )
    matches = similarity.approx_signature_search(spark, folder).toArrow().to_pandas()
    query_idx = readings.index.get_indexer(matches["id"])
    signature_idx = readings.index.get_indexer(matches["signature_id"])

    assert (
        matches["id"].is_unique
        and (query_idx != signature_idx).all()
        and np.isin(signature_idx, fault_idx).all()
    )
    assert (
        matches["fault_label"].to_numpy()
        == readings["alert_label"].to_numpy()[signature_idx]
    ).all()
    assert np.allclose(
        matches["score"],
        (unit_vectors[query_idx] * unit_vectors[signature_idx]).sum(axis=1),
        rtol=0,
        atol=1e-9,
    )
    assert matches["score"].min() >= 0.98
    assert (best_scores[query_idx] - matches["score"]).max() < 0.001
    assert np.isin(np.flatnonzero(best_scores >= 0.981), query_idx).all()


def test_cover_matches_every_fault_without_near_duplicate_signatures(
    spark, folder, tmp_path
):
    readings, unit_vectors = load_unit_vectors(folder)
    store = Store(spark, tmp_path, ParquetFolder(spark, folder))
    cover = job.rebuild_covering_library(store, store).toArrow().to_pandas()
    fault_idx = readings.index.get_indexer(cover["id"])
    signature_idx = readings.index.get_indexer(cover["signature_id"])
    labels = readings["alert_label"].to_numpy()

    assert sorted(fault_idx) == np.flatnonzero(readings["is_fault"]).tolist()
    assert (labels[fault_idx] == labels[signature_idx]).all()
    assert np.allclose(
        cover["score"],
        (unit_vectors[fault_idx] * unit_vectors[signature_idx]).sum(axis=1),
        rtol=0,
        atol=1e-9,
    )
    assert cover["score"].min() >= 0.98
    selected_idx = np.unique(signature_idx)
    assert sorted(fault_idx[fault_idx == signature_idx]) == selected_idx.tolist()
    same_label_mask = (labels[selected_idx][:, None] == labels[selected_idx]) & ~np.eye(
        len(selected_idx), dtype=bool
    )
    assert (unit_vectors[selected_idx] @ unit_vectors[selected_idx].T).round(9)[
        same_label_mask
    ].max() < 0.98
    assert collect_sorted(store.read(job.COVERING_SIGNATURES), "id") == sorted(
        readings.index[selected_idx]
    )


def test_cover_selects_same_signatures_regardless_of_pass_count(awkward):
    readings = awkward.read(READINGS)
    single_pass = select_covering_signatures(readings)
    multi_pass = select_covering_signatures(readings.repartition(5), step=12)
    assert set(collect_sorted(single_pass, "signature_id")) == set(
        collect_sorted(multi_pass, "signature_id")
    )


def test_clusters_are_compact_and_independent_of_partitioning(
    spark, sample, sample_dir, tmp_path
):
    readings, unit_vectors = load_unit_vectors(sample_dir)
    store = Store(spark, tmp_path, sample)
    result = job.rebuild_clusters(store, store)
    members = result.toArrow().to_pandas()
    points = unit_vectors[readings.index.get_indexer(members["id"])]
    cluster_ids = members["cluster_no"].to_numpy()
    centroids = np.stack(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert sorted(members["id"]) == sorted(readings.index[readings["is_fault"]])
    assert np.allclose(
        members["distance"], distances[np.arange(len(points)), cluster_ids], atol=1e-5
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.99
    assert (members["distance"] ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert collect_sorted(
        store.read(job.SIGNATURE_CLUSTERS), "cluster_no", "size"
    ) == list(enumerate(np.bincount(cluster_ids)))
    assert_same_rows(
        cluster_faults(sample.read(READINGS).repartition(5)).members, result
    )


@pytest.mark.parametrize("directions", [1, 4, 6, 7])
def test_cluster_count_equals_distinct_directions_up_to_k(spark, directions):
    rows = [make_fault(i, (1, 0, 0, 0, 0)) for i in range(100, 300)] + [
        make_fault(-1, [0] * 5)
    ]
    for slope in range(directions):
        rows += [
            make_fault(10 * scale + slope, (scale, scale * slope, 0, 0, 0))
            for scale in (1, 3, 7)
        ]
    assignments = dict(
        collect_sorted(
            cluster_faults(make_df(spark, READINGS, rows)).members, "id", "cluster_no"
        )
    )
    assert (
        set(assignments.values()) == set(range(min(directions, 6)))
        and -1 not in assignments
    )
    assert all(
        assignments[10 + slope] == assignments[30 + slope] == assignments[70 + slope]
        for slope in range(directions)
    )
