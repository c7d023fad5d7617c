"""Test the similarity join against an all-pairs comparison, and Bayesian pruning against numerical integration."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitmetry.llm import queries, sql
from pitmetry.llm.common.components import component_roots, connected_component_labels
from pitmetry.llm.common.scratch import scratch_tables
from pitmetry.llm.minhash import (
    SimilarityConfig,
    prune_candidate_pairs,
    compute_signatures,
)
from pitmetry.llm.near_duplicates import (
    TILE_ROWS,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from tests.llm.corpus import (
    assert_equals_sql,
    colliding_columns_preserved,
    make_df,
    random_text,
    with_colliding_columns,
    words,
)


def apply_random_edits(tokens, seed, num_edits):
    edited = list(tokens)
    for index in random.Random(seed).sample(range(len(edited)), num_edits):
        edited[index] = f"edit{seed}"
    return " ".join(edited)


BASE = words(1, 150)
CHAIN = words(2, 400)
BORDER = words(3, 104)
TEXTS = [
    *(apply_random_edits(BASE, seed, seed % 4) for seed in range(60)),
    *(" ".join(CHAIN[start : start + 200]) for start in range(0, 200, 20)),
    *(" ".join(BORDER[:length]) for length in (104, 84, 67)),
    *(f"{random_text(4, 60)} {random_text(100 + seed, 20)}" for seed in range(30)),
    *("Two Wörds", "two\n WÖRDS ", "two", None, None, "", " ", " "),
]


def jaccard(left, right):
    def shingles(text):
        tokens = (text or "").lower().split()
        return {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        } - {()}

    left, right = shingles(left), shingles(right)
    return len(left & right) / max(len(left | right), 1)


@pytest.fixture(scope="module")
def links():
    scores = {
        (a, b): jaccard(TEXTS[a], TEXTS[b])
        for a, b in itertools.combinations(range(len(TEXTS)), 2)
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


@pytest.fixture(scope="module")
def roots(links):
    roots = list(range(len(TEXTS)))
    for pair in links:
        min_root, max_root = sorted(roots[node] for node in pair)
        roots = [min_root if root == max_root else root for root in roots]
    return roots


def test_similarity_classes_and_counts_match_brute_force(spark, settings, links, roots):
    settings(TILE_ROWS.name, 7)
    degrees = Counter(itertools.chain(*links))
    canonical_ids = [
        TEXTS.index(text) if (text or "").strip() else n for n, text in enumerate(TEXTS)
    ]
    actual = similarity_classes(
        with_colliding_columns(make_df(spark, list(enumerate(TEXTS))))
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (n, roots[n], degrees[n], canonical_ids[n]) for n in range(len(TEXTS))
    ]


def test_deduplication_keeps_component_roots_with_single_row_tiles(
    spark, settings, roots
):
    settings(TILE_ROWS.name, 1)
    deduplicated_rows = drop_near_duplicates(
        make_df(spark, list(enumerate(TEXTS)))
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(set(roots))


def test_similar_pairs_of_distinct_texts_are_emitted_once(spark, settings, links):
    settings(TILE_ROWS.name, 16)
    expected = [
        (*pair, score)
        for pair, score in links.items()
        if all(TEXTS.index(TEXTS[n]) == n for n in pair)
    ]
    assert 0.8 in links.values()
    assert (
        sorted(
            map(tuple, similar_pairs(make_df(spark, list(enumerate(TEXTS)))).collect())
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = random_text(5, 150_000)
    short_text = random_text(6, 30)
    rows = [
        (2, long_text, "a"),
        (1, f"{long_text} end", "b"),
        (None, long_text, "c"),
        (3, short_text, "e"),
        (3, short_text, "d"),
    ]
    rows += [
        (3, random_text(7, 30), "f"),
        (None, random_text(8, 30), "g"),
        (4, None, "h"),
        (5, None, None),
    ]
    docs_df = with_colliding_columns(
        make_df(spark, rows, "doc_id long, text string, source string")
    )
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert list(
        deduplicated_rows[0].asDict()
    ) == docs_df.columns and colliding_columns_preserved(deduplicated_rows)
    assert Counter(row.source for row in deduplicated_rows) == Counter([*"bdfgh", None])


def test_empty_table(spark):
    assert similarity_classes(make_df(spark, [])).collect() == []


def test_pairs_are_pruned_when_posterior_is_below_tolerance():
    config = SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)

    def posterior(num_matches, num_hashes):
        density = grid**num_matches * (1 - grid) ** (num_hashes - num_matches)
        return density[grid >= config.threshold].sum() / density.sum()

    for step, min_matches in enumerate(config.fewest_matches, start=1):
        assert (
            posterior(min_matches - 1, 32 * step)
            < config.tolerance
            <= posterior(min_matches, 32 * step)
        )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config = SimilarityConfig()
    original_indices = np.arange(0, 900, 3)
    texts = [
        " ".join(words(seed, 104)[:length])
        for seed in range(300)
        for length in (104, 84, 44)
    ]
    bands, _ = compute_signatures(pa.array(texts), config.shingle_words, config.bands)
    assert len(
        prune_candidate_pairs(
            bands, original_indices, original_indices + 1, config.fewest_matches
        )
    ) == len(original_indices)
    assert (
        len(
            prune_candidate_pairs(
                bands, original_indices, original_indices + 2, config.fewest_matches
            )
        )
        == 0
    )


def test_long_chain_forms_one_connected_component(spark):
    path = np.random.default_rng(1).permutation(40)
    assert not connected_component_labels(len(path), path[:-1], path[1:]).any()
    edges = [(int(max(pair)), int(min(pair))) for pair in itertools.pairwise(path)]
    with scratch_tables(spark) as materialize:
        roots = component_roots(
            make_df(spark, [*edges, (51, 50)], "node long, root long"), materialize
        ).collect()
    assert sorted(map(tuple, roots)) == [
        *((node, 0) for node in range(1, 40)),
        (51, 50),
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        queries.near_duplicate_classes(spark, sample_dir),
        sample_dir,
        sql.NEAR_DUPLICATE_CLASSES,
    )
