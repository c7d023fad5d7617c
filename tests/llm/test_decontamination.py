"""Test the suffix automaton and decontamination against brute-force implementations."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitmetry.llm import queries, sql
from pitmetry.llm.automaton import SuffixAutomaton
from pitmetry.llm.common.ragged import lengths_to_offsets
from pitmetry.llm.decontamination import (
    ContaminationConfig,
    find_contamination,
    remove_contamination,
)
from tests.llm.corpus import (
    assert_equals_sql,
    colliding_columns_preserved,
    make_df,
    random_text,
    with_colliding_columns,
    words,
)

ITEM_SCHEMA = "item_id long, text string"
ITEM = words(1, 30)
ITEMS = [
    (9, " ".join(ITEM)),
    (9, " ".join(ITEM)),
    (10, " ".join(ITEM[5:20])),
    (3, "Élan, Vital!"),
    (None, "nameless item"),
    (4, None),
    (5, "..."),
]
TEXTS = [
    None,
    "",
    random_text(2, 50),
    " ".join(ITEM[:9]),
    "-".join(ITEM[4:16]).upper(),
    f"Before. {' '.join(ITEM)}\nAfter Élan vital élan vital",
    "a nameless item",
    f"{random_text(3, 450_000)} {' '.join(ITEM[-10:])}",
]


def make_ngrams(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def brute_force_overlap(text):
    def tokenize(raw):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw or "").encode().lower()
        )

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(raw)) for item_id, raw in set(ITEMS) if tokenize(raw)
    ):
        width = min(len(item), 10)
        item_ngrams = set(make_ngrams(item, width))
        for start in (
            start
            for start, ngram in enumerate(make_ngrams(tokens, width))
            if ngram in item_ngrams
        ):
            matched_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return len(tokens), len(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=50), st.integers(1, 5)),
        max_size=4,
    ),
    st.lists(st.lists(st.integers(-1, 2), max_size=60), max_size=3),
)
def test_automaton_finds_longest_matches_and_all_windows(items_and_widths, texts):
    items = [item for item, _ in items_and_widths]
    widths = [width for _, width in items_and_widths]
    texts = [*texts, *(item * 3 for item in items)]
    automaton = SuffixAutomaton(items, widths)
    states, lengths = automaton.match(
        np.array(sum(texts, []), np.int64),
        lengths_to_offsets([len(text) for text in texts]),
    )
    prefixes = [tuple(text[: end + 1]) for text in texts for end in range(len(text))]
    ngrams_by_item = [
        {
            ngram
            for width in range(1, len(item) + 1)
            for ngram in make_ngrams(item, width)
        }
        for item in items
    ]
    all_ngrams = set().union(*ngrams_by_item)
    assert lengths.tolist() == [
        sum(prefix[start:] in all_ngrams for start in range(len(prefix)))
        for prefix in prefixes
    ]

    ends, windows = automaton.windows(states, lengths)
    item_indices, counts = automaton.items_of(windows)
    assert sorted(zip(np.repeat(ends, counts), item_indices)) == [
        (end, item_index)
        for end, prefix in enumerate(prefixes)
        for item_index, width in enumerate(widths)
        if len(prefix) >= width and prefix[-width:] in ngrams_by_item[item_index]
    ]


@pytest.mark.parametrize("automaton_bytes", [2**20, 200])
def test_contamination_matches_brute_force_with_one_or_more_automata(
    spark, automaton_bytes
):
    docs_df = with_colliding_columns(
        make_df(
            spark, [*enumerate(TEXTS), (5, TEXTS[5]), (5, TEXTS[4]), (None, TEXTS[5])]
        )
    )
    benchmark_df = with_colliding_columns(make_df(spark, ITEMS, ITEM_SCHEMA))
    rows = find_contamination(
        docs_df, benchmark_df, ContaminationConfig(automaton_bytes=automaton_bytes)
    ).collect()
    assert len(rows) == len(TEXTS) + 3 and colliding_columns_preserved(rows)
    assert all(
        (row.n_words, row.n_hit, row.item_ids) == brute_force_overlap(row.text)
        for row in rows
    )
    assert {row.longest_match for row in rows if row.text == TEXTS[5]} == {len(ITEM)}


def test_removes_only_contaminated_spans(spark):
    docs_df = with_colliding_columns(make_df(spark, list(enumerate(TEXTS[:-1]))))
    cleaned_df = remove_contamination(docs_df, make_df(spark, ITEMS, ITEM_SCHEMA))
    expected = {**dict(enumerate(TEXTS[:4])), 5: "Before. \nAfter  élan vital", 6: "a "}
    assert (
        cleaned_df.columns == docs_df.columns
        and {row.doc_id: row.text for row in cleaned_df.collect()} == expected
    )


def test_short_match_counts_when_coverage_threshold_is_met(spark):
    docs_df = make_df(spark, [(1, "x one two three x"), (2, "x one two x")])
    benchmark_df = make_df(spark, [(1, "one two three four five six")], ITEM_SCHEMA)
    result_df = find_contamination(
        docs_df, benchmark_df, ContaminationConfig(coverage=0.5)
    )
    assert {row.doc_id: row.n_hit for row in result_df.collect()} == {1: 3, 2: 0}


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
    (row,) = find_contamination(
        make_df(spark, [(1, "two words")]), make_df(spark, [], ITEM_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.spans, row.item_ids) == (2, 0, [], [])


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        queries.benchmark_overlap(spark, sample_dir), sample_dir, sql.BENCHMARK_OVERLAP
    )
