"""Test character models against the Kneser-Ney formula, and language identification on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitmetry.llm import queries
from pitmetry.llm.common.text import ALPHABET_SIZE, chunk_texts
from pitmetry.llm.kneser_ney import (
    CharacterModel,
    extract_char_ngrams,
    count_ngrams,
    ngram_probabilities,
)
from pitmetry.llm.language import (
    drop_rejected,
    fit_language_identifier,
    identify_languages,
)
from pitmetry.llm.tables import read_table
from tests.llm.corpus import (
    colliding_columns_preserved,
    make_df,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": ["ka", "mo", "ri", "sé"], "bb": ["ung", "sch", "ei", "ak"]}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, random_text(n, 60, syllables), lang)
        for n in range(40)
        for lang, syllables in SYLLABLES.items()
    ]
    return make_df(
        spark,
        [*rows, rows[0], (None, None, "cc"), (1, "123", "dd"), (2, "zzz", None)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return fit_language_identifier(with_colliding_columns(labelled))


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            (count_of_counts[1] + 1)
            / (count_of_counts[1] + 2 * count_of_counts[2] + 2),
            0.1,
        ),
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_and_sum_to_one():
    def char_ngrams(text):
        return [f"   {text} "[start : start + 4] for start in range(len(text) + 1)]

    train_text = random_text(1, 80, "abcde")
    held_out_text = random_text(2, 20, "abcdef")
    model = CharacterModel.estimate(*count_ngrams(pa.array([train_text])))
    ngrams, offsets = extract_char_ngrams(
        pa.array(["other text", held_out_text.upper().replace(" ", ", ")])
    )
    expected = [
        reference_probability(Counter(char_ngrams(train_text)), ngram)
        for ngram in char_ngrams(held_out_text)
    ]
    assert next(ngram_probabilities([model], ngrams[offsets[1] :])) == pytest.approx(
        expected, rel=1e-5
    )
    continuations = ngrams[-5] % 2**48 | np.arange(ALPHABET_SIZE, dtype=np.uint64) << 48
    assert next(ngram_probabilities([model], continuations)).sum() == pytest.approx(1)


def test_chunking_preserves_text_and_character_boundaries():
    texts = [random_text(1, 900), None, "", "漢字" * 2000, "short"]
    chunks_by_row = [[] for _ in texts]
    for row_indices, batch in chunk_texts(pa.array(texts), size=500):
        assert sum(map(len, batch.to_pylist())) < 800
        for row_index, chunk in zip(row_indices, batch.to_pylist()):
            chunks_by_row[row_index].append(chunk.decode())
    assert ["".join(chunks) for chunks in chunks_by_row] == [
        text or "" for text in texts
    ]


def test_handles_edge_case_rows(spark, identifier):
    long_text = (
        random_text(90, 100, SYLLABLES["aa"])
        + " "
        + random_text(91, 100_000, SYLLABLES["bb"])
    )
    cases = {
        None: ("und", True),
        "": ("und", True),
        "12 + 3 = ́?": ("und", True),
        random_text(92, 50, SYLLABLES["aa"]).upper(): ("aa", False),
        long_text: ("bb", False),
    }
    docs_df = with_colliding_columns(
        make_df(spark, [(None, text, "wrong") for text in cases] * 2, SCHEMA)
    )
    rows = identify_languages(
        docs_df.selectExpr("*", "'old' AS Score"), identifier
    ).collect()
    assert identifier.languages == ("aa", "bb")
    assert len(rows) == 2 * len(cases) and colliding_columns_preserved(rows)
    assert all((row.lang_pred, row.rejected) == cases[row.text] for row in rows)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )
    accepted_df = drop_rejected(docs_df, identifier)
    assert accepted_df.columns == docs_df.columns and accepted_df.count() == 4


def test_unknown_language_gets_known_label_but_is_rejected(identifier):
    for prediction in identifier.predict(
        pa.array([random_text(1, 50), random_text(2, 50, "абвгдеж")])
    ).to_pylist():
        assert prediction["lang_pred"] in SYLLABLES and prediction["rejected"]


def test_breaks_ties_by_language_name(spark):
    tied_identifier = fit_language_identifier(
        make_df(spark, [(1, "same words", "y"), (2, "same words", "x")], SCHEMA)
    )
    (prediction,) = tied_identifier.predict(pa.array(["same words"])).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == ("x", pytest.approx(0.5))


def test_max_grams_limits_model_size(labelled):
    small_identifier = fit_language_identifier(labelled, max_grams=80)
    assert all(
        0 < len(model.shares.keys) <= 4 * 40 for model in small_identifier.models
    )
    texts = pa.array(
        [random_text(99, 50, syllables) for syllables in SYLLABLES.values()]
    )
    assert small_identifier.predict(texts).field("lang_pred").to_pylist() == [
        "aa",
        "bb",
    ]


def test_untrained_identifier_accepts_any_text_with_letters(spark):
    empty_df = make_df(spark, [], SCHEMA)
    untrained_identifier = fit_language_identifier(empty_df)
    assert identify_languages(empty_df, untrained_identifier).collect() == []
    predictions = untrained_identifier.predict(pa.array(["words", None])).to_pylist()
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    held_out = [
        row
        for row in rows
        if row.held_out and labels[row.doc_id] and row.lang_pred != "und"
    ]
    assert len(rows) == len(labels) and 0.2 < len(held_out) / len(rows) < 0.3
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
    assert np.mean([row.rejected for row in held_out]) < 0.02


def test_rejects_sample_language_excluded_from_training(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    rows = (
        identify_languages(
            docs_df, fit_language_identifier(docs_df.filter("lang != 'es'"))
        )
        .select("lang", "rejected")
        .collect()
    )
    assert np.mean([row.rejected for row in rows if row.lang == "es"]) > 0.9
    assert (
        np.mean([row.rejected for row in rows if row.lang not in ("es", None)]) < 0.02
    )
