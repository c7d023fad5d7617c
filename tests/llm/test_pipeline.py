"""Test the corpus pipeline on injected edge cases, stage by stage and end to end."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pitmetry.llm.common.tokens import TOKEN_DTYPE, TokenizerSpec
from tests.llm.corpus import (
    colliding_columns_preserved,
    make_df,
    random_text,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABET = "abcdefgh"
PASSAGE = random_text(100, 70, ALPHABET)
ITEM = random_text(101, 20, ALPHABET)
CLEAN_DOCS = {n: random_text(n, 150, ALPHABET) for n in range(60)}
EDGE_CASE_DOCS = {
    70: random_text(70, 150, "абвгд"),
    71: None,
    72: "",
    73: CLEAN_DOCS[1],
    74: f"{CLEAN_DOCS[2]} a few more",
    75: f"{random_text(75, 90, ALPHABET)}({PASSAGE})",
    76: f"{random_text(76, 90, ALPHABET)}[{PASSAGE}]",
    77: f"{random_text(77, 90, ALPHABET)} {ITEM}.",
    None: random_text(78, 120_000, ALPHABET),
}
EXPECTED_DOCS = CLEAN_DOCS | {
    n: EDGE_CASE_DOCS[n].replace(PASSAGE, "").replace(ITEM, "")
    for n in (75, 76, 77, None)
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, text, "aa" if n in CLEAN_DOCS else None, None, None)
        for n, text in (CLEAN_DOCS | EDGE_CASE_DOCS).items()
    ]
    with_colliding_columns(make_df(spark, [*rows, rows[0]], SCHEMA)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_changes_only_its_target_rows(spark, folder, tmp_path):
    docs_df, changed_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
        changed_rows = Counter(row[:2] for row in input_df.collect()) - Counter(
            row[:2] for row in docs_df.collect()
        )
        changed_ids[name] = {doc_id for doc_id, _ in changed_rows}
    assert list(changed_ids.values()) == [{70, 71, 72}, {0, 73, 74}, {75, 76}, {77}]
    rows = docs_df.collect()
    assert {
        row.doc_id: row.text for row in rows
    } == EXPECTED_DOCS and colliding_columns_preserved(rows)
    assert all(row.n_chars == len(row.text) for row in rows)


def test_sequences_decode_to_cleaned_texts(spark, folder):
    token_ids_by_doc = {}
    for sequence in corpus_pipeline.run(spark, folder).collect():
        for piece in sequence.pieces:
            token_ids = token_ids_by_doc.setdefault(
                piece.doc_id, np.zeros(piece.doc_tokens, TOKEN_DTYPE)
            )
            token_ids[piece.start :][: piece.length] = np.frombuffer(
                sequence.ids, TOKEN_DTYPE
            )[piece.offset :][: piece.length]
    tokenizer = Tokenizer.from_str(TokenizerSpec.load("byte_bpe_50k.json").definition)
    assert {
        doc_id: tokenizer.decode(token_ids[:-1].tolist())
        for doc_id, token_ids in token_ids_by_doc.items()
    } == EXPECTED_DOCS


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert stage(spark, make_df(spark, [], SCHEMA), folder).collect() == []
