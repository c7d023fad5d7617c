"""Check token ids against the reference tokenizer, and round-trip token files and packed sequences."""

import json
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from pitmetry.llm import queries, vbyte
from pitmetry.llm.common.tokens import TOKEN_DTYPE, Encoder, TokenizerSpec
from pitmetry.llm.packing import pack_sequences
from pitmetry.llm.token_files import read_tokens, write_tokens
from tests.llm.corpus import (
    make_df,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)

FRAGMENTS = [*" \n\t.,'!-sé́İΣ漢  \u0085　😀1×", " word", "The", "'ll", "<|endoftext|>"]
EDGE_CASE_ROWS = [
    (5, None),
    (-3, ""),
    (2, random_text(1, 120_000)),
    (7, "twice"),
    (7, "twice"),
    (None, "nameless"),
]


class ReferenceTokenizer:
    """Tokenizes unsplit texts to provide the expected ids for a tokenizer spec."""

    def __init__(self, spec, end_id):
        self.vocabulary, self.end_id = spec, end_id
        self.tokenizer = Tokenizer.from_str(spec.definition)
        self.encoder = Encoder(spec, end_id, memory=40)

    def ids(self, text):
        return [
            *self.tokenizer.encode(text or "", add_special_tokens=False).ids,
            self.end_id,
        ]

    def assert_encoder_agrees(self, texts):
        ids, offsets = self.encoder.encode(pa.array(texts, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]
        ] == [self.ids(text) for text in texts]


@pytest.fixture(scope="module")
def by_words():
    return ReferenceTokenizer(TokenizerSpec.load("word_bpe_49k.json"), end_id=1)


@pytest.fixture(scope="module")
def by_bytes():
    return ReferenceTokenizer(TokenizerSpec.load("byte_bpe_50k.json"), end_id=0)


def checksum(ids):
    return zlib.crc32(np.array(ids, TOKEN_DTYPE))


@example_settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text(max_size=20)
        | st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join)
    )
)
def test_encoder_matches_reference_tokenizer(by_words, by_bytes, texts):
    by_words.assert_encoder_agrees(texts)
    by_bytes.assert_encoder_agrees(texts)


def test_split_sensitive_tokenizer_receives_unsplit_texts(by_bytes):
    definition = json.loads(by_bytes.vocabulary.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    ReferenceTokenizer(
        TokenizerSpec(json.dumps(definition)), end_id=0
    ).assert_encoder_agrees(["One, two.\nThree", None])


@given(
    st.lists(
        st.sampled_from([0, 255, 256, 2**16 - 1, 2**16, 2**24, 2**32 - 1])
        | st.integers(0, 2**32 - 1)
    )
)
def test_vbyte_round_trips_with_minimal_bytes(numbers):
    control, data = vbyte.encode(np.array(numbers, np.uint32))
    assert vbyte.decode(control, data, len(numbers)).tolist() == numbers
    assert (
        len(data)
        == sum(max((number.bit_length() + 7) // 8, 1) for number in numbers)
        + -len(numbers) % 4
    )


def test_token_files_round_trip_edge_case_rows_in_order(spark, by_words, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((n, random_text(n, 30)) for n in range(10, 60))]
    write_tokens(
        with_colliding_columns(make_df(spark, rows)),
        str(tmp_path),
        by_words.vocabulary,
        end_id=1,
    )
    (tmp_path / "0000000000000000-lost-attempt.tok").write_bytes(
        b"made up for the test"
    )
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        expected.append((doc_id, start, by_words.ids(text)))
        start += len(expected[-1][2])
    stored = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [
        (row.doc_id, row.start, np.frombuffer(row.ids, TOKEN_DTYPE).tolist())
        for row in stored
    ] == expected

    counts = Counter(token for *_, ids in expected for token in ids)
    index = json.loads((tmp_path / "index.json").read_text())
    assert index["ids_by_rank"] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("*.tok")) < 2 * start


def test_skewed_doc_id_is_split_across_files_in_text_order(
    spark, settings, by_words, tmp_path
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [
        *(random_text(n, 20) for n in range(400)),
        *(f"{random_text(0, 20)} {n}" for n in range(9)),
    ]
    write_tokens(
        make_df(spark, [(None, text) for text in texts]),
        str(tmp_path),
        by_words.vocabulary,
        end_id=1,
    )
    stored = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [np.frombuffer(row.ids, TOKEN_DTYPE).tolist() for row in stored] == [
        by_words.ids(text) for text in sorted(texts)
    ]
    files = json.loads((tmp_path / "index.json").read_text())["files"]
    assert max(file["documents"] for file in files) < len(texts) / 4


def test_corruption_is_detected_and_files_are_never_overwritten(
    spark, by_words, tmp_path
):
    docs = make_df(spark, [(1, "some words")])
    write_tokens(docs, str(tmp_path), by_words.vocabulary, end_id=1)
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(tmp_path), by_words.vocabulary, end_id=1)
    (file,) = tmp_path.glob("*.tok")
    # Deliberately corrupt the last byte.
    file.write_bytes(file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_tokens(spark, str(tmp_path)).collect()


def test_empty_table(spark, by_words, tmp_path):
    write_tokens(make_df(spark, []), str(tmp_path), by_words.vocabulary, end_id=1)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    assert (
        pack_sequences(make_df(spark, []), by_words.vocabulary, end_id=1).collect()
        == []
    )


def test_sample_token_files_match_reference_tokenizer(spark, by_words, sample_dir):
    expected, start = [], 0
    for row in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = by_words.ids(row["text"])
        expected.append((row["doc_id"], start, len(ids), checksum(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, sample_dir).collect()))
        == expected
    )


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark, by_bytes):
    sequences = pack_sequences(
        with_colliding_columns(make_df(spark, EDGE_CASE_ROWS)),
        by_bytes.vocabulary,
        end_id=0,
    ).collect()
    packed_tokens = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist()
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 1024
        )
        assert not any(ids[sequence.n_tokens :])
        for piece in sequence.pieces:
            packed_tokens.update(
                (piece.doc_id, piece.start + n, ids[piece.offset + n])
                for n in range(piece.length)
            )
    assert packed_tokens == Counter(
        (doc_id, *token)
        for doc_id, text in EDGE_CASE_ROWS
        for token in enumerate(by_bytes.ids(text))
    )


def test_each_size_class_packs_a_fixed_number_of_pieces_per_sequence(spark, by_bytes):
    rows = [
        (n, " the" * (length - 1))
        for n, length in enumerate([40, 30, 22, 20, 17, 15] * 12)
    ]
    docs = make_df(spark, rows, partitions=1)
    sequences = pack_sequences(
        docs, by_bytes.vocabulary, 0, capacity=64, slack=64
    ).collect()
    assert Counter(len(sequence.pieces) for sequence in sequences) == {
        1: 12,
        2: 12,
        3: 8,
        4: 3,
    }
    assert all(
        64 // piece.length == len(sequence.pieces)
        for sequence in sequences
        for piece in sequence.pieces
    )


def test_sample_is_packed_losslessly_with_little_padding(spark, by_bytes, sample_dir):
    tokens_by_doc = {
        row["doc_id"]: by_bytes.ids(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == checksum(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.98 * 1024 * len(sequence_lengths)
