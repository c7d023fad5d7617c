"""Detection and removal of benchmark contamination in training data.

Documents and benchmark items are compared word by word. A word is a run of ASCII letters, digits and any non-ASCII
characters, with A to Z lowercased, so differences in ASCII punctuation and whitespace can't hide a match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.llm.automaton import UNKNOWN_WORD, SuffixAutomaton
from pitmetry.llm.common.ragged import (
    pack_bytes,
    pack_lists,
    positions_to_rows,
    find_true_runs,
    unpack_bytes,
)
from pitmetry.llm.common.rows import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    flatten_struct,
    with_temp_column,
)
from pitmetry.llm.common.spans import SPANS_TYPE, remove_spans, empty_spans
from pitmetry.llm.common.text import Words, byte_class, iter_text_blocks
from pitmetry.session import materialize

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xff]")
_BLOCK_BYTES = 2**21
_MATCHES_SCHEMA = f"n_words long, n_hit long, longest_match long, spans {SPANS_TYPE}, item_ids array<string>"


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and the automaton size limit for contamination detection.

    Attributes:
        words: a match of at least this many consecutive words counts as contamination.
        coverage: a shorter match also counts if it covers at least this fraction of the benchmark item.
        automaton_bytes: larger benchmarks are split into shards with about this much text. The corpus is then scanned
            once per shard, so that no process ever holds more than one automaton.
    """

    words: int = 10
    coverage: float = 1.0
    automaton_bytes: int = 4 * 2**20

    def __post_init__(self):
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "words must be at least 1, and coverage above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Annotate each document (doc_id, text) with its matches against the benchmark (item_id, text).

    Adds the following columns, overwriting any with the same name:

    - ``n_words`` and ``n_hit``: the total word count, and the number of words in matches that meet a threshold;
    - ``longest_match``: the length in words of the longest such match, or 0 if there is none;
    - ``spans``: the byte range of each run of consecutive matched words;
    - ``item_ids``: the distinct ids of the matched items, sorted as strings.

    Null or empty texts have no words, and long texts are never truncated. Items without words match nothing, duplicate
    items count once, and items with a null id match but aren't listed. Rows are evaluated independently, so null and
    duplicate ids are safe. An empty corpus returns no rows, and an empty benchmark produces no matches. Documents are
    shuffled only if the benchmark needs multiple automata.
    """
    return flatten_struct(*_with_matches(docs, benchmark, limits))


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, leaving other columns unchanged.

    Documents left with only whitespace are dropped. Clean documents are kept, even if empty or null. Only the original
    text is scanned, so words that become adjacent after a removal are not checked again.
    """
    docs, matches_col = _with_matches(docs, benchmark, limits)
    return remove_spans(docs, F.col(matches_col)["spans"]).drop(matches_col)


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, limits: ContaminationConfig
) -> tuple[DataFrame, str]:
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
        / limits.automaton_bytes
    )

    def match_shard(shard: int, known_spans: Column) -> Column:
        shard_items = items.filter(
            (F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard)
            & (F.col("text") != "")
        )
        index = _BenchmarkIndex(shard_items.distinct().toArrow(), limits)

        @F.arrow_udf(_MATCHES_SCHEMA)
        def match_items(texts: pa.Array, spans: pa.Array) -> pa.Array:
            block_matches = [
                index.scan(texts[rows], spans[rows])
                for rows in iter_text_blocks(texts, _BLOCK_BYTES)
            ]
            return pa.concat_arrays(block_matches)

        return match_items.asNondeterministic()("text", known_spans)

    if num_shards == 1:
        return with_temp_column(docs, match_shard(0, empty_spans()))

    docs, previous_col = join_on_row_key(
        docs,
        _merge_matches(
            [
                _find_matches(docs, match_shard(shard, empty_spans()))
                for shard in range(1, num_shards)
            ]
        ),
    )
    previous = F.col(previous_col)
    docs, matches_col = with_temp_column(
        docs, match_shard(0, F.coalesce(previous["spans"], empty_spans()))
    )
    current = F.col(matches_col)
    item_ids = F.array_sort(
        F.array_union(current["item_ids"], F.coalesce(previous["item_ids"], F.array()))
    )
    longest_match = F.greatest(current["longest_match"], previous["longest_match"])
    merged = current.withField("item_ids", item_ids).withField(
        "longest_match", longest_match
    )
    return docs.withColumn(matches_col, merged).drop(previous_col), matches_col


def _find_matches(docs: DataFrame, matches: Column) -> DataFrame:
    scanned_df = flatten_struct(
        *with_temp_column(docs.select(*row_key(), "text"), matches)
    )
    return materialize(scanned_df.filter("n_hit > 0").drop("text"))


def _merge_matches(match_dfs: list[DataFrame]) -> DataFrame:
    array_aggs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "item_ids")
    )
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy(ROW_KEY)
        .agg(*array_aggs, F.max("longest_match").alias("longest_match"))
    )


def _split_words(texts: pa.Array) -> Words:
    data, offsets = unpack_bytes(texts)
    return Words.split(
        pack_bytes(np.frombuffer(data.tobytes().lower(), np.uint8), offsets),
        _WORD_BYTES,
    )


class _BenchmarkIndex:
    """Suffix automaton over a set of benchmark items, together with their vocabulary and item ids."""

    def __init__(self, items: pa.Table, limits: ContaminationConfig):
        words = _split_words(items["text"].combine_chunks())
        dict_encoded = words.values.dictionary_encode()
        word_ids = pack_lists(dict_encoded.indices, words.offsets).to_pylist()
        window_widths = [
            min(limits.words, math.ceil(limits.coverage * len(item)))
            for item in word_ids
        ]
        self._vocabulary = dict_encoded.dictionary
        self._automaton = SuffixAutomaton(word_ids, window_widths)
        self._ids = items["item_id"].drop_null().unique().sort()
        self._id_of_item = (
            pc.index_in(items["item_id"], self._ids).fill_null(-1).to_numpy()
        )

    def scan(self, texts: pa.Array, known_spans: pa.ListArray) -> pa.StructArray:
        """Return the match results for each text. Words within ``known_spans`` also count as matched."""
        words = _split_words(texts)
        word_ids = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(UNKNOWN_WORD)
            .to_numpy()
        )
        states, lengths = self._automaton.match(word_ids, words.offsets)
        ends, windows = self._automaton.windows(states, lengths)
        rows = positions_to_rows(words.offsets, ends)

        coverage_deltas = np.zeros(len(word_ids) + 1, np.int64)
        np.add.at(coverage_deltas, ends + 1 - self._automaton.window_widths[windows], 1)
        np.subtract.at(coverage_deltas, ends + 1, 1)
        is_matched = np.cumsum(coverage_deltas[:-1]) > 0
        for row, span in zip(
            known_spans.value_parent_indices().to_pylist(),
            known_spans.flatten().to_pylist(),
        ):
            row_slice = slice(*words.offsets[row : row + 2])
            is_matched[row_slice][
                slice(
                    *np.searchsorted(
                        words.starts[row_slice], (span["start"], span["stop"])
                    )
                )
            ] = True
        run_starts, run_stops = find_true_runs(is_matched, words.offsets)
        spans = pa.StructArray.from_arrays(
            [words.starts[run_starts], words.stops[run_stops - 1]], ["start", "stop"]
        )

        longest_match = np.zeros(len(texts), np.int64)
        np.maximum.at(longest_match, rows, lengths[ends])
        matches = {
            "n_words": np.diff(words.offsets),
            "n_hit": np.diff(
                np.searchsorted(np.flatnonzero(is_matched), words.offsets)
            ),
            "longest_match": longest_match,
            "spans": pack_lists(spans, np.searchsorted(run_starts, words.offsets)),
            "item_ids": self._item_ids(rows, windows, len(texts)),
        }
        return pa.record_batch(matches).to_struct_array()

    def _item_ids(
        self, rows: np.ndarray, windows: np.ndarray, num_texts: int
    ) -> pa.Array:
        rows, windows = np.divmod(np.unique(rows * 2**32 + windows), 2**32)
        items, counts = self._automaton.items_of(windows)
        rows = np.repeat(rows, counts)
        ids = self._id_of_item[items]
        rows, ids = np.divmod(np.unique((rows * 2**32 + ids)[ids >= 0]), 2**32)
        return pack_lists(
            self._ids.take(ids), np.searchsorted(rows, np.arange(num_texts + 1))
        )
