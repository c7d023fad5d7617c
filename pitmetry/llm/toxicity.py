"""Score toxicity with mean-pooled subword embeddings and a linear softmax classifier, after Joulin et al. (2016).

A text is represented as a bag of its words' character n-grams, so a misspelling unseen in training still shares
embeddings with the intended word. Only n-grams that are more frequent in toxic texts get an embedding. Otherwise,
the harmless words of a long text would dilute its few insults.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.llm.common.batches import Columns, map_batches
from pitmetry.llm.common.hashing import BASE
from pitmetry.llm.common.ragged import (
    pack_bytes,
    element_row_indices,
    positions_to_rows,
    unpack_bytes,
)
from pitmetry.llm.common.rows import flatten_struct, with_temp_column
from pitmetry.llm.common.scratch import scratch_tables
from pitmetry.llm.common.text import (
    SPACE,
    encode_letters,
    chunk_texts,
    iter_text_blocks,
)

_SHORTEST, _LONGEST = 3, 9
_HASH_BITS = 22
# Critical value of the G statistic at p = 0.001.
_LLR_THRESHOLD = 10.83
# Per-text caps on an n-gram's count, for the G-test and for mean pooling, so that no single text dominates.
_TEST_REPEATS, _MEAN_REPEATS = 3, 15
# Counts are normalised per page of this many symbols, so incidental matches don't accumulate in a long text.
_PAGE_SYMBOLS = 3000
# Number of neutral tokens added to every text, so that one incidental n-gram can't dominate its mean embedding.
_NEUTRAL_TOKENS = 8
_TRAINING_STEPS, _BATCH_PER_CLASS = 600, 128
_BLOCK_BYTES = 2**17
_ROWS_PER_CHUNK = 256
_EXAMPLES_PER_TASK = 4096


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram hashes, an embedding for each of them and for the neutral token, and the output layer's weights."""

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        logits = (
            _compute_pooling_weights(bags) @ self.embeddings @ self.output
            for bags in _vectorise_texts(texts, self.subwords)
        )
        return _softmax(np.concatenate([np.empty((0, 2)), *logits]))[:, 1]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_subwords: int = 2048,
    embedding_dim: int = 16,
) -> ToxicityModel:
    """Train a model on documents (doc_id, text) and their 0/1 labels (doc_id, toxic).

    Labels that are null, have a null id or match no document are ignored. Duplicate ids resolve to the maximum label
    and the maximum text. The classes are weighted equally. If either class is missing, every score is 0.5.

    Args:
        max_examples: maximum size of the training sample. Each class contributes at most half, sampled by id hash.
            Spark reduces each example to one byte per subword, and only those bytes are collected to the driver.
        max_subwords: maximum number of n-grams that get an embedding.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as save:
        sampled_labels = save(_sample_per_class(labels, max_examples // 2))
        labelled = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            sampled_labels.count() // _EXAMPLES_PER_TASK,
        )
        examples = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        examples = save(examples.repartition(n_partitions, "doc_id"))
        subwords = _select_significant_subwords(examples, max_subwords)
        bags = map_batches(
            examples, _bag_examples, "doc_id long, toxic int, bag binary", subwords
        ).toArrow()
    bags = bags.sort_by("doc_id")
    counts = unpack_bytes(bags["bag"].combine_chunks())[0].reshape(
        len(bags), len(subwords)
    )
    return ToxicityModel(
        subwords, *_train(counts, bags["toxic"].to_numpy(), embedding_dim)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add the ``score`` of each row's full ``text``, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    Existing columns with those names are overwritten. Null and empty texts score the same as texts with no known
    n-gram, and identical texts get identical scores. A very long text is processed in chunks, without truncation.
    Empty input produces empty output. No shuffle is needed.
    """

    @F.arrow_udf("score double, predicted int")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        scores = model.scores(texts).round(9)
        return pa.StructArray.from_arrays(
            [scores, (scores >= threshold).astype(np.int32)], ["score", "predicted"]
        )

    return flatten_struct(
        *with_temp_column(docs, predict_toxicity.asNondeterministic()("text"))
    )


def _sample_per_class(labels: DataFrame, max_per_class: int) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter(F.col("toxic").isin(0, 1))
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sample = valid_labels.limit(0)
    for label, class_size in valid_labels.groupBy("toxic").count().collect():
        # Pre-filtering keeps the input to the final top-k small, regardless of the number of tasks.
        candidates = valid_labels.filter(
            (F.col("toxic") == label) & (sample_key <= 2 * max_per_class / class_size)
        )
        sample = sample.union(
            candidates.orderBy(sample_key, "doc_id").limit(max_per_class)
        )
    return sample


def _select_significant_subwords(examples: DataFrame, max_subwords: int) -> np.ndarray:
    """Select the n-grams most significantly overrepresented in toxic examples, by Dunning's log-likelihood ratio."""
    class_sizes = dict(examples.groupBy("toxic").count().collect())
    toxic_total, clean_total = (
        F.lit(float(class_sizes.get(label, 0) * _TEST_REPEATS)) for label in (1, 0)
    )
    counts = map_batches(
        examples, _count_subwords, "subword int, toxic long, clean long"
    )
    counts = counts.groupBy("subword").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    llr = (
        _total_entropy(toxic_total, clean_total)
        - _total_entropy(toxic, clean)
        - _total_entropy(toxic_total - toxic, clean_total - clean)
    )
    significant = counts.filter(
        (toxic * clean_total > clean * toxic_total) & (2 * llr >= _LLR_THRESHOLD)
    )
    return np.array(
        [
            row.subword
            for row in significant.orderBy(llr.desc(), "subword").take(max_subwords)
        ],
        np.intp,
    )


def _total_entropy(count_a: Column, count_b: Column) -> Column:
    """Return the entropy of a two-class distribution with these counts, multiplied by the total count."""
    total, *per_class = (
        count * F.log(F.greatest(count, F.lit(1)))
        for count in (count_a + count_b, count_a, count_b)
    )
    return total - per_class[0] - per_class[1]


def _hash_subwords(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the positions and hashes of all n-grams of the space-padded words."""
    padded = np.concatenate((np.array([SPACE], symbols.dtype), symbols))
    positions = np.flatnonzero(symbols != SPACE)
    hashes = (padded[positions].astype(np.uint64) + 1) * BASE
    for length in range(2, _LONGEST + 1):
        last_symbols = padded[length - 1 :][positions]
        hashes = (hashes + last_symbols) * BASE
        if length >= _SHORTEST:
            yield positions, (hashes >> 64 - _HASH_BITS).view(np.int64)
            extendable = np.flatnonzero(last_symbols != SPACE)
            positions = positions[extendable]
            hashes = hashes[extendable]


def _count_subwords(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Count each n-gram's occurrences, capped per text, in the partition's toxic and clean texts."""
    counts = np.zeros((2, 2**_HASH_BITS), np.int32)
    for batch in batches:
        for block in iter_text_blocks(batch["text"], _BLOCK_BYTES):
            pairs = np.empty(0, np.int64)
            for rows, texts in chunk_texts(batch["text"][block], _BLOCK_BYTES):
                symbols, offsets = encode_letters(texts)
                row_bits = rows[element_row_indices(offsets)] << _HASH_BITS
                pairs = np.sort(
                    np.concatenate(
                        [
                            pairs,
                            *(
                                row_bits[pos] | hashes
                                for pos, hashes in _hash_subwords(symbols)
                            ),
                        ]
                    )
                )
                head, tail = np.split(pairs, [_TEST_REPEATS])
                pairs = np.concatenate((head, tail[tail != pairs[: len(tail)]]))
            labels = batch["toxic"][block].to_numpy()[pairs >> _HASH_BITS]
            np.add.at(
                counts.ravel(),
                labels << _HASH_BITS | pairs & (2**_HASH_BITS - 1),
                np.int32(1),
            )
    seen = np.flatnonzero(counts[0] | counts[1])
    yield {"subword": seen, "toxic": counts[1, seen], "clean": counts[0, seen]}


def _vectorise_texts(texts: pa.Array, subwords: np.ndarray) -> Iterator[np.ndarray]:
    """For each chunk of texts, yield a matrix of their mean subword counts per page, rounded up and capped."""
    index_by_hash = np.full(2**_HASH_BITS, -1, np.min_scalar_type(-len(subwords) - 1))
    index_by_hash[subwords] = np.arange(len(subwords))
    for start in range(0, len(texts), _ROWS_PER_CHUNK):
        chunk = texts[start : start + _ROWS_PER_CHUNK]
        counts = np.zeros((len(chunk), len(subwords)), np.int64)
        lengths = np.zeros(len(chunk), np.int64)
        for rows, block in chunk_texts(chunk, _BLOCK_BYTES):
            symbols, offsets = encode_letters(block)
            np.add.at(lengths, rows, np.diff(offsets))
            for positions, hashes in _hash_subwords(symbols):
                indices = index_by_hash[hashes]
                in_vocab = np.flatnonzero(indices >= 0)
                np.add.at(
                    counts,
                    (
                        rows[positions_to_rows(offsets, positions[in_vocab])],
                        indices[in_vocab],
                    ),
                    1,
                )
        n_pages = np.maximum(lengths / _PAGE_SYMBOLS, 1)
        yield np.minimum(np.ceil(counts / n_pages[:, None]), _MEAN_REPEATS).astype(
            np.uint8
        )


def _bag_examples(
    batches: Iterable[pa.RecordBatch], subwords: np.ndarray
) -> Iterator[Columns]:
    for batch in batches:
        bags = np.concatenate(list(_vectorise_texts(batch["text"], subwords)))
        packed = pack_bytes(bags.ravel(), np.arange(len(bags) + 1) * bags.shape[1])
        yield {"doc_id": batch["doc_id"], "toxic": batch["toxic"], "bag": packed}


def _compute_pooling_weights(bags: np.ndarray) -> np.ndarray:
    """Return each embedding's mean-pooling weight for each text."""
    counts = np.column_stack((bags, np.full(len(bags), _NEUTRAL_TOKENS, np.uint8)))
    return counts / counts.sum(axis=1, keepdims=True)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _train(
    bags: np.ndarray, labels: np.ndarray, embedding_dim: int
) -> list[np.ndarray]:
    """Jointly train the embeddings and output weights with Adam on class-balanced batches."""
    steps = _TRAINING_STEPS
    batch_per_class = _BATCH_PER_CLASS
    rng = np.random.default_rng(0)
    weights = [
        rng.normal(0, 0.1, (bags.shape[1] + 1, embedding_dim)),
        np.zeros((embedding_dim, 2)),
    ]
    class_rows = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_rows)):
        return weights
    embeddings, output = weights
    targets = np.repeat(np.eye(2), batch_per_class, axis=0)
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        inputs = _compute_pooling_weights(
            bags[
                np.concatenate(
                    [rng.choice(rows, batch_per_class) for rows in class_rows]
                )
            ]
        )
        hidden = inputs @ embeddings
        grad_logits = (_softmax(hidden @ output) - targets) / len(targets)
        gradients = [inputs.T @ (grad_logits @ output.T), hidden.T @ grad_logits]
        learning_rate = (
            0.1 * (1 - step / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            gradient += 1e-4 * weight
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
