"""Main-text extraction from web pages using maximum subsequence segmentation (Pasternack and Roth, 2009).

A word's score is the probability that a word in the same context belongs to the article, which is positive. A tag's
score is the log probability that such a tag lies within the article, which is negative. Both probabilities are
estimated from labelled pages, per token type and, at a finer level, per class attribute.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.llm.common.batches import Columns, map_batches
from pitmetry.llm.common.rows import flatten_struct, with_temp_column
from pitmetry.llm.common.text import decode_texts
from pitmetry.llm.markup import BLOCK_TAGS, Token, tokenize_html

# Tags typically used for article formatting rather than page layout.
_PROSE_TAGS = frozenset(
    "abbr b blockquote br cite code dd dl dt em figcaption figure h1 h2 h3 h4 h5 h6 i mark p pre q s strong sub sup"
    " u".split()
)
_NUM_FEATURES = 2**18
_PRIOR_TOKENS = 4
_MIN_SCORE = -4.0


@dataclass(frozen=True)
class TokenWeights:
    """In-article and total counts of labelled tokens for each of up to 2**18 hashed features."""

    counts: Mapping[int, tuple[int, int]] = field(default_factory=dict)

    def chance(self, token: Token) -> float:
        """Return the token's in-article probability, smoothing rare features toward the coarser estimate."""
        prob = _token_prior(token)
        for feature in _hash_features(token):
            article_count, total_count = self.counts.get(feature, (0, 0))
            prob = (article_count + _PRIOR_TOKENS * prob) / (
                total_count + _PRIOR_TOKENS
            )
        return prob

    def main_text(self, html: str) -> str:
        """Return the text of the blocks that overlap the highest-scoring span, excluding boilerplate."""
        tokens = tokenize_html(html)
        probs = [self.chance(token) for token in tokens]
        scores = [
            (
                max(math.log(prob), _MIN_SCORE)
                if token.text is None
                else prob * _token_length(token)
            )
            for token, prob in zip(tokens, probs)
        ]
        start, stop = find_max_subarray(scores)
        visible = [
            not token.furniture or prob >= 0.5 for token, prob in zip(tokens, probs)
        ]
        return "\n\n".join(
            text
            for indices, text in _iter_visible_blocks(tokens, visible)
            if indices[0] < stop and indices[-1] >= start
        )


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return (start, stop) of the first, shortest maximum-sum subarray in one pass (Kadane's algorithm).

    The range is empty if no score is positive.
    """
    best_sum = 0.0
    best_span = (0, 0)
    current_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, i
        current_sum += score
        if current_sum > best_sum:
            best_sum, best_span = current_sum, (start, i + 1)
    return best_span


def fit_weights(pages: DataFrame, label: str | None = None) -> TokenWeights:
    """Fit token weights by counting tokens inside and outside the article in each labelled page's ``html``.

    The ``label`` column holds a page's main text in the format produced by :func:`extract_text`. If the label is
    missing, it is inferred from the ``article`` element, falling back to ``main``. Pages with neither are skipped, and
    if no page is labelled the built-in priors apply. A token's position relative to those elements is never used as a
    feature, so the weights generalize to pages without them.
    """
    labelled = pages.select(
        "html", (F.col(label) if label else F.lit(None)).cast("string").alias("label")
    )
    counts = map_batches(labelled, _count_tokens, "feature int, inside long, seen long")
    counts = counts.groupBy("feature").agg(F.sum("inside"), F.sum("seen")).collect()
    return TokenWeights(
        {
            feature: (article_count, total_count)
            for feature, article_count, total_count in counts
        }
    )


def extract_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add the main ``text`` of each row's ``html`` and its length ``n_chars``, replacing columns with those names.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    A null page or one with no main text yields an empty string. Rows are processed independently, and ties go to the
    first span. Pages are never truncated, empty input yields empty output, and no shuffle is required.
    """

    @F.arrow_udf("text string, n_chars long")
    def extract_main_text(html: pa.Array) -> pa.Array:
        texts = [weights.main_text(page) for page in decode_texts(html)]
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), list(map(len, texts))], ["text", "n_chars"]
        )

    return flatten_struct(
        *with_temp_column(pages, extract_main_text.asNondeterministic()("html"))
    )


def _token_prior(token: Token) -> float:
    """Return the prior probability that the token belongs to the article."""
    if token.text is None:
        return (
            0.1
            if token.furniture
            else (
                0.95 if token.tag in _PROSE_TAGS else 0.3 if token.tag == "div" else 0.6
            )
        )
    return 0.001 if token.furniture else 0.2 if token.linked else 0.9


def _hash_features(token: Token) -> tuple[int, int]:
    type_hash = zlib.crc32(
        f"{token.text is None} {token.tag} {token.furniture} {token.linked}".encode()
    )
    return (
        type_hash % _NUM_FEATURES,
        zlib.crc32(f" {token.style}".encode(), type_hash) % _NUM_FEATURES,
    )


def _token_length(token: Token) -> int:
    """Return 1 for a tag, otherwise the word count. In scripts without spaces, 12 characters count as a word."""
    return (
        1
        if token.text is None
        else max(len(words := token.text.split()), len("".join(words)) // 12)
    )


def _iter_visible_blocks(
    tokens: Sequence[Token], visible: Sequence[bool]
) -> Iterator[tuple[list[int], str]]:
    """Yield (indices of non-blank text tokens, block text) for each block with visible text."""
    indices, parts = [], []
    for i, token in enumerate([*tokens, Token(None, "body")]):
        if token.text is not None:
            parts.append(token.text if visible[i] else " ")
            if not parts[-1].isspace():
                indices.append(i)
        elif token.tag == "br":
            parts.append(" ")
        elif token.tag in BLOCK_TAGS:
            if indices and (text := " ".join("".join(parts).split())):
                yield indices, text
            indices, parts = [], []


def _find_article_indices(
    tokens: Sequence[Token], label: str | None
) -> set[int] | None:
    """Return the indices of the article's text tokens, or None if no label is given or can be inferred."""
    if label is not None:
        label_blocks = set(label.split("\n\n"))
        return {
            i
            for indices, text in _iter_visible_blocks(tokens, [True] * len(tokens))
            if text in label_blocks
            for i in indices
        }
    text_tokens = [
        (i, token)
        for i, token in enumerate(tokens)
        if token.text and not token.text.isspace()
    ]
    for landmark in ("article", "main"):
        if indices := {
            i
            for i, token in text_tokens
            if token.landmark == landmark and not token.furniture
        }:
            return indices
    return None


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    article_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for html, label in zip(decode_texts(batch["html"]), batch["label"].to_pylist()):
            tokens = tokenize_html(html)
            if (article_indices := _find_article_indices(tokens, label)) is None:
                continue
            article_span = range(
                min(article_indices, default=0), max(article_indices, default=0)
            )
            for i, token in enumerate(tokens):
                length = _token_length(token)
                in_article = i in (
                    article_span if token.text is None else article_indices
                )
                for feature in _hash_features(token):
                    total_counts[feature] += length
                    article_counts[feature] += length * in_article
    yield {
        "feature": list(total_counts),
        "inside": [article_counts[feature] for feature in total_counts],
        "seen": list(total_counts.values()),
    }
