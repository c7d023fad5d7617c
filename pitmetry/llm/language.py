"""Language identification by minimum cross-entropy under per-language character models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitmetry.llm.common.batches import Columns, map_batches
from pitmetry.llm.common.rows import flatten_struct, with_temp_column
from pitmetry.llm.common.scratch import scratch_tables
from pitmetry.llm.kneser_ney import CharacterModel, count_ngrams, cross_entropies

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 4
_SHARPNESS_GRID = 2.0 ** np.arange(-4, 3.5, 0.5)
_STEPS_PER_BIT = 100
# Cross-entropy is dominated by sampling noise for texts with fewer symbols than this.
_MIN_STABLE_SYMBOLS = 100


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration parameters.

    Attributes:
        sharpness: inverse temperature that scales cross-entropy differences to log-odds.
        max_strangeness: outlier score above which a text is rejected; see :meth:`strangeness`.
    """

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    sharpness: float = 1.0
    max_strangeness: float = math.inf

    def strangeness(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return outlier scores: the best model's cross-entropy minus its unigram entropy, damped for short texts."""
        unigram_entropies = np.array([model.letter_entropy for model in self.models])[
            entropies.argmin(axis=1)
        ]
        return (entropies.min(axis=1) - unigram_entropies) * np.sqrt(
            lengths / (lengths + _MIN_STABLE_SYMBOLS)
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, returning the fields described in :func:`identify_languages`."""
        entropies, lengths = cross_entropies(self.models, texts)
        scorable = (lengths > 0) & bool(self.models)
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        min_entropies = np.zeros(len(texts))
        rejected = lengths == 0
        if scorable.any():
            entropies = entropies[scorable]
            lengths = lengths[scorable]
            best_indices[scorable], min_entropies[scorable] = entropies.argmin(
                axis=1
            ), entropies.min(axis=1)
            scores[scorable] = np.exp(
                _log_posteriors(entropies, lengths, self.sharpness).max(axis=1)
            )
            rejected[scorable] = (
                self.strangeness(entropies, lengths) > self.max_strangeness
            )
        fields = [
            pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            scores,
            pa.array(min_entropies, mask=~scorable),
            rejected,
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "cross_entropy", "rejected"]
        )


def fit_language_identifier(
    labelled: DataFrame, false_rejection_rate: float = 0.001, max_grams: int = 2**21
) -> LanguageIdentifier:
    """Fit a language identifier on (text, lang) rows, ignoring those with a null in either column or no letters.

    Character 4-grams are counted in Spark without deduplicating rows. Models trained on three quarters of the texts
    score the held-out quarter to calibrate the scores and the rejection threshold. The final models are trained on
    all texts.

    Args:
        false_rejection_rate: the fraction of in-distribution texts that may be rejected.
        max_grams: maximum 4-grams across all models, which bounds the data collected to the driver and sent to tasks.
            The budget is split evenly; a language that exceeds it keeps its most frequent 4-grams and backs off
            for the rest.
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    examples = labelled.select(
        "text", F.col("lang").cast("string"), is_holdout.alias("held_back")
    ).dropna()
    with scratch_tables(labelled.sparkSession) as save:
        counts = map_batches(
            examples, _count_grams, "lang string, gram long, count long, held_back long"
        )
        counts = counts.groupBy("lang", "gram").agg(
            *(F.sum(name).alias(name) for name in ("count", "held_back"))
        )
        counts = _prune_rare_ngrams(save(counts), max_grams).toArrow().sort_by("gram")

    languages = tuple(sorted(counts["lang"].unique().to_pylist()))
    models = []
    trial_models = []
    for language in languages:
        language_counts = counts.filter(pc.field("lang") == language)
        ngrams = language_counts["gram"].to_numpy().view(np.uint64)
        total_counts = language_counts["count"].to_numpy()
        models.append(CharacterModel.estimate(ngrams, total_counts))
        trial_models.append(
            CharacterModel.estimate(
                ngrams, total_counts - language_counts["held_back"].to_numpy()
            )
        )
    trial = LanguageIdentifier(languages, tuple(trial_models))
    return replace(
        _calibrate(trial, examples.where("held_back"), false_rejection_rate),
        models=tuple(models),
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict the language of each row's full ``text``. No shuffle is required.

    Adds these columns, replacing any with the same name:

    - ``lang_pred``: the language with the lowest cross-entropy, with ties broken alphabetically;
    - ``score``: the calibrated probability that the prediction is correct, among the trained languages;
    - ``cross_entropy``: bits per character under the predicted language's model;
    - ``rejected``: whether the text fits that language too poorly to trust the prediction.

    Texts that are null or have no letters get ``und`` with score 0 and are rejected. If the identifier has no
    languages, other texts also get ``und`` but aren't rejected, as there is no model to score them. Very long texts are
    scored in chunks without truncation. Duplicate rows get identical predictions, and empty input yields empty output.
    """
    return flatten_struct(*with_temp_column(docs, _language_prediction(identifier)))


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out rows that :func:`identify_languages` would reject, leaving the rest unchanged."""
    docs, prediction_col = with_temp_column(docs, _language_prediction(identifier))
    return docs.where(~F.col(prediction_col)["rejected"]).drop(prediction_col)


def _language_prediction(identifier: LanguageIdentifier) -> Column:
    @F.arrow_udf(
        "lang_pred string, score double, cross_entropy double, rejected boolean"
    )
    def predict_language(texts: pa.Array) -> pa.Array:
        return identifier.predict(texts)

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again when filtering on its result.
    return predict_language.asNondeterministic()("text")


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        groups = (
            batch.select(["lang", "held_back"])
            .to_pandas()
            .groupby(["lang", "held_back"])
        )
        for (language, is_holdout), rows in groups.indices.items():
            ngrams, counts = count_ngrams(batch["text"].take(rows))
            lang = pa.repeat(language, len(ngrams))
            yield {
                "lang": lang,
                "gram": ngrams.view(np.int64),
                "count": counts,
                "held_back": counts * is_holdout,
            }


def _prune_rare_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Drop n-grams below the lowest power-of-two count that keeps each language within its share of ``max_grams``."""
    max_per_language = max_grams // max(counts.select("lang").distinct().count(), 1)
    binned_counts = counts.withColumn("level", F.floor(F.log2("count")))
    language_window = Window.partitionBy("lang").orderBy(F.desc("level"))
    bin_totals = (
        binned_counts.groupBy("lang", "level")
        .count()
        .withColumn("grams", F.sum("count").over(language_window))
    )
    return binned_counts.join(
        bin_totals.where(F.col("grams") <= max_per_language),
        ["lang", "level"],
        "left_semi",
    ).drop("level")


def _calibrate(
    trial: LanguageIdentifier, holdout: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Return a copy of ``trial`` with its sharpness and rejection threshold calibrated on ``holdout``.

    The sharpness minimizes log loss, and the threshold keeps rejections within ``false_rejection_rate``.
    The threshold is at least 0 so that a small, clean holdout set can't cause ordinary text to be rejected.
    """
    losses = F.array(*(F.sum(F.col("losses")[i]) for i in range(len(_SHARPNESS_GRID))))
    scored = map_batches(holdout, _try_out, "step long, losses array<double>", trial)
    histogram = sorted(scored.groupBy("step").agg(F.count("*"), losses).collect())
    if not histogram:
        return trial
    bins, text_counts, losses = map(np.array, zip(*histogram))
    threshold = (
        np.quantile(
            bins, 1 - false_rejection_rate, weights=text_counts, method="inverted_cdf"
        )
        / _STEPS_PER_BIT
    )
    sharpness = _SHARPNESS_GRID[losses.sum(axis=0).round(6).argmin()]
    return replace(
        trial, sharpness=float(sharpness), max_strangeness=max(float(threshold), 0.0)
    )


def _try_out(
    batches: Iterable[pa.RecordBatch], trial: LanguageIdentifier
) -> Iterator[Columns]:
    for batch in batches:
        labels = (
            pc.index_in(batch["lang"], pa.array(trial.languages, batch["lang"].type))
            .fill_null(-1)
            .to_numpy()
        )
        entropies, lengths = cross_entropies(trial.models, batch["text"])
        if (scorable := (lengths > 0) & (labels >= 0)).any():
            entropies, lengths, label_indices = (
                entropies[scorable],
                lengths[scorable],
                (np.arange(scorable.sum()), labels[scorable]),
            )
            losses = [
                -_log_posteriors(entropies, lengths, sharpness)[label_indices]
                for sharpness in _SHARPNESS_GRID
            ]
            bins = np.ceil(trial.strangeness(entropies, lengths) * _STEPS_PER_BIT)
            yield {
                "step": bins.astype(np.int64),
                "losses": np.transpose(losses).tolist(),
            }


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return per-language log posteriors. Logits scale with sqrt(length) because symbols aren't independent."""
    logits = (
        sharpness
        * np.sqrt(lengths)[:, None]
        * (entropies.min(axis=1, keepdims=True) - entropies)
    )
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
