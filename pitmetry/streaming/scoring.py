"""Scoring of incoming messages using fault signatures and a detector trained on historical readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitmetry.jobs.signatures import SIGNATURES, rebuild_library
from pitmetry.ml.detector import DETECTOR, build_detector_features
from pitmetry.ml.forest import MIN_ROWS, score
from pitmetry.operators.filters import has_min_rows
from pitmetry.operators.messages import extract_valid_readings
from pitmetry.schemas import MACHINES, READINGS, define_derived_table
from pitmetry.similarity.matching import match_signatures
from pitmetry.sources.models import load_model, save_model
from pitmetry.sources.store import Store
from pitmetry.streaming.runner import start_append_stream

SIMILARITY_ALERTS = define_derived_table(
    "similarity_alerts",
    delivery_id="bigint",
    machine_id="string",
    signature_id="bigint",
    score="double",
    fault_label="string",
    source_machine_id="string",
)

MESSAGE_SCORES = define_derived_table(
    "message_scores",
    delivery_id="bigint",
    machine_id="string",
    target="double",
    probability="double",
    predicted_anomaly_flag="double",
)

STREAM_DETECTOR = "stream_detector"


def start_similarity_alerts(
    messages: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Raise an alert for each valid message that matches a signature in the store's current library.

    Builds the signature library first if it does not exist.
    """
    if not store.exists(SIGNATURES):
        rebuild_library(store, store)

    def build_alerts(batch: DataFrame) -> DataFrame:
        readings = extract_valid_readings(
            batch, store.read(MACHINES)
        ).withColumnRenamed("delivery_id", "id")
        matches = match_signatures(readings, store.read(SIGNATURES), "machine_id")
        return matches.filter("matched").withColumnRenamed("id", "delivery_id")

    return start_append_stream(messages, store, SIMILARITY_ALERTS, build_alerts, every)


def start_fault_scoring(
    messages: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery | None:
    """Predict a fault probability for each valid message.

    The first run trains the detector on all historical readings and saves it, and restarts reuse that
    model. Returns None without starting a query if there is not enough training data.
    """
    model = load_model(store, STREAM_DETECTOR)
    if model is None:
        history = store.read(READINGS)
        if not has_min_rows(history, MIN_ROWS):
            return None
        model = DETECTOR.fit(build_detector_features(history, store.read(MACHINES)))
        save_model(store, STREAM_DETECTOR, model)

    def score_batch(batch: DataFrame) -> DataFrame:
        machines = store.read(MACHINES)
        scored = score(
            model,
            build_detector_features(extract_valid_readings(batch, machines), machines),
        )
        return scored.withColumnsRenamed(
            {"label": "target", "prediction": "predicted_anomaly_flag"}
        )

    return start_append_stream(messages, store, MESSAGE_SCORES, score_batch, every)
