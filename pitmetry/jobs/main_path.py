"""End-to-end pipeline from queue ingestion to the served statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.jobs.statistics import MODEL_STATS, refresh_statistics
from pitmetry.operators.statistics import model_sums, named_models
from pitmetry.schemas import BRANDS, MACHINE_TYPES, MACHINES, MACHINE_MODEL_KEYS
from pitmetry.sources.store import Store
from pitmetry.streaming.ingest import read_ingested_readings, start_ingest


def queue_to_statistics(messages: DataFrame, store: Store) -> DataFrame:
    """Ingest all queued messages, then recompute and return per-model statistics with type and brand names.

    ``new_releves`` counts the readings ingested from messages. If any stage is interrupted, a rerun
    completes the work without writing duplicate deliveries.
    """
    start_ingest(messages, store).awaitTermination()
    refresh_statistics(store, store)

    model_key = F.struct(*MACHINE_MODEL_KEYS).alias("model")
    streamed_readings = read_ingested_readings(store).filter(
        F.col("delivery_id").isNotNull()
    )
    streamed_totals = model_sums(streamed_readings, store.read(MACHINES))
    model_stats = named_models(
        store.read(MODEL_STATS), store.read(MACHINE_TYPES), store.read(BRANDS)
    )
    return (
        model_stats.select("*", model_key)
        .join(
            streamed_totals.select(
                model_key, F.col("total_releves").alias("new_releves")
            ),
            "model",
            "left",
        )
        .fillna({"new_releves": 0})
        .select(
            *MACHINE_MODEL_KEYS,
            "type_name",
            "brand_name",
            "total_releves",
            "new_releves",
            "temp_moyenne",
            "vibration_moyenne",
        )
    )
