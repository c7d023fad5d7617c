"""Telemetry queue sources. Each returns a stream with the columns delivery_id, received_at and body."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.sources.tables import UNLIMITED_FILE_AGE

_OFFSET_BITS = 48


def read_file_messages(spark: SparkSession, directory: str) -> DataFrame:
    """Stream text files with one message per line. delivery_id is null and received_at is the processing time."""
    return (
        spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        .text(str(directory))
        .select(
            F.lit(None).cast("long").alias("delivery_id"),
            F.current_timestamp().alias("received_at"),
            F.col("value").alias("body"),
        )
    )


def read_kafka_messages(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream messages from a single Kafka topic. Requires Spark's Kafka connector on the classpath."""
    return kafka_records_to_deliveries(
        spark.readStream.format("kafka").options(**options).load()
    )


def kafka_records_to_deliveries(records: DataFrame) -> DataFrame:
    """Convert the records of a single topic to deliveries, deriving delivery_id from partition and offset."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
        ).alias("delivery_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("body"),
    )
