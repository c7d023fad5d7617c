"""Data sources and sinks resolved from command-line options."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pitmetry.schemas import INGESTED_READINGS, MESSAGES, REQUESTS
from pitmetry.sources.database import Database
from pitmetry.sources.queue import read_kafka_messages
from pitmetry.sources.store import Store
from pitmetry.sources.tables import ParquetFolder, TableSink
from pitmetry.streaming.following import ReadingsStream, StoredReadingsStream


class UsageError(Exception):
    """Raised when a command-line option is missing or invalid."""


class Deployment:
    """Provides lazy access to the store, its input directory, the database and the message queue."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options

    def required(self, option: str) -> Any:
        """Return the value of a command-specific option, raising ``UsageError`` if it is not set."""
        value = getattr(self.options, option)
        if value is None:
            raise UsageError(f"{self.options.name} needs --{option.replace('_', '-')}")
        return value

    @cached_property
    def folder(self) -> ParquetFolder:
        """The input directory for incoming data and base tables. Defaults to the store directory."""
        return ParquetFolder(self.spark, self.options.tables or self.required("store"))

    @cached_property
    def store(self) -> Store:
        """The writable table store, layered over the input directory."""
        return Store(self.spark, self.required("store"), self.folder)

    @cached_property
    def database(self) -> Database:
        """The database specified in the Spark session configuration."""
        try:
            return Database.from_settings(self.spark)
        except ValueError as error:
            raise UsageError(str(error)) from error

    @property
    def tables(self) -> TableSink:
        """The database if ``--database`` is set, otherwise the store."""
        return self.database if self.options.database else self.store

    @property
    def every(self) -> timedelta | None:
        """The streaming trigger interval, or None to process all available data and stop."""
        return (
            None
            if self.options.every is None
            else timedelta(seconds=self.options.every)
        )

    def messages(self) -> DataFrame:
        """Stream messages from Kafka if configured, otherwise from the input directory."""
        if self.options.kafka:
            return read_kafka_messages(self.spark, dict(self.options.kafka))
        return self.folder.stream(MESSAGES, spread=True)

    def readings(self) -> ReadingsStream:
        """Stream existing and new readings from the store, or from the input directory with ``--from-files``."""
        return (
            self.folder.stream(INGESTED_READINGS)
            if self.options.from_files
            else StoredReadingsStream(self.store)
        )

    def requests(self) -> DataFrame:
        """Stream write requests from the input directory."""
        return self.folder.stream(REQUESTS)
