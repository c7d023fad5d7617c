"""Jobs that import data from and export data to external systems."""

from __future__ import annotations

from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.labels import is_fault
from pitmetry.functions.numbers import or_default
from pitmetry.operators.catalog import build_config_documents
from pitmetry.operators.constraints import get_max_id
from pitmetry.operators.joins import build_machine_roster, with_machine
from pitmetry.operators.messages import encode_messages
from pitmetry.schemas import (
    BRANDS,
    CONFIGS,
    FLEET_TABLES,
    MACHINE_TYPES,
    MACHINES,
    READINGS,
)
from pitmetry.session import materialize
from pitmetry.sources.files import literal_glob
from pitmetry.sources.queue import read_file_messages
from pitmetry.sources.store import Store
from pitmetry.sources.tables import TableSource, TableSink
from pitmetry.streaming.ingest import start_ingest

# Gzip files are not splittable, so cap each file at about 128 MB of uncompressed text.
_GZIP_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 250_000}


class ExportResult(NamedTuple):
    """The output directory of an export and the rows written to it."""

    folder: str
    rows: DataFrame


def copy_fleet_tables(source: TableSource, target: TableSink) -> list[str]:
    """Overwrite the fleet tables in ``target`` with those that exist in ``source`` and return their names."""
    source_tables = [table for table in FLEET_TABLES if source.exists(table)]
    for table in source_tables:
        target.replace(table, source.read(table))
    return [table.name for table in source_tables]


def publish_readings(
    source: TableSource, store: Store, compress: bool = False
) -> ExportResult:
    """Export readings from machines with a known type as JSON Lines that the ingest job can consume.

    Args:
        compress: Write gzip files, which :func:`load_message_files` reads directly. Every line
            repeats the same keys, so the output compresses well.
    """
    # Materialize the roster so Spark knows its size and can broadcast it when small, without shuffling the readings.
    roster = materialize(
        build_machine_roster(source.read(MACHINES), source.read(MACHINE_TYPES))
    )
    messages = encode_messages(with_machine(source.read(READINGS), roster))
    writer = messages.select("body").write.options(
        **(_GZIP_WRITE_OPTIONS if compress else {})
    )
    output_dir = store.publish("outbox", writer.text)
    return ExportResult(
        output_dir, messages.select("id", "machine_id", "type_name", "body")
    )


def export_configs(source: TableSource, store: Store) -> ExportResult:
    """Export each named model's configuration as a nested JSON document."""
    documents = build_config_documents(
        *map(source.read, (CONFIGS, MACHINE_TYPES, BRANDS))
    )
    output_dir = store.publish("config_documents", documents.write.json)
    return ExportResult(
        output_dir,
        store.spark.read.schema(documents.schema).json(literal_glob(output_dir)),
    )


def load_message_files(store: Store, input_dir: str) -> DataFrame:
    """Append valid messages from ``input_dir`` to the readings history in one batch and quarantine invalid ones.

    Readings are stamped with the load time and assigned ids above the current maximum. Files loaded by an
    earlier run are skipped. Returns a per-machine summary of existing and newly added rows.
    """
    messages = read_file_messages(store.spark, input_dir)
    previous_writes = store.writes(READINGS.name)
    # Scan the history only once: the per-machine stats are used for both id assignment and the summary.
    existing_stats = materialize(
        _id_stats_per_machine(store.read_as_of(READINGS, previous_writes))
    )
    start_ingest(
        messages,
        store,
        feed="files",
        highest_stored_id=get_max_id(existing_stats, "last_id"),
    ).awaitTermination()
    new_writes = takewhile(
        lambda write: write not in previous_writes[-1:], store.history(READINGS.name)
    )
    new_readings = store.read_writes(READINGS, list(new_writes))

    return (
        existing_stats.unionByName(new_readings, allowMissingColumns=True)
        .groupBy("machine_id")
        .agg(
            or_default(F.sum("readings"), 0).alias("old_rows"),
            F.count("id").alias("new_rows"),
            F.count_if(is_fault()).alias("new_faults"),
            F.sum("oil_temp_c").cast("decimal(28,2)").alias("new_oil_temp_sum"),
            # New ids are greater than all existing ids, so none is double-counted.
            (or_default(F.sum("ids"), 0) + F.count_distinct("id")).alias(
                "distinct_ids"
            ),
        )
    )


def _id_stats_per_machine(readings: DataFrame) -> DataFrame:
    """Compute each machine's row count (``readings``), distinct id count (``ids``) and maximum id (``last_id``)."""
    id_counts = readings.groupBy("machine_id", "id").count()
    return id_counts.groupBy("machine_id").agg(
        F.sum("count").alias("readings"),
        F.count("id").alias("ids"),
        F.max("id").alias("last_id"),
    )
