"""Builders for small test tables. All names, notes and messages in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitmetry.schemas import MEASURES, Table
from pitmetry.sources.store import Store

START_TIME = datetime(2025, 3, 31, 23, 30, tzinfo=timezone.utc)

ABSENT = object()


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START_TIME``, which is 30 minutes before midnight UTC."""
    return START_TIME + timedelta(seconds=seconds)


def make_reading(
    id: int, seconds: float | None = 0, machine_id: str | None = "A", **values
) -> dict:
    """Build a normal reading whose measures default to null."""
    timestamp = None if seconds is None else timestamp_at(seconds)
    return {
        "id": id,
        "timestamp": timestamp,
        "machine_id": machine_id,
        "alert_label": "Normal",
        **values,
    }


def make_request(
    request_id: int, route: str, seconds: float | None = None, **values
) -> dict:
    """Build a write request. ``seconds`` defaults to ``request_id``, so requests arrive in id order."""
    received_at = timestamp_at(request_id if seconds is None else seconds)
    return {
        "request_id": request_id,
        "received_at": received_at,
        "route": route,
        **values,
    }


def make_body(raw: Mapping[str, str] | None = None, **overrides) -> str:
    """Build a JSON message body from valid defaults and ``overrides``.

    Fields set to ``ABSENT`` are omitted. Values in ``raw`` are inserted verbatim, without JSON encoding.
    """
    message = {
        "machine_id": "A",
        "timestamp": "2025-04-01T00:00:00",
        "alert_label": "Normal",
    }
    message |= dict.fromkeys(MEASURES, 1.5) | overrides
    serialized = {
        key: json.dumps(value) for key, value in message.items() if value is not ABSENT
    } | dict(raw or {})
    return "{" + ", ".join(f'"{key}": {text}' for key, text in serialized.items()) + "}"


def make_deliveries(bodies: Iterable[str | None], seconds: float = 0) -> list[dict]:
    """Build one delivery per body, with ids starting at 0."""
    return [
        {"delivery_id": key, "received_at": timestamp_at(seconds), "body": body}
        for key, body in enumerate(bodies)
    ]


def _coerce_to_arrow_type(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_struct(data_type):
        return {
            field.name: _coerce_to_arrow_type(value.get(field.name), field.type)
            for field in data_type
        }
    return (
        Decimal(str(value))
        if value is not None and pa.types.is_decimal(data_type)
        else value
    )


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the table's schema. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    return pa.Table.from_pylist(
        [_coerce_to_arrow_type(row, pa.struct(schema)) for row in rows], schema
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_table(base_dir: str | Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Add one Parquet file to the table's directory, simulating a new batch of streaming input."""
    path = Path(base_dir) / f"{table.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never sees a partial file.
    pq.write_table(make_arrow_table(table, rows), path / ".incoming")
    (path / ".incoming").rename(path / f"part-{len(list(path.iterdir()))}.parquet")


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as plain values for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()),
        key=_nulls_first,
    )
    return [value for (value,) in rows] if len(columns) == 1 else rows


def _nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def with_read_counter(df: DataFrame, row_counter: Accumulator) -> DataFrame:
    """Wrap ``df`` so that each evaluation adds the number of rows read to ``row_counter``."""

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


class Crash(Exception):
    """Raised to simulate a process crash."""


class CrashingStore(Store):
    """A store over the same data that raises :class:`Crash` after committing ``writes`` more writes."""

    def __init__(self, store: Store, writes: int):
        super().__init__(store.spark, store.root, store.base)
        self.writes_left = writes

    def _finish(self, name, write):
        super()._finish(name, write)
        self.writes_left -= 1
        if self.writes_left <= 0:
            raise Crash(f"stopped after writing {name}")
