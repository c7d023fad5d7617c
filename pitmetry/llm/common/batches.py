"""Running NumPy code in tasks, on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitmetry.llm.common.ragged import group_offsets
from pitmetry.session import IntSetting

BATCH_BYTES = IntSetting("spark.pitmetry.llm.batchBytes", 8 * 2**20)

Columns = Mapping[str, Any]


def limit_batch_bytes(spark: SparkSession) -> None:
    """Bound the batches that Python workers get by their bytes, as 10,000 long texts would crowd an executor."""
    spark.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES.of(spark))
    )


def map_batches(
    rows: DataFrame,
    work: Callable[..., Iterable[Columns]],
    schema: str,
    *arguments: Any,
) -> DataFrame:
    """Run ``work(batches, *arguments)`` on each partition. It yields columns by name, which are cast to ``schema``."""
    limit_batch_bytes(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches, *arguments):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    run.__name__ = work.__name__.lstrip("_")
    return rows.mapInArrow(run, struct)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by ``key``, cut anew so that none ends inside a group. Groups must be bounded."""
    unfinished = []
    for batch in batches:
        batch = pa.concat_batches([*unfinished, batch])
        last_group = group_offsets(batch[key].to_numpy())[-2]
        unfinished = [batch[last_group:]]
        if last_group:
            yield batch[:last_group]
    yield from unfinished
