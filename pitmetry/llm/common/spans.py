"""Utilities for removing spans from text. Spans are zero-based UTF-8 byte ranges with an exclusive stop."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.llm.common.rows import with_temp_column

SPANS_TYPE = "array<struct<start: long, stop: long>>"


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(SPANS_TYPE)


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside its sorted, disjoint ``spans``. Null text is treated as empty."""

    @F.arrow_udf("binary")
    def concat_segments(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                segments and b"".join(segments)
                for segments in _iter_segments_outside_spans(texts, span_lists)
            ],
            pa.binary(),
        )

    return F.coalesce(
        concat_segments(_text_if_has_spans(text, spans), spans),
        text.cast("binary"),
        F.lit(b""),
    )


def remove_spans(docs: DataFrame, spans: Column) -> DataFrame:
    """Remove sorted, disjoint spans from each document, including any character that a span partially covers.

    Documents left with only whitespace are dropped. Documents without spans are unchanged, even if empty or null.
    """

    @F.arrow_udf("string")
    def concat_decoded_segments(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts = (
            "".join(segment.decode(errors="ignore") for segment in segments or ())
            for segments in _iter_segments_outside_spans(texts, span_lists)
        )
        return pa.array(
            [text if text.strip() else None for text in cleaned_texts], pa.string()
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it once for the filter and again for the projection.
    docs, cleaned_col = with_temp_column(
        docs,
        concat_decoded_segments.asNondeterministic()(
            _text_if_has_spans(F.col("text"), spans), spans
        ),
    )
    is_unchanged = _text_if_has_spans(F.col("text"), spans).isNull()
    return (
        docs.filter(is_unchanged | F.col(cleaned_col).isNotNull())
        .withColumn("text", F.coalesce(cleaned_col, "text"))
        .drop(cleaned_col)
    )


def _text_if_has_spans(text: Column, spans: Column) -> Column:
    """Return the text as binary, or null if it has no spans, to avoid needlessly serialising it to Python."""
    return F.when(F.size(spans) > 0, text.cast("binary"))


def _iter_segments_outside_spans(
    texts: pa.Array, span_lists: pa.Array
) -> Iterator[list[bytes] | None]:
    for text, spans in zip(texts.to_pylist(), span_lists.to_pylist()):
        if text is None:
            yield None
        else:
            boundaries = [
                0,
                *(offset for span in spans for offset in (span["start"], span["stop"])),
                len(text),
            ]
            yield [
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            ]
