"""Conversion between JSON queue messages and typed readings."""

from __future__ import annotations

from datetime import timedelta
from functools import lru_cache, reduce
from operator import and_, or_

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import (
    ONLINE_GAP,
    iso_timestamp,
    to_micros,
    micros_between,
    parse_timestamp,
)
from pitmetry.functions.strict_json import (
    deduplicate_entries,
    parse_object_fields,
    parse_object_map,
    parse_flat_object,
    quote_numbers,
    value_kind,
)
from pitmetry.schemas import MEASURES, NORMAL, READINGS

MESSAGE_FIELDS = {
    "machine_id": "string",
    "timestamp": "string",
    "alert_label": "string",
    **MEASURES,
}
MESSAGE_KEYS = tuple(MESSAGE_FIELDS)
REQUIRED_KEYS = ("machine_id", *MEASURES)

_DECIMAL_NUMBER = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

# Matches exponents of values that round to 0 but are unsafe to cast: "1e-99999999" would block a task
# for minutes, and "0e99" would be treated as a 100-digit number.
_ZERO_VALUE_EXPONENT = r"[eE]-0*[1-9]\d{4,}|\A(\s*[+-]?[0.]++)[eE]\+?\d+"


def encode_messages(readings: DataFrame) -> DataFrame:
    """Serialize each reading to a single-line JSON ``body`` that round-trips through :func:`decode_messages`."""
    values = {key: F.col(key) for key in MESSAGE_KEYS}
    values["timestamp"] = iso_timestamp(F.col("timestamp"), with_offset=False)
    message = F.struct(*(value.alias(key) for key, value in values.items()))
    return readings.withColumn(
        "body", F.to_json(message, {"ignoreNullFields": "false"})
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse ``body`` into machine_id, message_time, alert_label and the measures, and add ``reason``.

    Measures are rounded directly from their JSON text to the stored precision. They may be null or
    quoted, but not missing. A missing label defaults to ``Normal``. ``reason`` is null for a valid message,
    otherwise the first failed check: malformed, missing_key, bad_number, overflow, label_too_long.
    """
    for columns in _build_decoding_steps(messages.sparkSession.sparkContext):
        messages = messages.withColumns(columns)
    return messages.drop("_quick", "_variants", "_careful", "_values")


@lru_cache(maxsize=1)
def _build_decoding_steps(_context: SparkContext) -> tuple[dict[str, Column], ...]:
    """Build the decoding expressions, cached per SparkContext to avoid rebuilding them for each micro-batch.

    Nearly all messages are flat and complete, so a fast path parses them directly into typed columns.
    The rest fall back to variant parsing and per-field validation.
    """
    fast_path = F.col("_quick")
    variants = F.col("_variants")
    fallback = F.col("_careful")
    is_complete = reduce(
        and_,
        (fast_path[key].isNotNull() for key in MESSAGE_KEYS),
        fast_path["_corrupt"].isNull(),
    )
    values = {key: F.col(f"_values.{key}") for key in MESSAGE_KEYS}
    values["message_time"] = parse_timestamp(values.pop("timestamp"))
    reason = F.coalesce(
        F.when(fast_path.isNull(), _rejection_reason(variants, fallback)),
        F.when(
            F.length(values["alert_label"]) > READINGS.lengths["alert_label"],
            "label_too_long",
        ),
    )
    return (
        {"_quick": parse_flat_object(F.col("body"), MESSAGE_FIELDS)},
        {"_quick": F.when(is_complete, fast_path)},
        {
            "_variants": parse_object_fields(
                F.when(fast_path.isNull(), quote_numbers(F.col("body"))), MESSAGE_KEYS
            )
        },
        {"_careful": _cast_variants(variants)},
        {"_values": F.coalesce(fast_path, fallback)},
        {**values, "reason": reason},
    )


def _cast_variants(variants: Column) -> Column:
    """Cast a message's variant fields to the fast-path schema. Values that fail to cast become null."""
    values = {key: variants[key].try_cast("string") for key in MESSAGE_KEYS}
    for name, sql_type in MEASURES.items():
        values[name] = F.regexp_replace(
            values[name], _ZERO_VALUE_EXPONENT, "$1e-9999"
        ).try_cast(sql_type)
    values["alert_label"] = F.when(variants["alert_label"].isNull(), NORMAL).otherwise(
        values["alert_label"]
    )
    values["_corrupt"] = F.lit(None)
    return F.when(
        variants.isNotNull(),
        F.struct(*(value.alias(key) for key, value in values.items())),
    )


def _rejection_reason(variants: Column, values: Column) -> Column:
    """Return the rejection reason given a message's raw ``variants`` and cast ``values``, or null if valid."""

    def has_value(value: Column) -> Column:
        return value.try_cast("string").isNotNull()

    def is_non_numeric(value: Column) -> Column:
        return ~value.try_cast("string").rlike(_DECIMAL_NUMBER)

    failed_casts = F.filter(
        F.array(*(F.when(values[name].isNull(), variants[name]) for name in MEASURES)),
        has_value,
    )
    return (
        F.when(variants.isNull(), "malformed")
        .when(
            reduce(or_, (variants[key].isNull() for key in REQUIRED_KEYS)),
            "missing_key",
        )
        .when(F.exists(failed_casts, is_non_numeric), "bad_number")
        .when(F.size(failed_casts) > 0, "overflow")
    )


def validate_messages(messages: DataFrame, machines: DataFrame) -> DataFrame:
    """Decode messages and also flag non-null machine ids missing from ``machines`` as unknown_machine."""
    known_machines = machines.select("machine_id", F.lit(True).alias("_known"))
    is_unknown = F.col("machine_id").isNotNull() & F.col("_known").isNull()
    return (
        decode_messages(messages)
        .join(known_machines, "machine_id", "left")
        .withColumn(
            "reason", F.coalesce("reason", F.when(is_unknown, "unknown_machine"))
        )
        .drop("_known")
    )


def extract_valid_readings(messages: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the decoded messages that pass validation."""
    return (
        validate_messages(messages, machines)
        .filter(F.col("reason").isNull())
        .drop("reason", "body")
    )


def with_message_identifiers(messages: DataFrame) -> DataFrame:
    """Add is_object, machine_id and message_time without full validation. Invalid identifiers become null."""
    raw_machine_id = F.col("_message.machine_id")
    return messages.select(
        "*",
        parse_object_fields(F.col("body"), ("machine_id", "timestamp")).alias(
            "_message"
        ),
    ).select(
        *messages.columns,
        F.col("_message").isNotNull().alias("is_object"),
        F.when(
            value_kind(raw_machine_id) == "string", raw_machine_id.try_cast("string")
        ).alias("machine_id"),
        parse_timestamp(F.col("_message.timestamp").try_cast("string")).alias(
            "message_time"
        ),
    )


def stamp_event_time(
    messages: DataFrame, late_after: timedelta = ONLINE_GAP
) -> DataFrame:
    """Derive each JSON message's network delay and event time, which falls back to its arrival time."""
    delay = micros_between(F.col("message_time"), F.col("received_at"))
    return (
        with_message_identifiers(messages)
        .filter("is_object")
        .select(
            "delivery_id",
            F.coalesce("message_time", "received_at").alias("event_time"),
            F.col("received_at").alias("ingested_at"),
            F.when(F.col("message_time").isNull(), "arrival")
            .otherwise("message")
            .alias("time_source"),
            delay.alias("delay_us"),
            F.coalesce(delay > to_micros(late_after), F.lit(False)).alias("late"),
        )
    )


def profile_message_keys(messages: DataFrame) -> DataFrame:
    """Count deliveries by top-level key and JSON type to detect schema drift."""
    return (
        messages.select("received_at", parse_object_map(F.col("body")).alias("entries"))
        .select("received_at", F.inline(deduplicate_entries(F.col("entries"))))
        .groupBy(
            F.col("key").alias("key_name"),
            value_kind(F.col("value")).alias("value_kind"),
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("expected", F.col("key_name").isin(*MESSAGE_KEYS))
    )
