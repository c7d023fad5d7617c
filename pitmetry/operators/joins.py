"""Joins from readings to machines, model configurations and lookup tables.

No broadcast hints are used, because the machines table grows with the data. Spark broadcasts it while
it is under the session's auto-broadcast threshold. Above that it uses a shuffle join, and adaptive
query execution (AQE) splits skewed partitions. Aggregations avoid skew by reducing the readings to one
row per machine before joining.

AQE can't split a skewed join that shares its stage with an aggregation on the same key, so such
aggregations are materialized before they are joined to skewed data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.schemas import (
    BRANDS,
    CONFIGS,
    MACHINE_TYPES,
    MACHINE_MODEL_KEYS,
    SITES,
    Table,
)

# Alias for each lookup table's name column after a join.
_NAME_COLUMNS = {MACHINE_TYPES: "type_name", BRANDS: "brand_name", SITES: "site_name"}


def with_machine(
    df: DataFrame, machines: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add the given machine columns (default: all) by joining on machine_id."""
    return df.join(
        machines.select("machine_id", *columns) if columns else machines,
        "machine_id",
        how,
    )


def with_elevation(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Add the machine's elevation, null for an unknown machine."""
    return with_machine(readings, machines, "niveau_elevation_machine", how="left")


def join_machine_configs(
    machines: DataFrame, configs: DataFrame, *columns: str
) -> DataFrame:
    """Add config_id and the given config columns for each machine's model. A null type or brand never matches.

    Configurations are deduplicated to the oldest per model so that the join doesn't duplicate machines.
    """
    oldest_config = F.min_by(F.struct("config_id", *columns), "config_id")
    model_configs = (
        configs.groupBy(*MACHINE_MODEL_KEYS)
        .agg(oldest_config.alias("config"))
        .select(*MACHINE_MODEL_KEYS, "config.*")
    )
    return machines.join(model_configs, list(MACHINE_MODEL_KEYS), "left")


def with_limits(
    df: DataFrame, machines: DataFrame, configs: DataFrame, *columns: str
) -> DataFrame:
    """Inner-join to machines, adding their model keys, status, config_id and the given limit columns."""
    machine_configs = join_machine_configs(machines, configs, *columns)
    return with_machine(
        df, machine_configs, *MACHINE_MODEL_KEYS, "status", "config_id", *columns
    )


def effective_temperature_limit(configured_limit: Column) -> Column:
    """Return the configured oil temperature limit, or the default if it is null. Zero is a valid limit."""
    column = "temp_threshold_max"
    return F.coalesce(
        configured_limit, F.lit(CONFIGS.defaults[column]).cast(CONFIGS.columns[column])
    )


def with_lookup_name(
    df: DataFrame, lookup_df: DataFrame, table: Table, how: str = "left"
) -> DataFrame:
    """Resolve an id to type_name, brand_name or site_name."""
    return df.join(
        lookup_df.select(table.key, F.col("name").alias(_NAME_COLUMNS[table])),
        table.key,
        how,
    )


def with_lookup_id(
    df: DataFrame, lookup_df: DataFrame, table: Table, how: str = "left"
) -> DataFrame:
    """Resolve type_name, brand_name or site_name to its id, using the lowest id for duplicate names."""
    name_column = _NAME_COLUMNS[table]
    ids_by_name = lookup_df.groupBy(F.col("name").alias(name_column)).agg(
        F.min(table.key).alias(table.key)
    )
    return df.join(ids_by_name, name_column, how)


def build_machine_roster(machines: DataFrame, types: DataFrame) -> DataFrame:
    """Return machine_id and type_name for machines with a known type."""
    return with_lookup_name(machines, types, MACHINE_TYPES, "inner").select(
        "machine_id", "type_name"
    )
