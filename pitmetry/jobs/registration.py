"""Jobs that create and extend the fleet tables from bulk registration batches.

Jobs that insert rows return them, each with its source ``batch_id``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.jobs.intake import reset_request_ledgers
from pitmetry.operators import registration
from pitmetry.operators.constraints import (
    apply_defaults,
    assign_ids,
    violates_constraints,
    build_missing_rows,
    select_new_rows,
)
from pitmetry.schemas import (
    BRANDS,
    CONFIGS,
    FLEET_TABLES,
    MACHINE_TYPES,
    MACHINES,
    SITES,
    Table,
)
from pitmetry.session import run_concurrently
from pitmetry.sources.store import Store
from pitmetry.sources.tables import empty_table


def _add(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Append the rows and return them as stored. Extra columns are written too, but table readers ignore them."""
    extended_table = replace(
        table,
        columns={name: table.columns.get(name, dtype) for name, dtype in df.dtypes},
    )
    store.append(extended_table, df)
    return store.read_writes(extended_table, [store.last_write(table.name)])


def create_lookups(store: Store, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert the missing brands and sites referenced by the batches, using the first valid occurrence of each."""

    def insert_missing(table: Table, candidates: DataFrame) -> DataFrame:
        return _add(
            store,
            table,
            build_missing_rows(store.read(table), candidates, table, ["batch_id"]),
        )

    brands, sites = run_concurrently(
        store.spark,
        partial(insert_missing, BRANDS, registration.extract_brands(batches)),
        partial(insert_missing, SITES, registration.extract_sites(batches)),
    )
    return brands, sites


def _register_machines(store: Store, lots: DataFrame) -> DataFrame:
    new_machines = registration.build_new_machines(
        lots, store.read(MACHINES), store.read(MACHINE_TYPES), store.read(SITES)
    )
    return _add(store, MACHINES, new_machines)


def register_named_brands(store: Store, batches: DataFrame) -> DataFrame:
    """Insert numbered machines for the batches that specify a brand."""
    return _register_machines(
        store, registration.build_single_brand_lots(batches, store.read(BRANDS))
    )


def register_every_brand(store: Store, batches: DataFrame) -> DataFrame:
    """For batches that specify no brand, insert numbered machines for every brand they don't exclude."""
    return _register_machines(
        store, registration.build_per_brand_lots(batches, store.read(BRANDS))
    )


def add_named_configs(store: Store, batches: DataFrame) -> DataFrame:
    """Insert the configurations specified in the batches for models that have none."""
    tables = map(store.read, (CONFIGS, MACHINE_TYPES, BRANDS))
    return _add(
        store, CONFIGS, registration.build_named_model_configs(batches, *tables)
    )


def backfill_configs(store: Store) -> DataFrame:
    """Backfill missing configurations for models in use with their machine type's defaults.

    A null type or brand never matches an existing configuration, so such a model gets another row on every run.
    """
    return _add(
        store,
        CONFIGS,
        registration.build_default_configs(
            *map(store.read, (MACHINES, CONFIGS, MACHINE_TYPES))
        ),
    )


def bootstrap(store: Store, batches: DataFrame, machine_types: DataFrame) -> None:
    """Reset the fleet tables and rebuild the catalog from ``batches`` in batch_id order.

    Each batch creates its brand and site if they don't exist, then registers its machines. An all-brands
    batch covers only the brands created up to that batch. Every model in use gets a default configuration.
    Telemetry, maintenance and the request ledgers are truncated. Result tables are left unchanged.
    """
    reset_request_ledgers(store)
    empty_tables = {table: empty_table(store.spark, table) for table in FLEET_TABLES}

    def rebuild_lookup(table: Table, candidates: DataFrame) -> DataFrame:
        deduplicated = select_new_rows(
            empty_tables[table],
            candidates.filter(F.col("name").isNotNull()),
            table.unique,
            ["batch_id"],
        )
        lookup = apply_defaults(
            assign_ids(deduplicated, empty_tables[table], table.key, ["batch_id"]),
            table,
        )
        store.replace(table, lookup)
        return lookup

    # Set an invalid site type to null instead of dropping the site, since machines still reference it.
    valid_site_type = F.when(~violates_constraints(SITES, ["type"]), F.col("type"))
    rebuilt_tables = (BRANDS, SITES, MACHINE_TYPES, MACHINES, CONFIGS)
    brands, sites, *_ = run_concurrently(
        store.spark,
        partial(rebuild_lookup, BRANDS, registration.extract_brands(batches)),
        partial(
            rebuild_lookup,
            SITES,
            registration.extract_sites(batches).withColumn("type", valid_site_type),
        ),
        partial(store.replace, MACHINE_TYPES, machine_types),
        *(
            partial(store.replace, table, empty_tables[table])
            for table in FLEET_TABLES
            if table not in rebuilt_tables
        ),
    )
    lots = registration.build_single_brand_lots(batches, brands).unionByName(
        registration.build_per_brand_lots(batches, brands)
    )
    store.replace(
        MACHINES,
        registration.build_new_machines(
            lots, empty_tables[MACHINES], machine_types, sites
        ),
    )
    store.replace(
        CONFIGS,
        registration.build_default_configs(
            store.read(MACHINES), empty_tables[CONFIGS], machine_types
        ),
    )
