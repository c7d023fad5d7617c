"""Fleet catalog and bulk registration queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.jobs import registration as job
from pitmetry.jobs.exchange import export_configs
from pitmetry.operators import catalog, joins, registration
from pitmetry.operators.constraints import filter_valid_candidates
from pitmetry.operators.ranking import get_first_per_key
from pitmetry.plans.workspace import TableSourceLike, new_store, read
from pitmetry.schemas import (
    BATCHES,
    BRANDS,
    CONFIGS,
    MACHINE_TYPES,
    MACHINES,
    MACHINE_MODEL_KEYS,
    SITES,
    Table,
)


def fleet_catalog_pages(
    spark: SparkSession,
    data: TableSourceLike,
    per_page: int = 10,
    page: int | None = None,
) -> DataFrame:
    """Return one page or all pages of the fleet catalog, with type, brand and site names."""
    return catalog.paginate_fleet_catalog(
        *read(spark, data, MACHINES, MACHINE_TYPES, BRANDS, SITES), per_page, page
    )


def machine_roster(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return machines that can be polled for telemetry (those with a known type), with their type name."""
    return joins.build_machine_roster(*read(spark, data, MACHINES, MACHINE_TYPES))


def config_catalog(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Export the limits of every named model as nested JSON, and return the flattened documents."""
    store = new_store(spark, data)
    return catalog.flatten_config_documents(export_configs(store, store).rows)


def lookup_lists(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return the lookup lists of brands, machine types and sites, each sorted by name."""
    return catalog.build_lookup_lists(*read(spark, data, BRANDS, MACHINE_TYPES, SITES))


def unconfigured_models(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return models that are in use but have no alert limits configured."""
    return registration.find_unconfigured_models(*read(spark, data, MACHINES, CONFIGS))


def fleet_bootstrap_job(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Build a full catalog from registration batches and machine types, and return its machines."""
    store = new_store(spark)
    job.bootstrap(store, *read(spark, data, BATCHES, MACHINE_TYPES))
    machines = joins.join_machine_configs(
        store.read(MACHINES), store.read(CONFIGS), "temp_threshold_max"
    )
    lookups = map(store.read, (MACHINE_TYPES, BRANDS, SITES))
    return catalog.build_fleet_catalog(
        machines, *lookups, "date_achat", "temp_threshold_max"
    ).select(
        "machine_id",
        "type_name",
        "brand_name",
        "site_name",
        "elevation",
        "date_achat",
        "status",
        "temp_threshold_max",
    )


def lookup_get_or_create(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Get or create each brand and site referenced by the batches, and return their ids and attributes."""
    store = new_store(spark, data)
    batches = store.read(BATCHES)
    new_brands, new_sites = job.create_lookups(store, batches)

    def resolve_lookup(
        kind: str,
        table: Table,
        candidates: DataFrame,
        created_df: DataFrame,
        **output_columns: str,
    ) -> DataFrame:
        names = filter_valid_candidates(candidates, table).select("name").distinct()
        return (
            get_first_per_key(store.read(table), ["name"], [table.key])
            .join(names, "name", "left_semi")
            .join(created_df.select(table.key, "batch_id"), table.key, "left")
            .select(
                F.lit(kind).alias("kind"),
                "name",
                F.col(table.key).alias("lookup_id"),
                F.col("batch_id").isNotNull().alias("created"),
                *(F.col(column).alias(name) for name, column in output_columns.items()),
            )
        )

    brands = resolve_lookup(
        "brand",
        BRANDS,
        registration.extract_brands(batches),
        new_brands,
        country="country",
    )
    site_columns = {"site_type": "type", "elevation_base": "elevation_base"}
    sites = resolve_lookup(
        "site", SITES, registration.extract_sites(batches), new_sites, **site_columns
    )
    return brands.unionByName(sites, allowMissingColumns=True)


def register_fleet(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Register machines from single-brand batches, and return the fleet with each new machine's batch id."""
    store = new_store(spark, data)
    existing_machines = store.read(MACHINES)
    return existing_machines.unionByName(
        job.register_named_brands(store, store.read(BATCHES)), allowMissingColumns=True
    )


def register_per_brand(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Register machines from batches that apply to every brand, and return the new machines."""
    store = new_store(spark, data)
    return job.register_every_brand(store, store.read(BATCHES)).select(
        "machine_id",
        "batch_id",
        *MACHINES.links,
        "niveau_elevation_machine",
        "date_achat",
        "status",
    )


def named_model_configs(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Add the configurations that batches specify by type and brand name, and return the new ones."""
    store = new_store(spark, data)
    return job.add_named_configs(store, store.read(BATCHES)).select(
        *MACHINE_MODEL_KEYS, "config_id", "batch_id", *CONFIGS.defaults
    )


def config_backfill(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Backfill unconfigured models with their type's defaults, and return the new configurations."""
    return job.backfill_configs(new_store(spark, data)).select(
        *MACHINE_MODEL_KEYS, "config_id", *CONFIGS.defaults
    )
