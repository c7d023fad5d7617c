"""Human-readable views of the fleet, model configurations and lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitmetry.functions.clock import iso_date
from pitmetry.functions.numbers import to_double, page_count
from pitmetry.operators.joins import with_lookup_name
from pitmetry.operators.monitoring import count_machines
from pitmetry.operators.ranking import with_rank
from pitmetry.operators.sequences import apply_window_steps, row_number
from pitmetry.schemas import BRANDS, MACHINE_TYPES, SITES

# Structure of an exported configuration: group -> field -> source column.
CONFIG_GROUPS = {
    "perf": {
        "fuel": "fuel_consumption_max_lh",
        "amp": "amperage_max_a",
        "idle": "idle_time_max_pct",
    },
    "mech": {
        "temp": "temp_threshold_max",
        "vib_v": "vibration_threshold_mm_s",
        "vib_a": "vibration_acceleration_g_max",
        "cycle": "cycle_time_nominal_s",
    },
    "fluid": {
        "visc_min": "oil_viscosity_min_cst",
        "visc_max": "oil_viscosity_max_cst",
        "si": "silicon_ppm_max",
        "water": "water_ppm_max",
        "tbn": "tbn_min",
    },
    "thermal": {
        "oil_p": "oil_pressure_min_bar",
        "sys_p": "pressure_nominal_bar",
        "exhaust": "exhaust_temp_max_c",
        "turbo": "turbo_pressure_max_bar",
        "filter": "filter_diff_pressure_max_bar",
    },
}

# Pages ending within this many rows use a top-k query, which avoids shuffling the machines table.
_SHALLOW_PAGINATION_ROWS = 10_000


def build_fleet_catalog(
    machines: DataFrame,
    types: DataFrame,
    brands: DataFrame,
    sites: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Return every machine with its type, brand and site names, plus any ``extra_columns``."""
    enriched_df = with_lookup_name(
        with_lookup_name(
            with_lookup_name(machines, types, MACHINE_TYPES), brands, BRANDS
        ),
        sites,
        SITES,
    )
    return enriched_df.select(
        "machine_id",
        *extra_columns,
        "type_name",
        "brand_name",
        "site_name",
        F.col("niveau_elevation_machine").alias("elevation"),
        iso_date(F.col("date_achat")).alias("date_text"),
        "status",
    )


def paginate_fleet_catalog(
    machines: DataFrame,
    types: DataFrame,
    brands: DataFrame,
    sites: DataFrame,
    page_size: int = 10,
    page: int | None = None,
) -> DataFrame:
    """Paginate the catalog by machine id, returning all pages or only ``page``. A page past the end is empty."""
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError("pages and their size count from 1")
    if page is not None and page * page_size <= _SHALLOW_PAGINATION_ROWS:
        top_k_df = with_rank(
            machines.orderBy("machine_id").limit(page * page_size), "machine_id"
        )
        numbered_df = top_k_df.withColumn("row_no", F.col("rank_no").cast("long"))
    else:
        numbered_df = apply_window_steps(
            machines, [], ["machine_id"], row_no=row_number()
        )
    paged_df = numbered_df.withColumn("page", page_count(F.col("row_no"), page_size))
    if page is not None:
        paged_df = paged_df.filter(F.col("page") == page)
    return (
        build_fleet_catalog(paged_df, types, brands, sites, "row_no", "page")
        .withColumn("total", count_machines(machines).scalar())
        .withColumn("total_pages", page_count(F.col("total"), page_size))
    )


def build_config_documents(
    configs: DataFrame, types: DataFrame, brands: DataFrame
) -> DataFrame:
    """Nest the limits of each model with a known type and brand in structs, ranked by name. Nulls become 0."""
    enriched_df = with_lookup_name(
        with_lookup_name(configs, types, MACHINE_TYPES, "inner"),
        brands,
        BRANDS,
        "inner",
    )
    group_structs = (
        F.struct(
            *(to_double(F.col(column)).alias(field) for field, column in fields.items())
        ).alias(group)
        for group, fields in CONFIG_GROUPS.items()
    )
    return with_rank(enriched_df, "type_name", "brand_name", "config_id").select(
        "config_id", "rank_no", "type_name", "brand_name", *group_structs
    )


def flatten_config_documents(documents: DataFrame) -> DataFrame:
    """Flatten the structs from :func:`build_config_documents` into columns like ``perf_fuel``."""
    flat_columns = {
        f"{group}_{field}": F.col(group)[field]
        for group, fields in CONFIG_GROUPS.items()
        for field in fields
    }
    return documents.withColumns(flat_columns).drop(*CONFIG_GROUPS)


def build_lookup_lists(
    brands: DataFrame, types: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the pick lists of brands, machine types and sites, each ranked by name."""

    def select_entries(
        kind: str, lookup_df: DataFrame, key: str, *extra_columns: Column
    ) -> DataFrame:
        return lookup_df.select(
            F.lit(kind).alias("kind"),
            F.col(key).alias("lookup_id"),
            "name",
            *extra_columns,
        )

    return (
        select_entries("brand", brands, BRANDS.key)
        .union(select_entries("type", types, MACHINE_TYPES.key))
        .unionByName(
            select_entries("site", sites, SITES.key, F.col("type").alias("site_type")),
            allowMissingColumns=True,
        )
        .withColumn(
            "rank_no",
            F.row_number().over(
                Window.partitionBy("kind").orderBy("name", "lookup_id")
            ),
        )
    )
