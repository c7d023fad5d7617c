"""Bulk registration: derive brands, sites, numbered machines and configurations from registration batches.

Each function returns only the rows to insert, so registration is idempotent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitmetry.functions.fleet import (
    TYPE_SETTINGS,
    in_list,
    format_machine_id,
    type_defaults,
)
from pitmetry.operators.constraints import (
    apply_defaults,
    assign_ids,
    build_missing_rows,
)
from pitmetry.operators.joins import with_lookup_id, with_lookup_name
from pitmetry.operators.ranking import get_first_per_key
from pitmetry.schemas import (
    BRANDS,
    CONFIGS,
    MACHINE_TYPES,
    MACHINES,
    MACHINE_MODEL_KEYS,
    SITES,
)

# Target size of the per-row arrays of brands or machine numbers that are exploded.
_LIST_SIZE = 1000

_LOT_COLUMNS = (
    "brand_name",
    "tag",
    "quantity",
    "type_name",
    "site_name",
    "elevation",
    "date_achat",
)


def extract_brands(batches: DataFrame) -> DataFrame:
    """Extract the brands referenced by batches as rows for the brand table."""
    return batches.select(
        "batch_id",
        F.col("brand_name").alias("name"),
        F.col("brand_country").alias("country"),
    )


def extract_sites(batches: DataFrame) -> DataFrame:
    """Extract the sites referenced by batches as rows for the site table."""
    return batches.select(
        "batch_id",
        F.col("site_name").alias("name"),
        F.col("site_type").alias("type"),
        F.col("elevation").alias("elevation_base"),
    )


def _filter_machine_orders(batches: DataFrame) -> DataFrame:
    return batches.filter(F.col("tag").isNotNull() & (F.col("quantity") >= 1))


def build_single_brand_lots(batches: DataFrame, brands: DataFrame) -> DataFrame:
    """Build one lot per batch that specifies a brand. ``brand_id`` is null if the brand is unknown."""
    branded_batches = _filter_machine_orders(batches).filter(
        F.col("brand_name").isNotNull()
    )
    return with_lookup_id(branded_batches, brands, BRANDS)


def build_per_brand_lots(batches: DataFrame, brands: DataFrame) -> DataFrame:
    """Expand each batch without a brand into one lot per non-excluded brand.

    If ``brands`` has a ``batch_id``, a brand applies only from that batch onward. Brands are bucketed into
    arrays of bounded size, so lots are generated in the batches' partitions regardless of the brand count.
    """
    num_buckets = max(1, math.ceil(brands.count() / _LIST_SIZE))
    first_batch_id = (
        F.col("batch_id") if "batch_id" in brands.columns else F.lit(None).cast("long")
    )
    brand = F.struct(
        "brand_id", F.col("name").alias("brand_name"), first_batch_id.alias("since")
    )
    brand_buckets = brands.groupBy(
        F.pmod(F.hash("brand_id"), F.lit(num_buckets)).alias("shelf")
    ).agg(F.collect_list(brand).alias("brands"))
    return (
        _filter_machine_orders(batches)
        .filter(F.col("brand_name").isNull())
        .drop("brand_name")
        .withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))))
        .join(brand_buckets, "shelf")
        .select("*", F.inline("brands"))
        .filter(~in_list(F.col("brand_name"), F.col("excluded_brands")))
        .filter(F.col("since").isNull() | (F.col("since") <= F.col("batch_id")))
        .drop("shelf", "brands", "since")
    )


def build_new_machines(
    lots: DataFrame, machines: DataFrame, types: DataFrame, sites: DataFrame
) -> DataFrame:
    """Expand lots into machines numbered from 1, keeping ``batch_id`` and skipping existing ids.

    Id conflicts are resolved by earliest batch, then oldest brand, since different brands can share
    the same three-letter id prefix.
    """
    resolved_lots = with_lookup_id(
        with_lookup_id(_resolve_id_ranges(lots), types, MACHINE_TYPES), sites, SITES
    )
    chunk_start = F.col("start")
    last_number = F.col("quantity")
    candidate_machines = (
        resolved_lots.withColumn(
            "start",
            F.explode(F.sequence("first_number", last_number, F.lit(_LIST_SIZE))),
        )
        .hint("rebalance")
        .withColumn(
            "number",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + (_LIST_SIZE - 1), last_number)
                )
            ),
        )
        .select(
            format_machine_id(F.col("brand_name"), F.col("tag"), F.col("number")).alias(
                "machine_id"
            ),
            "batch_id",
            *MACHINES.links,
            F.col("elevation").alias("niveau_elevation_machine"),
            "date_achat",
        )
    )
    return apply_defaults(
        candidate_machines.join(machines, "machine_id", "left_anti"), MACHINES
    )


def _resolve_id_ranges(lots: DataFrame) -> DataFrame:
    """Assign each lot a non-overlapping id range starting at ``first_number``, dropping lots with an empty range.

    A series is a set of ids that differ only in their number. Each range starts after those of earlier
    lots in its series, so an id is generated only once even if several batches request it.
    """
    priority_cols = ["batch_id", "brand_id"]
    series = format_machine_id(F.col("brand_name"), F.col("tag"), F.lit(0)).alias(
        "series"
    )
    series_lots = lots.select(series, *priority_cols, *_LOT_COLUMNS)
    # Only the first lot per quantity can get ids, so deduplicate to keep the window small for skewed series.
    candidate_lots = get_first_per_key(
        series_lots, ["series", "quantity"], priority_cols
    )
    preceding_window = (
        Window.partitionBy("series")
        .orderBy(*priority_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_allocated = F.coalesce(F.max("quantity").over(preceding_window), F.lit(0)).cast(
        "long"
    )
    return candidate_lots.withColumn("first_number", max_allocated + 1).filter(
        F.col("first_number") <= F.col("quantity")
    )


def build_named_model_configs(
    batches: DataFrame, configs: DataFrame, types: DataFrame, brands: DataFrame
) -> DataFrame:
    """Build the configurations that batches specify for known, unconfigured models, keeping ``batch_id``."""
    config_batches = batches.filter(F.col("temp_threshold_max").isNotNull())
    candidates = with_lookup_id(
        with_lookup_id(config_batches, types, MACHINE_TYPES, "inner"),
        brands,
        BRANDS,
        "inner",
    )
    return build_missing_rows(
        configs,
        candidates.select("batch_id", *MACHINE_MODEL_KEYS, *TYPE_SETTINGS),
        CONFIGS,
        ["batch_id"],
    )


def get_distinct_models(machines: DataFrame) -> DataFrame:
    """Return the distinct machine models in use."""
    return machines.select(*MACHINE_MODEL_KEYS).distinct()


def find_unconfigured_models(machines: DataFrame, configs: DataFrame) -> DataFrame:
    """Find models in use with no matching configuration. A null type or brand never matches."""
    return get_distinct_models(machines).join(
        configs.select(*MACHINE_MODEL_KEYS), list(MACHINE_MODEL_KEYS), "left_anti"
    )


def build_default_configs(
    machines: DataFrame, configs: DataFrame, types: DataFrame
) -> DataFrame:
    """Build a configuration for each unconfigured model from its machine type's defaults."""
    models = with_lookup_name(
        find_unconfigured_models(machines, configs), types, MACHINE_TYPES
    )
    settings = models.withColumns(type_defaults(F.col("type_name"))).drop("type_name")
    return apply_defaults(
        assign_ids(settings, configs, CONFIGS.key, MACHINE_MODEL_KEYS), CONFIGS
    )
