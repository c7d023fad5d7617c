"""Jobs that build and load the stored fault signature libraries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.schemas import READINGS, define_derived_table
from pitmetry.similarity.clusters import cluster_faults
from pitmetry.similarity.cover import select_covering_signatures
from pitmetry.similarity.matching import LIBRARY_SIZE, build_signatures
from pitmetry.similarity.vectors import FULL_SCALE, Scaling, compute_fleet_scaling
from pitmetry.sources.store import Store
from pitmetry.sources.tables import TableSource

logger = logging.getLogger(__name__)

_LIBRARY_COLUMNS = {
    "id": "bigint",
    "machine_id": "string",
    "alert_label": "string",
    "timestamp": "timestamp",
    "vector": "array<double>",
}

SIGNATURES = define_derived_table("anomaly_signatures", **_LIBRARY_COLUMNS)
COVERING_SIGNATURES = define_derived_table("covering_signatures", **_LIBRARY_COLUMNS)
# Store the means and standard deviations on every row so the vectors and their scaling are replaced atomically.
STANDARDIZED_SIGNATURES = define_derived_table(
    "standardized_signatures",
    **_LIBRARY_COLUMNS,
    means="array<double>",
    deviations="array<double>",
)
SIGNATURE_CLUSTERS = define_derived_table(
    "signature_clusters", cluster_no="int", size="bigint", centre="array<double>"
)


def rebuild_library(source: TableSource, store: Store, size: int = LIBRARY_SIZE) -> int:
    """Rebuild the library from the first ``size`` faults in the history and return the signature count."""
    store.replace(SIGNATURES, build_signatures(source.read(READINGS), size))
    count = store.read(SIGNATURES).count()
    logger.info("The library holds %d signatures", count)
    return count


def rebuild_standardized_library(
    source: TableSource, store: Store, size: int = LIBRARY_SIZE
) -> None:
    """Rebuild the library whose features are standardized with fleet-wide means and standard deviations."""
    readings = source.read(READINGS)
    scaling = compute_fleet_scaling(readings)
    means, stddevs = (F.lit(list(values)) for values in zip(*scaling.values()))
    library = build_signatures(readings, size, scaling)
    store.replace(
        STANDARDIZED_SIGNATURES,
        library.withColumns({"means": means, "deviations": stddevs}),
    )


def load_standardized_library(store: Store) -> tuple[DataFrame, Scaling]:
    """Return the standardized library and the scaling to apply to readings before comparing them with it."""
    library = store.read(STANDARDIZED_SIGNATURES)
    scaling_row = library.select("means", "deviations").first()
    return library.select(*_LIBRARY_COLUMNS), (
        dict(zip(FULL_SCALE, zip(*scaling_row))) if scaling_row else FULL_SCALE
    )


def rebuild_covering_library(source: TableSource, store: Store) -> DataFrame:
    """Rebuild the library that covers all recorded faults, and return each fault with its assigned signature."""
    assignments = select_covering_signatures(source.read(READINGS))
    store.replace(
        COVERING_SIGNATURES, assignments.filter(F.col("id") == F.col("signature_id"))
    )
    return assignments


def rebuild_clusters(source: TableSource, store: Store) -> DataFrame:
    """Rebuild the fault cluster centroids and sizes, and return each fault with its assigned cluster."""
    clusters = cluster_faults(source.read(READINGS))
    store.replace(SIGNATURE_CLUSTERS, clusters.centres)
    return clusters.members
