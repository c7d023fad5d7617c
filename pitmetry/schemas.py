"""Schemas and constraints for the fleet tables.

Parquet does not enforce constraints, so they are declared here as metadata and
:mod:`pitmetry.operators.constraints` validates incoming rows against them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True, eq=False)
class Table:
    """A named table with a declared schema.

    Attributes:
        columns: ordered mapping of column name to SQL type.
        key: primary key column.
        required: columns that must not be null or empty.
        unique: columns that form a unique constraint. Rows with a null in any of them never conflict.
        lengths: maximum length per string column, in characters.
        allowed: allowed non-null values per column.
        defaults: default values for columns omitted from new rows.
        links: mapping of foreign key column to referenced table. Null values are not checked.
        derived: whether a job produces the table. If so, it reads as empty until that job has run.
        day_of: timestamp column that a store partitions by day, so time range reads can prune partitions.
        ordered: whether rows must be applied in their logical order, regardless of file layout.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    links: Mapping[str, Table] = field(default_factory=dict)
    derived: bool = False
    day_of: str | None = None
    ordered: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )


def define_derived_table(name: str, /, **columns: str) -> Table:
    """Declare a table produced by a batch job or streaming query."""
    return Table(name, columns, derived=True)


NORMAL = "Normal"
ACTIVE = "Actif"
STATUS_BROKEN_DOWN = "En panne"

# A machine model is identified by its machine type and brand.
MACHINE_MODEL_KEYS = ("type_id", "brand_id")

# Sensor measure columns and their stored precision. Zero usually means the sensor is not installed.
MEASURES = {
    "fuel_consumption_lh": "decimal(10,2)",
    "amperage": "decimal(10,4)",
    "idle_time_pct": "decimal(5,2)",
    "vibration_rms_mm_s": "decimal(10,4)",
    "vibration_accel_g": "decimal(10,4)",
    "hours_hmr": "decimal(12,2)",
    "cycle_speed_s": "decimal(10,2)",
    "oil_viscosity_cst": "decimal(10,2)",
    "silicon_ppm": "decimal(10,2)",
    "water_ppm": "decimal(10,2)",
    "tbn_value": "decimal(10,2)",
    "oil_temp_c": "decimal(10,2)",
    "oil_pressure_bar": "decimal(10,2)",
    "exhaust_temp_c": "decimal(10,2)",
    "turbo_boost_bar": "decimal(10,2)",
    "filter_diff_pressure_bar": "decimal(10,2)",
    "ambient_temp": "decimal(5,2)",
    "humidity_percent": "decimal(5,2)",
}

# Alert limit and nominal value columns for a machine model, as (SQL type, default).
_CONFIG_COLUMN_SPECS = {
    "fuel_consumption_max_lh": ("decimal(10,2)", None),
    "amperage_max_a": ("decimal(10,2)", None),
    "idle_time_max_pct": ("decimal(5,2)", 15),
    "temp_threshold_max": ("decimal(10,2)", 85),
    "vibration_threshold_mm_s": ("decimal(10,2)", 5),
    "vibration_acceleration_g_max": ("decimal(10,2)", 2),
    "cycle_time_nominal_s": ("decimal(10,2)", None),
    "oil_viscosity_min_cst": ("decimal(10,2)", None),
    "oil_viscosity_max_cst": ("decimal(10,2)", None),
    "silicon_ppm_max": ("decimal(10,2)", 20),
    "water_ppm_max": ("decimal(10,2)", 500),
    "tbn_min": ("decimal(10,2)", 6),
    "oil_pressure_min_bar": ("decimal(10,2)", 3.5),
    "pressure_nominal_bar": ("decimal(10,2)", 100),
    "exhaust_temp_max_c": ("decimal(10,2)", 650),
    "turbo_pressure_max_bar": ("decimal(10,2)", 2.5),
    "filter_diff_pressure_max_bar": ("decimal(10,2)", 1.5),
    "avg_consumption_kwh": ("decimal(10,2)", 20),
}

# Limits that a change request can update, mapping request field to configuration column.
ADJUSTABLE_LIMITS = {
    "fuel": "fuel_consumption_max_lh",
    "amp": "amperage_max_a",
    "idle": "idle_time_max_pct",
    "temp": "temp_threshold_max",
    "vib_v": "vibration_threshold_mm_s",
    "vib_a": "vibration_acceleration_g_max",
    "oil_p": "oil_pressure_min_bar",
    "sys_p": "pressure_nominal_bar",
    "exhaust": "exhaust_temp_max_c",
}

BRANDS = Table(
    "brands",
    {
        "brand_id": "bigint",
        "name": "string",
        "country": "string",
        "support_contact": "string",
    },
    key="brand_id",
    required=("name",),
    unique=("name",),
    lengths={"name": 100, "country": 50, "support_contact": 100},
)

MACHINE_TYPES = Table(
    "machine_types",
    {
        "type_id": "bigint",
        "name": "string",
        "description": "string",
        "icon_name": "string",
    },
    key="type_id",
    required=("name",),
    unique=("name",),
    lengths={"name": 50, "icon_name": 50},
)

SITES = Table(
    "localisations",
    {
        "localisation_id": "bigint",
        "name": "string",
        "type": "string",
        "elevation_base": "int",
        "description": "string",
    },
    key="localisation_id",
    required=("name",),
    unique=("name",),
    lengths={"name": 100},
    allowed={"type": ("Surface", "Souterrain")},
)

CONFIGS = Table(
    "machine_configurations",
    {
        "config_id": "bigint",
        "type_id": "bigint",
        "brand_id": "bigint",
        **{name: sql_type for name, (sql_type, _) in _CONFIG_COLUMN_SPECS.items()},
    },
    key="config_id",
    unique=MACHINE_MODEL_KEYS,
    defaults={name: default for name, (_, default) in _CONFIG_COLUMN_SPECS.items()},
    links={"type_id": MACHINE_TYPES, "brand_id": BRANDS},
)

MACHINES = Table(
    "machines",
    {
        "machine_id": "string",
        "type_id": "bigint",
        "brand_id": "bigint",
        "localisation_id": "bigint",
        "niveau_elevation_machine": "int",
        "date_achat": "date",
        "heures_service_initiales": "int",
        "heures_fonctionnement_totales": "decimal(12,2)",
        "status": "string",
    },
    key="machine_id",
    required=("machine_id", "type_id"),
    unique=("machine_id",),
    lengths={"machine_id": 50, "status": 20},
    defaults={
        "heures_service_initiales": 0,
        "heures_fonctionnement_totales": 0,
        "status": ACTIVE,
    },
    links={"type_id": MACHINE_TYPES, "brand_id": BRANDS, "localisation_id": SITES},
)

READINGS = Table(
    "sensor_data",
    {
        "id": "bigint",
        "timestamp": "timestamp",
        "machine_id": "string",
        **MEASURES,
        "wear_metals_ppm": "string",
        "alert_label": "string",
    },
    key="id",
    lengths={"machine_id": 50, "alert_label": 100},
    defaults={"alert_label": NORMAL},
    links={"machine_id": MACHINES},
    day_of="timestamp",
)

# The readings table as written by ingestion, with each reading's source delivery ID and arrival time.
INGESTED_READINGS = replace(
    READINGS,
    columns={"delivery_id": "bigint", **READINGS.columns, "ingested_at": "timestamp"},
)

MAINTENANCE_LOG = Table(
    "maintenance_log",
    {
        "log_id": "bigint",
        "machine_id": "string",
        "date_intervention": "date",
        "technicien": "string",
        "cout_pieces": "decimal(10,2)",
        "observations": "string",
    },
    key="log_id",
    required=("date_intervention",),
    lengths={"technicien": 100},
    links={"machine_id": MACHINES},
)

STATUS_LOG = Table(
    "machine_status_log",
    {
        "change_id": "bigint",
        "machine_id": "string",
        "changed_at": "timestamp",
        "status": "string",
        "hours_hmr": "decimal(12,2)",
    },
    key="change_id",
    links={"machine_id": MACHINES},
)

MAINTENANCE_PLAN = Table(
    "maintenance_plan",
    {
        "plan_id": "bigint",
        "machine_id": "string",
        "intervalle_jours": "int",
        "intervalle_heures": "int",
        "description_tache": "string",
        "est_critique": "boolean",
    },
    key="plan_id",
    defaults={"est_critique": False},
    links={"machine_id": MACHINES},
)

FANS = Table(
    "ventilation_fans",
    {
        "fan_id": "string",
        "zone_name": "string",
        "niveau_profondeur": "int",
        "debit_air_max": "decimal(10,2)",
        "puissance_nominale_kw": "decimal(10,2)",
        "status": "string",
    },
    key="fan_id",
    required=("fan_id",),
    unique=("fan_id",),
    lengths={"fan_id": 50, "zone_name": 100, "status": 20},
    defaults={"status": "Running"},
)

FAN_READINGS = Table(
    "ventilation_log",
    {
        "log_id": "bigint",
        "timestamp": "timestamp",
        "fan_id": "string",
        "vitesse_rotation_rpm": "int",
        "amp_consommee": "decimal(10,2)",
        "debit_air_actuel": "decimal(10,2)",
    },
    key="log_id",
    links={"fan_id": FANS},
)

# Tables that are truncated when the store is reset.
FLEET_TABLES = (
    BRANDS,
    MACHINE_TYPES,
    SITES,
    CONFIGS,
    MACHINES,
    READINGS,
    MAINTENANCE_LOG,
    STATUS_LOG,
    MAINTENANCE_PLAN,
    FANS,
    FAN_READINGS,
)

# The three landing tables below hold unvalidated input: queue deliveries, change requests and bulk registrations.
MESSAGES = Table(
    "telemetry_messages",
    {"delivery_id": "bigint", "received_at": "timestamp", "body": "string"},
    key="delivery_id",
)

REQUESTS = Table(
    "change_requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        "route": "string",
        "name": "string",
        "country": "string",
        "support_contact": "string",
        "machine_id": "string",
        "type_id": "bigint",
        "brand_id": "bigint",
        "localisation_id": "bigint",
        "niveau_elevation_machine": "int",
        "date_achat": "string",
        "config_id": "bigint",
        "limits": "struct<"
        + ", ".join(f"{name}: decimal(14,3)" for name in ADJUSTABLE_LIMITS)
        + ">",
        "date_intervention": "string",
        "technicien": "string",
        "cout": "decimal(14,3)",
        "observations": "string",
    },
    key="request_id",
    links={
        "machine_id": MACHINES,
        "type_id": MACHINE_TYPES,
        "brand_id": BRANDS,
        "localisation_id": SITES,
        "config_id": CONFIGS,
    },
    ordered=True,
)

BATCHES = Table(
    "fleet_batches",
    {
        "batch_id": "bigint",
        "brand_name": "string",
        "brand_country": "string",
        "excluded_brands": "array<string>",
        "type_name": "string",
        "site_name": "string",
        "site_type": "string",
        "elevation": "int",
        "tag": "string",
        "quantity": "int",
        "date_achat": "date",
        "temp_threshold_max": "decimal(10,2)",
        "pressure_nominal_bar": "decimal(10,2)",
        "avg_consumption_kwh": "decimal(10,2)",
    },
    key="batch_id",
)
