"""Machine naming conventions and default settings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitmetry.schemas import CONFIGS

TYPE_SETTINGS = ("temp_threshold_max", "pressure_nominal_bar", "avg_consumption_kwh")

# Oil temperature threshold (Celsius), nominal pressure (bar) and consumption (kWh) by machine type.
_SETTINGS_BY_TYPE = {
    "Broyeur": (90, 160, 38),
    "Foreuse": (88, 210, 15),
    "Pompe": (75, 12, 22),
    "Excavatrice": (92, 320, 28),
    "Camion": (95, 35, 48),
}
_DEFAULT_SETTINGS = (85, 100, 22)


def type_defaults(type_name: Column) -> dict[str, Column]:
    """Return the default configuration values for a machine type, keyed by column name."""
    settings_map = F.create_map(
        *(
            literal
            for name, values in _SETTINGS_BY_TYPE.items()
            for literal in (F.lit(name), F.lit(list(values)))
        )
    )
    values = F.coalesce(
        F.try_element_at(settings_map, type_name), F.lit(list(_DEFAULT_SETTINGS))
    )
    return {
        name: values[index].cast(CONFIGS.columns[name])
        for index, name in enumerate(TYPE_SETTINGS)
    }


def format_machine_id(brand_name: Column, tag: Column, number: Column) -> Column:
    """Format a machine id such as ``VOR-BR0-001``. Numbers above 999 are not truncated."""
    digits = number.cast("string")
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(3)), "0")
    return F.concat(
        F.upper(F.substring(brand_name, 1, 3)), F.lit("-"), tag, F.lit("-"), padded
    )


def in_list(value: Column, values: Column | Iterable[object]) -> Column:
    """Check whether ``value`` is in an array column or a list of literals. Never null, so it is safe to negate."""
    is_member = (
        F.array_contains(values, value)
        if isinstance(values, Column)
        else value.isin(*values)
    )
    return F.coalesce(is_member, F.lit(False))
