"""Seed catalog for a new deployment: 5 machine types, 6 sites, 8 brands and 70 machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitmetry.schemas import BATCHES, MACHINE_TYPES
from pitmetry.session import create_literal_df

# Standard machine types: name -> icon.
_TYPE_ICONS = {
    "Broyeur": "shredder",
    "Foreuse": "drill",
    "Pompe": "pump",
    "Excavatrice": "excavator",
    "Camion": "truck",
}

# Mine sites: name -> (site type, elevation in metres).
_SITES = {
    "Surface - Zone Nord": ("Surface", 1250),
    "Surface - Zone Sud": ("Surface", 1280),
    "Niveau -100": ("Souterrain", -100),
    "Niveau -200": ("Souterrain", -200),
    "Niveau -450": ("Souterrain", -450),
    "Niveau -800": ("Souterrain", -800),
}

# Manufacturers: name -> country.
_BRAND_COUNTRIES = {
    "Caterpillar": "USA",
    "Komatsu": "Japon",
    "Siemens": "Allemagne",
    "Hitachi": "Japon",
    "Volvo": "Suède",
    "Liebherr": "Suisse",
    "Sandvik": "Suède",
    "Metso Outotec": "Finlande",
}

# Machine registration batches. A batch without a brand applies to every brand not in excluded_brands.
_MACHINE_BATCH_FIELDS = (
    "brand_name",
    "excluded_brands",
    "type_name",
    "tag",
    "quantity",
    "site_name",
    "date_achat",
)
_MACHINE_BATCHES = (
    ("Caterpillar", None, "Camion", "TRK", 10, "Niveau -200", "2000-06-01"),
    ("Komatsu", None, "Excavatrice", "EXC", 10, "Surface - Zone Nord", None),
    (None, ["Metso Outotec"], "Pompe", "PMP", 5, "Niveau -800", "2022-06-01"),
    ("Sandvik", None, "Foreuse", "DRL", 10, "Niveau -450", "2000-06-01"),
    ("Metso Outotec", None, "Broyeur", "BRY", 5, "Surface - Zone Sud", "2018-03-15"),
)


def build_starter_types(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of the standard machine types."""
    rows = [
        (type_id, name, None, icon)
        for type_id, (name, icon) in enumerate(_TYPE_ICONS.items(), start=1)
    ]
    return create_literal_df(spark, rows, MACHINE_TYPES.columns)


def build_starter_batches(spark: SparkSession) -> DataFrame:
    """Build the registration batches that create the sites and brands, followed by the machines."""
    machine_batches = [
        dict(zip(_MACHINE_BATCH_FIELDS, values)) for values in _MACHINE_BATCHES
    ]
    batches = [
        *(
            {"site_name": name, "site_type": site_type, "elevation": elevation}
            for name, (site_type, elevation) in _SITES.items()
        ),
        *(
            {"brand_name": name, "brand_country": country}
            for name, country in _BRAND_COUNTRIES.items()
        ),
        *(
            {**batch, "elevation": _SITES[batch["site_name"]][1]}
            for batch in machine_batches
        ),
    ]
    batches_with_ids = (
        {"batch_id": batch_id, **batch}
        for batch_id, batch in enumerate(batches, start=1)
    )
    return create_literal_df(
        spark,
        [list(map(batch.get, BATCHES.columns)) for batch in batches_with_ids],
        BATCHES.columns,
    )
