"""Small random test tables with many ties, boundary values, nulls, duplicates and orphaned foreign keys.

All data is synthetic, including the deliberately malformed messages.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

from pitmetry import schemas
from pitmetry.schemas import ADJUSTABLE_LIMITS, CONFIGS, MEASURES, Table
from tests.builders import ABSENT, timestamp_at, make_body, make_reading, make_request

HOT_MACHINE_ID = "VOR-BR0-001"

# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
MACHINE_IDS = [
    HOT_MACHINE_ID,
    "A",
    "a",
    "A ",
    "B",
    "7",
    "",
    "ÉCL-X-001",
    "VOR-X-002",
    "quiet",
    "Ａ",
    "\U0001d400",
]
BRAND_NAMES = ["Vorquel", "Vormizal", "vorquel", "Écluvarn", "Xq", "Xq"]
TYPE_NAMES = ["Camion", "Pompe", "Broyeur", "Élévateur"]
SITE_NAMES = ["Nord", "Puits", "Sud"]
LABELS = (
    ["Normal"] * 9
    + ["Balourd"] * 3
    + ["Fuite", 'Fuite "d\'huile"', "", "normal", "Normal ", None]
)
INVALID_DATES = ["2025-02-29", "2025-4-1", " 2025-04-01", "hier", "", None]
DATE_STRINGS = ["2025-03-31", "2024-02-29", "2025-04-01"] * 3 + INVALID_DATES

EDGE_CASE_BODIES = [
    None,
    "",
    "PING",
    "null",
    "42",
    "[]",
    f"[{make_body()}]",
    make_body()[:-1],
    make_body()[:-1] + ",}",
    make_body() + " x",
    make_body() + make_body(),
    f" {make_body()}\n",
    make_body({"oil_temp_c": "NaN"}),
    make_body({"extra": "NaN"}),
    make_body({"oil_temp_c": "3.4e+38"}),
    make_body({"oil_temp_c": "2.5e-05", "amperage": "1.00005", "tbn_value": "-0.125"}),
    make_body(idle_time_pct=999.995),
    make_body(idle_time_pct=999.994),
    make_body(idle_time_pct=1000, water_ppm="n/a"),
    make_body(oil_temp_c="91.005"),
    make_body(oil_temp_c="12,5"),
    make_body(oil_temp_c=""),
    make_body(oil_temp_c=True),
    make_body(oil_temp_c=[1.5]),
    make_body(oil_temp_c=None, cycle_speed_s=None),
    make_body(oil_temp_c=ABSENT, Oil_Temp_C=70),
    make_body(machine_id=ABSENT, gateway={"machine_id": "A"}),
    make_body(machine_id=None),
    make_body(machine_id=7),
    make_body(machine_id="ghost"),
    make_body(alert_label=ABSENT),
    make_body(alert_label=None),
    make_body(alert_label=""),
    make_body(alert_label="é" * 100),
    make_body(alert_label="é" * 101, machine_id="ghost"),
    make_body(timestamp="2025-04-31T08:00:00"),
    make_body(timestamp="2025-04-01T24:00:00"),
    make_body(timestamp="2025-04-01 00:00:00"),
    make_body(timestamp="2025-04-01T00:00:00.000"),
    make_body(timestamp="1969-12-31T23:59:59.5"),
    make_body(timestamp=None),
    make_body(**dict.fromkeys(MEASURES, 0)),
]

ANALYSES = [
    '{"Fe": 12.5, "Cu": 3}',
    '{"Fe": 40, "fe": 1.5}',
    '{"Fe": 1, "Fe": 2.25}',
    '{"Cu": 9, "Cu": null}',
    '{"Fe": "<1", "Cr": 4e-1, "Al": {"x": 1, "x": 2}}',
    '{"Fe": NaN, "Cu": 1}',
    "[1]",
    "{}",
    "",
]


def generate_edge_case_tables(seed: int = 0) -> dict[Table, list[dict]]:
    """Generate rows for every input table."""
    rng = random.Random(seed)
    tables = {
        schemas.MACHINE_TYPES: [
            {"type_id": key, "name": name} for key, name in enumerate(TYPE_NAMES)
        ],
        schemas.BRANDS: [
            {"brand_id": key, "name": name} for key, name in enumerate(BRAND_NAMES)
        ],
        schemas.SITES: [
            {"localisation_id": key, "name": name, "type": site_type}
            for key, (name, site_type) in enumerate(
                zip(SITE_NAMES, ["Surface", "Souterrain", None])
            )
        ],
        schemas.CONFIGS: [_random_config(rng, key) for key in range(1, 13)],
        schemas.MACHINES: [
            _random_machine(rng, machine_id) for machine_id in MACHINE_IDS
        ],
        schemas.READINGS: _random_readings(rng),
        schemas.MESSAGES: _random_messages(rng),
        schemas.REQUESTS: _random_requests(rng),
        schemas.BATCHES: [_random_batch(rng, key) for key in range(40)],
        schemas.MAINTENANCE_LOG: [
            _random_maintenance_entry(rng, key) for key in range(30)
        ],
        schemas.MAINTENANCE_PLAN: [
            _random_maintenance_plan(rng, key) for key in range(30)
        ],
        schemas.FAN_READINGS: [_random_fan_reading(rng, key) for key in range(40)],
    }
    log = tables[schemas.MAINTENANCE_LOG]
    log += [
        {**entry, "log_id": key}
        for key, entry in enumerate(rng.choices(log[:4], k=6), start=len(log))
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {
        schemas.STATUS_LOG: [_random_status_change(rng, key) for key in range(120)]
    }


def _random_machine_id(rng: random.Random) -> str | None:
    return rng.choice(
        [HOT_MACHINE_ID] * 8
        + [name for name in MACHINE_IDS if name != "quiet"]
        + ["ghost", None]
    )


def _random_seconds(rng: random.Random) -> float:
    """Return an offset in seconds within a microsecond of a whole minute, so many gaps fall exactly on a threshold."""
    return (
        rng.choice([0, 0, 0, -1, 1, 4]) * 86_400
        + rng.randrange(15, 46) * 60
        + rng.choice([0, 0, 0, 1e-6, -1e-6])
    )


def _random_date(rng: random.Random) -> date:
    return date(2025, 3, 31) + timedelta(
        days=rng.choice([-400, -40, -9, -8, -7, -2, -1, 0, 1])
    )


def _random_config(rng: random.Random, config_id: int) -> dict:
    limits = {
        name: rng.choice([None, None, None, 0, 2.12, 85, 90])
        for name in CONFIGS.defaults
    }
    model = {
        "type_id": rng.choice([0, 0, 1, 1, None]),
        "brand_id": rng.choice([0, 1, None]),
    }
    return {"config_id": config_id, **model, **limits}


def _random_machine(rng: random.Random, machine_id: str) -> dict:
    return {
        "machine_id": machine_id,
        "type_id": (
            0 if machine_id == HOT_MACHINE_ID else rng.choice([0, 0, 1, 1, 2, 99, None])
        ),
        "brand_id": (
            0 if machine_id == HOT_MACHINE_ID else rng.choice([0, 0, 1, 99, None])
        ),
        "localisation_id": rng.choice([0, 1, 2, 99, None]),
        "niveau_elevation_machine": rng.choice([-251, -250, -1, 0, 1250, None]),
        "date_achat": rng.choice([_random_date(rng), None]),
        "status": rng.choice(["Actif", "actif", "En panne", None]),
    }


def _random_readings(rng: random.Random) -> list[dict]:
    rows: list[dict] = []
    for reading_id in rng.sample(range(-50, 5000), 400):
        seconds = _random_seconds(rng) if rng.random() < 0.97 else None
        if rows and rng.random() < 0.45:
            rows.append(
                {
                    **rng.choice(rows[:6]),
                    "id": reading_id,
                    "timestamp": make_reading(reading_id, seconds)["timestamp"],
                }
            )
            continue
        measures = {
            name: rng.choice(
                [None, 0, 2.12, 2.13, -5, 85, 85.01, round(rng.uniform(0, 120), 2)]
            )
            for name in MEASURES
        }
        if rng.random() < 0.06:
            measures = dict.fromkeys(MEASURES, rng.choice([0, None]))
        machine_id = HOT_MACHINE_ID if len(rows) < 3 else _random_machine_id(rng)
        if machine_id == HOT_MACHINE_ID and (len(rows) < 3 or rng.random() < 0.6):
            measures["oil_temp_c"] = 85.01
        analysis = rng.choice(ANALYSES + [None] * 9)
        label = rng.choice(LABELS)
        rows.append(
            make_reading(
                reading_id,
                seconds,
                machine_id,
                alert_label=label,
                wear_metals_ppm=analysis,
                **measures,
            )
        )
    return rows


def _random_messages(rng: random.Random) -> list[dict]:
    well_formed_bodies = [
        make_body(
            machine_id=_random_machine_id(rng),
            timestamp=timestamp_at(_random_seconds(rng))
            .replace(tzinfo=None)
            .isoformat(),
            alert_label=rng.choice(LABELS),
            **{name: round(rng.uniform(0, 120), 5) for name in MEASURES},
        )
        for _ in range(50)
    ]
    bodies = (
        EDGE_CASE_BODIES + well_formed_bodies + rng.choices(well_formed_bodies, k=25)
    )
    return [
        {
            "delivery_id": key,
            "received_at": timestamp_at(_random_seconds(rng)),
            "body": body,
        }
        for key, body in enumerate(bodies)
    ]


def _random_requests(rng: random.Random) -> list[dict]:
    new_machine_ids = ["N1", "N2", "N3", "n1", "N" * 50, "N" * 51]

    def random_payload(route: str) -> dict:
        if route == "add_brand":
            return {
                "name": rng.choice(
                    [
                        "Neuf",
                        "Neuf",
                        "neuf",
                        "Autre",
                        " ",
                        "",
                        None,
                        "Xq",
                        "é" * 100,
                        "é" * 101,
                    ]
                ),
                "country": rng.choice([None, "Ourlande", "p" * 50, "p" * 51]),
                "support_contact": rng.choice([None, None, None, "c" * 101]),
            }
        if route == "add_machine":
            return {
                "machine_id": rng.choice(
                    [*new_machine_ids, *new_machine_ids, "A", "", None]
                ),
                "type_id": rng.choice([0, 1, 2, 3, 99, None]),
                "brand_id": rng.choice(
                    [0, None, len(BRAND_NAMES), len(BRAND_NAMES) + 2]
                ),
                "localisation_id": rng.choice([0, 1, None, None, 99]),
                "date_achat": rng.choice(DATE_STRINGS),
            }
        if route == "update_config":
            limits = {
                name: rng.choice([None, 0, 2.125, 85.005, -1.005])
                for name in ADJUSTABLE_LIMITS
            }
            limits |= rng.choice(
                [
                    {},
                    {},
                    {},
                    {"idle": 999.994},
                    {"idle": -999.995},
                    {"amp": 99999999.995},
                ]
            )
            return {
                "config_id": rng.choice([*range(1, 13), 99, None]),
                "limits": rng.choice([limits] * 6 + [None]),
            }
        return {
            "machine_id": rng.choice(
                [
                    _random_machine_id(rng),
                    _random_machine_id(rng),
                    rng.choice(new_machine_ids),
                ]
            ),
            "date_intervention": rng.choice(DATE_STRINGS),
            "technicien": rng.choice(["Ana", "", None, "t" * 100, "t" * 101]),
            "cout": rng.choice([None, 10.005, -3, 99999999.994, 99999999.995]),
            "observations": rng.choice([None, "deux\nlignes"]),
        }

    routes = [
        "add_brand",
        "add_machine",
        "add_machine",
        "update_config",
        "update_config",
        "add_maintenance",
    ] * 25
    rows = [
        make_request(key, route, _random_seconds(rng), **random_payload(route))
        for key, route in enumerate([*routes, "ping"])
    ]
    return rows + rng.choices(rows, k=20)


def _random_batch(rng: random.Random, batch_id: int) -> dict:
    return {
        "batch_id": batch_id,
        "brand_name": rng.choice(
            [*BRAND_NAMES, "Vortex", "Neuf", "", "b" * 101, None, None, None]
        ),
        "brand_country": rng.choice([None, "Ourlande", "Estrande", "p" * 51]),
        "excluded_brands": rng.choice([None, [], ["Vorquel"], [None, "Xq"]]),
        "type_name": rng.choice([*TYPE_NAMES, "camion", None]),
        "site_name": rng.choice([*SITE_NAMES, "Est", "Ouest", None]),
        "site_type": rng.choice(["Surface", "Souterrain", "surface", None]),
        "elevation": rng.choice([-800, 1250, None]),
        "tag": rng.choice(["X", "X", "Y", "", None]),
        "quantity": 1002 if batch_id == 20 else rng.choice([1, 2, 3, 5, 0, -1, None]),
        "date_achat": rng.choice([_random_date(rng), None]),
        "temp_threshold_max": rng.choice([None, 0, 91.5]),
        "pressure_nominal_bar": rng.choice([None, 150]),
    }


def _random_maintenance_entry(rng: random.Random, log_id: int) -> dict:
    return {
        "log_id": log_id,
        "machine_id": _random_machine_id(rng),
        "date_intervention": _random_date(rng),
        "technicien": rng.choice(["Ana", None]),
        "cout_pieces": rng.choice([None, 0, -20, 20, 99999999.99]),
    }


def _random_maintenance_plan(rng: random.Random, plan_id: int) -> dict:
    return {
        "plan_id": plan_id,
        "machine_id": rng.choice([*MACHINE_IDS, "ghost", None]),
        "intervalle_jours": rng.choice([None, 0, -5, 6, 7, 8, 500]),
        "intervalle_heures": rng.choice([None, 0, 1, 83, 100_000]),
        "est_critique": rng.choice([None, True, False]),
    }


def _random_status_change(rng: random.Random, change_id: int) -> dict:
    return {
        "change_id": change_id,
        "machine_id": _random_machine_id(rng),
        "changed_at": rng.choice(
            [timestamp_at(_random_seconds(rng))] * 9 + [None, timestamp_at(9 * 86_400)]
        ),
        "status": rng.choice(
            ["Actif", "En panne"] * 3 + ["En révision", "actif", None]
        ),
    }


def _random_fan_reading(rng: random.Random, log_id: int) -> dict:
    return {
        "log_id": log_id,
        "timestamp": rng.choice([timestamp_at(_random_seconds(rng))] * 9 + [None]),
        "fan_id": rng.choice(["F1", "F1", "f1", None]),
        "vitesse_rotation_rpm": rng.choice([None, 0, -1, 900, 1201]),
        "amp_consommee": rng.choice([None, 12.5]),
        "debit_air_actuel": rng.choice([None, 0, 40.25]),
    }
