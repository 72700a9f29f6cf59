"""A small test dataset covering the edge cases that the jobs must handle.

All names, values and malformed payloads are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pacegrid.plans.geography import TYPOLOGIES
from pacegrid.plans.survey import ANSWER_WEIGHTS
from pacegrid.schemas import ACTIVITY_TYPES

FIRST_DAY = date(2022, 8, 1)
MIDNIGHT_EPOCH = 1659312000.0
SECONDS_PER_DAY = 86400

NAME_WITH_QUOTES = 'Val d\'Oro, "Alta" '
BIG_CODE = 2**62 + 1

REGION_ALIASES = [("Norda / Süd", "Monti"), ("Monti-Alti", "Monti"), ("Lagò", "Lago")]
# Aliases are not resolved recursively: "Chained" maps to another alias, which is left unresolved.
REGION_ALIASES += [("Chained", "Lagò"), ("Süd Monti", "Monti")]

MUNICIPALITIES = [
    (1, "Alfa", "NA", "Monti", 100_000, {"lat": 0.5, "lng": 0.5}, Decimal("0.50")),
    (2, "Beta", "NA", "Monti-Alti", 10_002, {"lat": 0.5, "lng": 1.5}, Decimal("0.50")),
    (3, "Gamma", "TO", "Lagò", 1_999, {"lat": 0.5, "lng": 2.5}, Decimal("0.61")),
    (
        4,
        " Sant'Èlia ",
        "TO",
        NAME_WITH_QUOTES,
        1_000,
        {"lat": 89.9, "lng": 179.9},
        Decimal("0.50"),
    ),
    (5, None, "ZZ", "Lago", 0, {"lat": None, "lng": 3.0}, Decimal("0.40")),
    (6, "Zeta", None, None, 50_000, None, Decimal("0.80")),
    (7, "Eta", "TO", "Empty", None, {"lat": 91.0, "lng": 0.0}, Decimal("0.45")),
    (8, "Theta", "TO", "Piana", 2_000, {"lat": -40.0, "lng": -179.99}, None),
    (9, "", "", "", -5, {"lat": 0.0, "lng": 0.0}, Decimal("0.70")),
    (10, "Kappa", "NA", "Chained", 3_000, {"lat": 5.0, "lng": 5.0}, Decimal("0.50")),
    *(
        (n, "Dry", "TO", "Piana", None if n == 21 else n, None, None)
        for n in range(20, 26)
    ),
    (
        BIG_CODE,
        "Far",
        "NA",
        "Monti",
        7_777,
        {"lat": 10.0, "lng": 10.0},
        Decimal("0.55"),
    ),
]

_REGION_BY_CITY = {row[0]: row[3] for row in MUNICIPALITIES[:10]} | {99: "Monti"}


def _places() -> list[tuple]:
    regular_places = [(n, f"Campo {n % 3}", TYPOLOGIES[n % 6], 1) for n in range(1, 10)]
    return regular_places + [
        (10, None, "stadium", 2),
        (11, None, "sport_centre", 3),
        (12, ' Lido, "Da Noi" ', "swimming_area", 4),
        (13, "x" * 40_000, "ice_rink", 4),
        (14, "Nobody's", "fitness_centre", 5),
        (15, "", "fitness_centre", 6),
        (16, "Pool", "swimming_pool", 7),
        (17, "Pool", "bowling_green", 8),
        (18, "Minus", "stadium", 9),
        (19, "Chain", "stadium", 10),
        (-3, "Negative id", "stadium", BIG_CODE),
        (30, "Lost", "stadium", 404),
    ]


def _activity_docs(rng: random.Random) -> list[tuple]:
    def generate_readings() -> list | None:
        regular_readings = [
            {"device": f"d{n}", "quantity": rng.randint(-2, 60)} for n in range(3)
        ]
        edge_cases = [None, [], [None, {"quantity": 5}], [{"device": "d"}]]
        return rng.choice(edge_cases) if rng.random() < 0.15 else regular_readings

    return [
        (f"{city}/{kind}/{epoch}", epoch, city, region, kind, generate_readings())
        for city, region in _REGION_BY_CITY.items()
        for epoch in (
            MIDNIGHT_EPOCH,
            MIDNIGHT_EPOCH + 22 * 3600,
            MIDNIGHT_EPOCH + SECONDS_PER_DAY,
            MIDNIGHT_EPOCH + 3 * SECONDS_PER_DAY + 0.5,
        )
        for kind in (*ACTIVITY_TYPES, "Steps")
        if (region, kind) != ("Piana", "squats")
    ] + [
        (
            "before the epoch",
            -0.5,
            1,
            "Monti",
            "plank",
            [{"device": "", "quantity": 10**12}],
        )
    ]


def _access_docs(rng: random.Random) -> list[tuple]:
    return [
        (
            f"{city}/{place}/{epoch}",
            epoch,
            city if rng.random() < 0.9 else 99,
            place,
            typology if rng.random() < 0.8 else rng.choice([None, "stadium"]),
            _REGION_BY_CITY.get(city, "MONTI "),
            (
                rng.choice([None, 0.0, -1.0])
                if rng.random() < 0.2
                else float(rng.randint(1, 9))
            ),
        )
        for place, _, typology, city in [*_places()[1:], (77, None, "stadium", 1)]
        for epoch in (
            MIDNIGHT_EPOCH + 22 * 3600,
            *(MIDNIGHT_EPOCH + day * SECONDS_PER_DAY for day in range(10)),
        )
        if rng.random() < 0.85
    ]


def _device_logs(rng: random.Random) -> list[tuple]:
    def generate_quantity() -> int | None:
        return rng.choice([None, None, 0, -1, rng.randint(1, 9000), rng.randint(1, 50)])

    rows = [
        (
            rng.choice(["", "é", "Z", '"q"', *(f"d{n}" for n in range(12))]),
            rng.choice([None, *_REGION_BY_CITY]),
            rng.choice(
                [None, *(FIRST_DAY + timedelta(days=n) for n in (0, 1, 2, 7, 9))]
            ),
            generate_quantity(),
            generate_quantity(),
            generate_quantity(),
            datetime(2022, 8, 12, rng.randint(0, 1)),
        )
        for _ in range(300)
    ]
    return rows + rows[:40]


def activity_message(
    city=1, epoch=MIDNIGHT_EPOCH, kind="steps", quantities=(5,), **overrides
) -> str:
    """Build the JSON payload of an activity message."""
    activity = [
        {"device": f"d{n}", "quantity": value} for n, value in enumerate(quantities)
    ]
    fields = {"timestamp": epoch, "city_code": city, "region": "Monti", "type": kind}
    return json.dumps(fields | {"activity": activity} | overrides)


def access_message(
    city=1, epoch=MIDNIGHT_EPOCH, place=2, accesses=3.0, **overrides
) -> str:
    """Build the JSON payload of a facility message."""
    fields = {"timestamp": epoch, "city_code": city, "id": place, "typology": "stadium"}
    return json.dumps(fields | {"region": "Monti", "accesses": accesses} | overrides)


BAD_JSON = [
    None,
    "",
    "  ",
    "null",
    "12",
    f"[{access_message()}]",
    access_message()[:-7],
    access_message() + " x",
    access_message() + "]",
    access_message() + "," + access_message(),
    access_message() + access_message(),
    access_message().replace('"', "'"),
]

BAD_ACCESS_FIELDS = [
    "{}",
    access_message(epoch=None),
    access_message(epoch="1659312000"),
    access_message(city="1"),
    access_message(city=1.0),
    access_message(place=2**63),
    access_message(place=True),
    access_message(accesses="3"),
    access_message(accesses=[3]),
    access_message().replace('"id"', '"ID"'),
]

BAD_ACTIVITY_FIELDS = [
    activity_message(kind=7),
    activity_message(kind=None),
    activity_message(activity=None),
    activity_message(activity="[]"),
    activity_message(activity={"device": "d", "quantity": 1}),
    activity_message(activity=[None]),
    activity_message(activity=[3]),
    activity_message(activity=[{"device": 3, "quantity": 1}]),
    activity_message(quantities=[1, 2.5]),
    activity_message(quantities=["4"]),
    activity_message(quantities=[2**63]),
]

EDGE_CASE_ACCESS_MESSAGES = [
    " \n"
    + access_message(epoch=int(MIDNIGHT_EPOCH) + SECONDS_PER_DAY, accesses=12)
    + "\n",
    access_message(accesses=-4.0, region=5, typology={"a": 1}, place=77),
    access_message(city=-(2**63), place=2**63 - 1, type=[], activity="extra"),
    access_message(epoch=-86400.5, region="Lagò"),
    access_message(epoch=MIDNIGHT_EPOCH + 20 * SECONDS_PER_DAY).replace("3.0", "3e1"),
]

EDGE_CASE_ACTIVITY_MESSAGES = [
    activity_message(quantities=[], id="extra", accesses=None),
    activity_message(
        3, region="Lagò", activity=[{}, {"device": None}, {"quantity": 4, "x": []}]
    ),
    activity_message(kind="accesses"),
    activity_message(kind="", region=None),
    activity_message(
        10,
        MIDNIGHT_EPOCH + SECONDS_PER_DAY,
        "squats",
        quantities=[None],
        region="Chained",
    ),
]


def _topic_records(rng: random.Random) -> list[tuple]:
    def generate_valid_message() -> tuple[str, str]:
        city = rng.choice([1, 2, 3, 4])
        epoch = MIDNIGHT_EPOCH + rng.choice([0, 3, 4, 4]) * SECONDS_PER_DAY
        region = rng.choice([_REGION_BY_CITY[city]] * 6 + [None, "Piana"])
        if rng.random() < 0.4:
            place = rng.randint(1, 3)
            accesses = float(rng.randint(0, 9))
            return "facilities", access_message(
                city, epoch, place, accesses, region=region
            )
        quantities = [rng.randint(0, 99) for _ in range(rng.randint(0, 4))]
        kind = rng.choice(ACTIVITY_TYPES)
        return "activities", activity_message(
            city, epoch, kind, quantities, region=region
        )

    messages = [generate_valid_message() for _ in range(120)]
    messages += [
        ("facilities", payload)
        for payload in BAD_JSON + BAD_ACCESS_FIELDS + EDGE_CASE_ACCESS_MESSAGES
    ]
    messages += [
        ("activities", payload)
        for payload in BAD_ACTIVITY_FIELDS + EDGE_CASE_ACTIVITY_MESSAGES
    ]
    messages += [("Facilities", access_message()), ("heartbeats", None)]
    start = datetime(2022, 8, 5, 23, 20)
    interval = timedelta(minutes=20)
    records = [
        (
            topic,
            rng.randint(0, 2),
            offset,
            start + interval * rng.randint(0, 4),
            payload,
        )
        for offset, (topic, payload) in enumerate(messages)
    ]
    records += records[::5]
    rng.shuffle(records)
    return records


def _survey_rows() -> list[tuple]:
    shares = {
        "Monti": {2020: "30 30 10 30", 2021: "28 32 12 28"},
        "Süd Monti": {2020: "15 30 15 40", 2021: "12 28 20 40"},
        "Lagò": {2020: "50 25 5 20", 2021: "52 26 7 15", 2019: "1 1 1 1"},
        NAME_WITH_QUOTES: {2021: "25 37.5 0 0"},
        "Piana": {2020: "25 35 10 30"},
        "Empty": {2020: "100 0 0 0", 2021: "100 0 0 0"},
        "Nord-ovest": {2020: "25 35 10 30", 2021: "25 30 15 30"},
        "Alto VENETO e Friuli": {2020: "0 0.1 0 0", 2021: "25 40.5 0 0"},
        "Liguria": {2020: "25 35 10 30"},
    }
    rows = [
        (territory, answer, "HSC", year, Decimal(amount))
        for territory, shares_by_year in shares.items()
        for year, amounts in shares_by_year.items()
        for answer, amount in zip(ANSWER_WEIGHTS, amounts.split())
    ]
    return rows + [
        rows[9],
        ("Monti", "in modo saltuario", "THV", 2021, Decimal("950.0")),
        ("Liguria", "non indicato", "HSC", 2021, Decimal("3.0")),
        ("Aosta", "in modo saltuario", "HSC", 2021, None),
    ]


def _search_interest(rng: random.Random) -> list[tuple]:
    regions = [
        "Monti",
        "Monti-Alti",
        "Lagò",
        NAME_WITH_QUOTES,
        "Piana",
        "Chained",
        "",
        "Empty",
        "Abroad",
    ]
    return [
        (
            FIRST_DAY + timedelta(days=day),
            region,
            rng.randint(0, 100),
            rng.choice([None, 0]),
            7,
        )
        for day in (0, 0, 3, 4)
        for region in regions
    ] + [(FIRST_DAY + timedelta(days=4), "Silent", None, None, None)]


def square(west: float, south: float, side: float = 1.0) -> list[list[float]]:
    """Return a square as a closed, counter-clockwise ring."""
    east, north = west + side, south + side
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings) -> str:
    """Serialize rings as a GeoJSON Polygon."""
    return json.dumps({"type": "Polygon", "coordinates": rings})


def _boundaries() -> list[tuple]:
    multipolygon = {
        "coordinates": [[square(2, 0)], [square(0.25, 0.25, 0.25)]],
        "type": "MultiPolygon",
    }
    geometries = [
        (1, polygon(square(0, 0), square(0.25, 0.25, 0.5))),
        (1, polygon(square(0, 0), square(0.25, 0.25, 0.5))),
        (2, polygon(square(1, 0)[::-1])),
        (3, json.dumps(multipolygon, indent=2)),
        (4, polygon([[3, 0], [4, 0], [4, 1], [3, 0]])),
        (10, polygon([[3, 0, 9], [4, 1, 9], [3, 1, 9], [3, 0, 9]])),
        (-7, polygon(square(1.75, 0.75, 0.5))),
        (BIG_CODE, polygon(square(-60, -60, 61), square(-9, -9, 2), square(-8, -8, 2))),
        (None, polygon(square(0, 0, 4))),
        *((code, polygon(square(code, code))) for code in (20, 21, 22, 24)),
        (6, polygon(square(23, 23))),
        (25, None),
        (25, polygon(square(25, 25))[:-4]),
        (5, json.dumps({"type": "Point", "coordinates": [1, 1]})),
        (5, polygon()),
        (5, polygon(square(0, 0)[:-1])),
        (5, polygon([[0, 0], [1, 1], [0, 0]])),
        (5, polygon([[0], [1], [2], [0]])),
        (5, polygon(square(0, 0)).replace("1.0", '"1.0"')),
        (5, polygon(square(0, 0)).replace("Polygon", "MultiPolygon")),
        (5, polygon(square(0, 0)).replace("Polygon", "polygon")),
        (5, polygon(square(0, 0)) + "}"),
    ]
    rows = [("municipality", code, "Monti", geojson) for code, geojson in geometries]
    rows += [
        ("region", None, name, polygon(square(0, 0, 9)))
        for name in ("Norda / Süd", "Monti")
    ]
    rows += [("region", None, None, None), ("region", 1, NAME_WITH_QUOTES, "{")]
    rows += [("Municipality", 8, "", polygon(square(0, 0)))]
    return [(index, *row) for index, row in enumerate(rows)]


def _map_features(rng: random.Random) -> list[tuple]:
    grid_coords = [(lat / 4, lng / 4) for lat in range(5) for lng in range(17)]
    outlier_coords = [
        (-8.5, -8.5),
        (-7.5, -7.5),
        (-30.0, -30.0),
        (-40.0, 179.99),
        (90.0, 0.0),
        (95.0, 0.0),
    ]
    null_coords = [(None, 1.0), (1.0, None)]
    features = [
        (rng.choice(TYPOLOGIES[:5]), *coords)
        for coords in grid_coords + outlier_coords + null_coords
    ]
    features += [("stadium", 0.1, 0.1 + step * 0.0004) for step in (0, 0, 1, 2, 3, 5)]
    features += [("ice_rink", 12.0, lng) for lng in (179.9999, -179.9999)]
    features += [
        (invalid_tag, 0.1, 0.1)
        for invalid_tag in ("Stadium", "stadium;pitch", " stadium", None)
    ]
    rows = [
        (
            500 - n,
            {"leisure": leisure} | rng.choice([{}, {"name": f"campo  {n % 4}!"}]),
            lat,
            lng,
        )
        for n, (leisure, lat, lng) in enumerate(features)
    ]
    rows += [
        (1, None, 0.1, 0.1),
        (2, {}, 0.1, 0.1),
        (3, {"Leisure": "stadium"}, 0.1, 0.1),
    ]
    return rows + rows[::7]


def _register_files() -> list[tuple]:
    def make_city(code, region="Monti", province="NA", population=1000) -> dict:
        names = {"comune": f"City {code}", "regione": region, "provincia": province}
        return {"istat": code, **names, "population": population}

    provinces = [
        {"sigla": "NA", "provincia": "Old"},
        {"sigla": "Total", "provincia": ""},
        {"sigla": "TO", "provincia": " Tòrre ", "residenti": [1]},
        {"sigla": "", "provincia": "Blank"},
        {"sigla": "NA", "provincia": "Nave"},
        {},
    ]
    cities = [
        make_city(1),
        make_city("002", "Monti-Alti", population="2500"),
        make_city(3, "", "TO", ""),
    ]
    cities += [
        make_city(4, None, "", 12.5),
        make_city(10, "Chained"),
        make_city("Total"),
        make_city(""),
        make_city("-1"),
    ]
    geo = [
        {"istat": 3, "lat": "0.5", "lng": "n/a"},
        {"istat": 1, "lat": "0.25", "lng": 0.75},
        {"istat": 2, "lat": "NaN", "lng": "1"},
        {"istat": 4, "lat": "1e999", "lng": "1"},
        {"istat": 55, "lat": "1", "lng": "1"},
    ]
    shares = [0.555, None, "high", 12, 0.4, 1, 9.996]
    files = [
        ("provinces", json.dumps(provinces, indent=1, ensure_ascii=False)),
        ("provinces", '[{"sigla": "ZZ", "provincia": "Cut"}, {"sig'),
        ("cities", json.dumps(cities)),
        (
            "cities",
            json.dumps(
                [make_city(1, population=1), make_city(1, "Piana", population=90_000)]
            ),
        ),
        ("cities", json.dumps([make_city(6), 3])),
        ("cities", json.dumps([make_city(6), None])),
        ("cities", json.dumps(make_city(6))),
        ("cities", json.dumps([make_city(6)]) + "[]"),
        ("cities", ""),
        ("geo", json.dumps(geo)),
        ("geo", " [ ] "),
        (
            "patches",
            json.dumps([{"istat": 3, "regione": "Lagò"}, {"istat": 2}, {"istat": 55}]),
        ),
        (
            "shares",
            json.dumps(
                [{"istat": n, "sporty_pop": x} for n, x in enumerate(shares, 1)]
            ),
        ),
        ("shares", json.dumps([{"istat": 5}, {"istat": 55, "sporty_pop": 0.5}])),
        ("notes", json.dumps([{"istat": 1}, {"sigla": "NA", "provincia": "Note"}])),
    ]
    return [(index, *file) for index, file in enumerate(files)]


def tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "region_aliases": REGION_ALIASES,
        "municipalities": MUNICIPALITIES,
        "places": _places(),
        "activity_docs": _activity_docs(rng),
        "access_docs": _access_docs(rng),
        "device_logs": _device_logs(rng),
        "topic_records": _topic_records(rng),
        "survey_rows": _survey_rows(),
        "search_interest": _search_interest(rng),
        "boundaries": _boundaries(),
        "map_features": _map_features(rng),
        "register_files": _register_files(),
    }
