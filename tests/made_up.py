"""Test data factories. All names, addresses and malformed documents are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from theftmart import schemas
from theftmart.sources.lookups import Lookups
from theftmart.sources.tables import TABLES

DAY = 86_400
# The start of a load window: 2021-06-29, midnight UTC.
T0 = 1_624_924_800
FETCHED_AT = datetime(2021, 7, 1)


def report(arrival_no: int, **changes) -> dict:
    """Build a valid theft report, with optional field overrides."""
    return {
        "arrival_no": arrival_no,
        "fetched_at": FETCHED_AT + timedelta(minutes=arrival_no),
        "id": arrival_no,
        "title": f"Bike {arrival_no}",
        "description": "Gone.",
        "address": "Northtown, A1A 1A1, CA",
        "occurred_at": T0 + arrival_no,
        "updated_at": T0 + DAY,
        "source": {"api_url": "bike/ridge"},
        "type": "Theft",
        "lat": 43.5,
        "lon": -79.5,
    } | changes


def landed(row_id: int, **changes) -> dict:
    """Build a loadable landing table row, with optional field overrides."""
    return {
        "id": row_id,
        "time_added": FETCHED_AT,
        "title": f"Bike {row_id}",
        "manufacturer_name": "Ridge",
        "address_postal": "A1A",
        "address_city": "Northtown",
        "occurred_at": T0 + row_id,
        "updated_at": T0 + DAY,
    } | changes


def bike(manufacturer: str | None = "Ridge", **changes) -> dict:
    defaults = {"frame_model": "Trail", "year": 2019, "frame_colors": ["Red", "Black"]}
    return {"manufacturer_name": manufacturer} | defaults | changes


def make_manufacturer(name: str | None, **changes) -> dict:
    return (
        dict.fromkeys(schemas.MANUFACTURER.names)
        | {"name": name, "slug": "slug"}
        | changes
    )


def make_page(page_id: int, *reports, **changes) -> dict:
    def select_feed_fields(item):
        keys = schemas.REPORT.names
        return (
            {key: item[key] for key in keys if key in item}
            if isinstance(item, dict)
            else item
        )

    body = json.dumps({"incidents": [select_feed_fields(item) for item in reports]})
    return {"page_id": page_id, "fetched_at": FETCHED_AT, "body": body} | changes


def response(response_id: int, kind: str, request: str, payload, **changes) -> dict:
    body = json.dumps({"bikes" if kind == "bike" else kind: payload})
    metadata = {
        "response_id": response_id,
        "fetched_at": FETCHED_AT,
        "kind": kind,
        "request": request,
    }
    return metadata | {"status": 200, "body": body} | changes


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLES[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


LONG_NAME = "L" * 51
LOOKUP_TABLES = {
    "bike_details": [
        {"api_url": "bike/ridge", "bikes": bike(" ridge ")},
        {"api_url": "bike/vale", "bikes": bike("Vale", frame_colors=[])},
        {"api_url": "bike/long", "bikes": bike(LONG_NAME)},
        {"api_url": "bike/unknown", "bikes": bike("Newcomer")},
        {"api_url": "bike/colourless", "bikes": bike(frame_colors=["Red", None])},
    ],
    "manufacturer_catalog": [
        {"lookup_name": name, "manufacturer": make_manufacturer(name)}
        for name in ("Ridge", "Vale", LONG_NAME)
    ],
    "postal_areas": [{"postal": "A1A", "latitude": 43.5, "longitude": -79.5}],
}


def lookups(spark: SparkSession) -> Lookups:
    return Lookups.from_tables(
        *(table(spark, name, rows) for name, rows in LOOKUP_TABLES.items())
    )


_BOUNDARY_TIMESTAMPS = [
    0,
    -1,
    -DAY,
    2**31,
    2**40,
    -(2**40),
    2**62,
    -(2**62),
    253_402_300_800,
] + [
    boundary + offset
    for boundary in (
        1_199_145_600,
        1_514_764_800,
        T0,
        T0 + 5 * DAY,
        1_640_995_200,
        4_102_444_800,
    )
    for offset in (-1, 0)
]
_EDGE_CASE_COORDINATES = [
    (43.0, -80.0),
    (44.0, -79.0),
    (44.000001, -79.5),
    (-79.5, 43.5),
    (0.0, 0.0),
    (None, -79.5),
    (math.nan, -79.5),
    (43.5, math.inf),
    (1e300, 0.0),
    (90.0, 12.0),
    (-89.97, -170.0),
    (10.0, 180.0),
    (10.01, -179.98),
]
_CENTRES = {
    "A1A": (43.5, -79.5),
    "A0A": (43.5, -79.5),
    "B2B": (43.546875, -79.453125),
    "C3C": (43.51, -79.0),
    "D4D": (None, -79.5),
    "": (0.0, 0.0),
    "N0P": (89.96, -150.0),
    "S0P": (-89.99, 20.0),
    "D8L": (10.0, 179.97),
    "BAD": (91.0, 0.0),
}
_ADDRESSES = [
    "\tSouthtown\u00a0, b 2b2b2 ,\u2003CA\n",
    "Easttown, C3C 3C3, CA",
    "Easttown, d4d, CA",
    "Westtown, ON E5E 5E5, CA",
    "Westtown, ON, b2b2b2, CA",
    "XA1A 1A1 éC3C3C3",
    "Northtown,,",
    ",\tA1A,",
    "T" * 256 + ", F6F 6F6, CA",
    "Northtown, CA",
    "",
    None,
]
_CATALOG = {
    "Ridge": make_manufacturer("Ridge", frame_maker=True),
    " RIDGE": make_manufacturer("Ridge Original", short_name="Ridge" + " " * 60),
    "Ridge Works": make_manufacturer("Ridge Works"),
    "All  City": make_manufacturer("All City", company_url="https://all.example/"),
    "Vélo 🚲": make_manufacturer("🚲" * 50),
    "Vale": make_manufacturer("Vale", description=""),
    "Lengthy": make_manufacturer(LONG_NAME),
    "Nameless": make_manufacturer(None),
    "Hollow": None,
    "2020": make_manufacturer("Twenty Twenty"),
}
_UNLISTED_NAMES = ["\tVale", "Ridgee", "Rigde", "Newcomer", "newcomer ", ""]
_INPUT_MANUFACTURER_NAMES = [*_CATALOG, "vÉlo 🚲 ", *_UNLISTED_NAMES, None]
_TITLES = [
    "2019 Ridge Works Trail",
    "2019  ridge",
    " All  City x",
    "All City",
    "٢٠١٩ Vale",
    "2019",
]
_TITLES += [
    "2019 ",
    "2019 2020 Vale",
    "Stolen Vale",
    "Hollow",
    "VÉLO 🚲",
    "Vale\nx",
    "",
    " ",
    None,
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all tables with edge-case values and skew: about a third of the rows share a hot key."""
    rng = random.Random(seed)

    def sample_skewed(hot_value, edge_cases: list, typical_value=None):
        """Return the hot value a third of the time, else usually the typical value (if given) or an edge case."""
        if rng.random() < 1 / 3:
            return hot_value
        return (
            rng.choice(edge_cases)
            if typical_value is None or rng.random() < 0.25
            else typical_value
        )

    def generate_theft_key() -> dict:
        timestamp = (
            T0 + rng.randrange(-12 * 24, 12 * 24) * 3_600 + rng.choice([0, 0, 1])
        )
        random_key = {
            "title": sample_skewed("Vale Tourer", _TITLES, f"Ridge {rng.randrange(5)}"),
            "occurred_at": (
                rng.choice([*_BOUNDARY_TIMESTAMPS, None])
                if rng.random() < 0.15
                else timestamp
            ),
        }
        return sample_skewed(
            {"title": "Stolen bike", "occurred_at": T0 + 9}, [random_key]
        )

    def generate_url() -> str:
        return sample_skewed("bike/0", [f"bike/{index}" for index in range(44)] + [""])

    def generate_report(index: int) -> dict:
        nearby_point = (43.5 + rng.gauss(0, 0.004), -79.5 + rng.gauss(0, 0.004))
        lat, lon = sample_skewed((43.5, -79.5), _EDGE_CASE_COORDINATES, nearby_point)
        return report(
            index * 3 - 50,
            **generate_theft_key(),
            id=sample_skewed(1, [None], rng.randrange(400)),
            description=sample_skewed(
                "Gone.", ["", None, 'A "lock" was cut.\nSaw used \\ 自転車']
            ),
            address=sample_skewed("Northtown, A1A 1A1, CA", _ADDRESSES),
            updated_at=sample_skewed(T0, [None, 0], T0 + rng.randrange(30 * DAY)),
            source=rng.choice(
                [{"api_url": generate_url()}] * 12 + [{"api_url": None}, None]
            ),
            type=sample_skewed(
                "theft", ["Hazard", " theft", "", None, "THEFT"], "Theft"
            ),
            lat=lat,
            lon=lon,
        )

    def generate_bike() -> dict:
        colours = sample_skewed(
            ["Red"], [[], None, ["Red", None], ["Red, dark", " red ", ""]], ["Blue"]
        )
        model = rng.choice(["Trail", " trail ", "", None])
        return bike(
            sample_skewed("Vale", _INPUT_MANUFACTURER_NAMES),
            frame_colors=colours,
            frame_model=model,
        )

    def maybe_corrupt(document: dict) -> dict:
        json_safe = {
            k: v
            for k, v in document.items()
            if not isinstance(v, float) or math.isfinite(v)
        }
        key = rng.choice(list(json_safe))
        bad_value = rng.choice(
            [None, "12", 43, 1.5, 2**40, 2**70, True, [1, "x"], {"api_url": 3}]
        )
        without_key = {name: value for name, value in json_safe.items() if name != key}
        return rng.choice(
            [json_safe, json_safe, json_safe, json_safe | {key: bad_value}, without_key]
        )

    def generate_fetch_time() -> datetime:
        return FETCHED_AT + timedelta(
            minutes=30 * rng.randrange(24), microseconds=rng.randrange(2)
        )

    def generate_page(index: int) -> dict:
        elements = [
            rng.choice(
                [maybe_corrupt(generate_report(index))] * 12 + [None, 3, "{}", [], {}]
            )
            for _ in range(rng.randrange(10))
        ]
        base_page = make_page(index, *elements, fetched_at=generate_fetch_time())
        body = base_page["body"]
        malformed_bodies = [
            None,
            "",
            "null",
            "[]",
            '{"incidents": {}}',
            "<html>",
            body[:-3],
            body * 2,
        ]
        duplicate_body = make_page(0, report(1, source={"api_url": "bike/0"}))["body"]
        return base_page | {
            "body": sample_skewed(
                duplicate_body, [*malformed_bodies, body + "]", f"\n {body} \n"], body
            )
        }

    def generate_response(index: int) -> dict:
        if index % 2:
            response_args = (
                "bike",
                generate_url(),
                rng.choice([maybe_corrupt(generate_bike())] * 9 + [None, {}, []]),
            )
        else:
            name = sample_skewed("Vale", _INPUT_MANUFACTURER_NAMES[:-1])
            response_args = (
                "manufacturer",
                name,
                maybe_corrupt(make_manufacturer(f"{name} {index % 3}")),
            )
        base_response = response(
            index, *response_args, fetched_at=generate_fetch_time()
        )
        faults = [
            {"status": 404},
            {"status": None},
            {"body": None},
            {"body": base_response["body"][:-1]},
        ]
        return base_response | rng.choice([{}] * 20 + faults)

    def generate_landed_row(index: int, theft_key: dict) -> dict:
        return landed(
            index * 7,
            **theft_key,
            time_added=rng.choice(
                [FETCHED_AT, *(datetime(y, 12, 31, 23) for y in (1899, 1969))]
            ),
            manufacturer_name=sample_skewed(
                "Vale", ["Ridge", "ridge", "Ridge ", "", LONG_NAME], "Fresh"
            ),
            manufacturer_slug=sample_skewed(
                "slug", [None, "s" * 50 + "  ", "s" * 50 + "\t"], "other"
            ),
            address_postal=sample_skewed(
                "A1A", ["B2B", "", "a1a", "TOOLONG", "Z9Z  "], "Y8Y"
            ),
            address_city=sample_skewed("Northtown", [None, "", "North" + " " * 300]),
            model=rng.choice(["Trail", " TRAIL", "", None]),
            model_year=rng.choice(
                [None, 0, 1961, 1960, 2015, 2020, 2022, 2023, -(2**31)]
            ),
            model_color=rng.choice(
                [None, "", ",", "Red", "red , Red", "Red,Blue,,", "\tRed"]
            ),
        )

    def generate_fact(index: int) -> dict:
        date_keys = [
            None,
            0,
            -1,
            20190229,
            20200229,
            20220101,
            20080101,
            20211231,
            20201301,
            2**31 - 1,
        ]
        return sample_skewed(
            generate_theft_key(), theft_keys[:60], generate_theft_key()
        ) | {
            "id": 2**40 + index * 3,
            "manufacturer_key": sample_skewed(3, [None, 5, 9, 10, 11, -1, 2**63 - 1]),
            "location_key": sample_skewed(1, [None, 2, 4, 6, 7, 8]),
            "date_key": sample_skewed(
                20210701, date_keys, rng.choice([20200701, 20210630, 20210715])
            ),
            "model": rng.choice(["Trail", " TRAIL ", "Tourer", "", " ", None]),
        }

    distinct_keys = {
        tuple(key.values()): key for key in (generate_theft_key() for _ in range(300))
    }
    theft_keys = [key for values, key in distinct_keys.items() if None not in values]
    windows = [
        (-40, -30),
        (-38, -35),
        (-30, -25),
        (-20, -20),
        (-11, -9),
        (-11, -9),
        (-7, -6),
    ]
    run_times = [
        "2021-07-04T00:00:00Z",
        "2021-07-03T19:00:00.999999-05:00",
        "2021-02-30T00:00:00Z",
    ]
    run_times += [
        "2021-06-30T05:30:00+05:30",
        "1969-12-31T23:59:59.5Z",
        "2021-07-04T00:00:00",
    ]
    run_times += [
        "2021-07-04T00:00:00Z\n",
        "2021-07-04 00:00:00Z",
        "2021-07-04T00:00:00.1234567Z",
    ]
    run_settings = [
        (5, 5),
        (7, 3),
        (2, 0),
        (1, -1),
        (None, 5),
        (5, None),
        (2**31 - 1, 2**31 - 9),
    ]
    locations = [
        ("A1A", "Northtown", "CA"),
        ("B2B", None, "CA"),
        ("", "Northtown", None),
    ]
    locations += [("C3C", "Northtown", "CA")]
    details = [
        {"api_url": f"bike/{index}", "bikes": generate_bike()} for index in range(2, 40)
    ]
    details += [{"api_url": "bike/0", "bikes": bike()}] * 20 + [{"api_url": "bike/1"}]
    pending_report = report(30_000, source={"api_url": "bike/late"})
    late_detail = response(5_000, "bike", "bike/late", bike("Vale"))
    return write_tables(
        folder,
        incidents=[
            *rng.sample([generate_report(index) for index in range(900)], 900),
            pending_report,
        ],
        bike_details=details,
        manufacturer_catalog=[
            {"lookup_name": n, "manufacturer": m} for n, m in _CATALOG.items()
        ],
        postal_areas=[
            {"postal": postal, "latitude": lat, "longitude": lon}
            for postal, (lat, lon) in _CENTRES.items()
        ],
        feed_pages=[generate_page(index) for index in range(120)],
        lookup_responses=[*map(generate_response, range(300)), late_detail],
        load_runs=[
            {
                "run_id": 100 - index,
                "execution_date": run_time,
                "days_back": days_back,
                "time_delta": time_delta,
            }
            for index, (run_time, (days_back, time_delta)) in enumerate(
                (run_time, setting)
                for run_time in [*run_times, None]
                for setting in run_settings
            )
        ],
        load_ledger=[
            {
                "id": n,
                "loaded_from": T0 + start * DAY,
                "loaded_until": T0 + end * DAY,
                "success": n < 7,
            }
            for n, (start, end) in enumerate([*windows, (-25, -11), (-6, 30)])
        ],
        landed_bikes=[
            generate_landed_row(index, key) for index, key in enumerate(theft_keys)
        ],
        dim_manufacturer=[
            {"id": key, "manufacturer_name": name, "manufacturer_slug": "slug"}
            for key, name in ((3, "Vale"), (5, "Ridge"), (9, "Unused"))
        ],
        dim_location=[
            {"id": key, "postal": postal, "city": city, "country": country, "lat": lat}
            for key, (postal, city, country), lat in zip(
                (1, 2, 4, 6), locations, (43.5, None, math.nan, -math.inf)
            )
        ],
        fact_bike=[generate_fact(index) for index in range(400)],
    )
