"""Generate a complete set of input tables containing edge cases.

All data is synthetic, including the deliberately malformed CSV lines and JSON pages. Values are sampled from small
pools so that duplicate keys and values are frequent.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from obsync.schemas import CLIMATE_FIELDS, CLIMATE_MEASURES, WATER_FIELDS
from tests.support import NAN, write_tables

WATER_IDS = [
    "L1",
    "L1",
    "007",
    "7",
    "l1",
    "L1 ",
    "G1",
    "G1",
    "a/b=é %",
    "NA",
    "None",
    "unlisted",
    "",
    None,
]
CLIMATE_IDS = ["12", "12", "13", "-4", "012", "12.0", "10000000000", "", None]
CLIMATE_NUMBERS = [12.0, 13.0, -4.0, 1e10, 0.0, 12.5, 1e19, math.inf, NAN, None]
NAMES = [
    "Creek",
    "Creek",
    " creek ",
    'The "Upper", reach',
    "Éa\\",
    "two\nlines\r\n",
    "",
    "nan",
    "None",
    "NA",
    None,
]
NUMBERS = [
    1.0,
    1.0,
    1.0000001,
    1.000005,
    1.000015,
    2.5,
    0.0,
    -0.0,
    -0.000001,
    -3.0,
    40.0,
    math.inf,
    NAN,
    None,
    None,
]
FLAGS = [None, "", "nan", "None", "M", "e", "E", " ", "NA"]
STATUSES = ["Published", "Published", "Provisional", "published", "", None]
PARAMS = ["Water Level"] * 4 + [
    "water_level",
    "WATER LEVEL",
    "Water Level ",
    "Sensor Depth",
    "Pressure",
    "Voltage",
]
PARAMS += [
    "Water Temperature",
    "Air Temperature",
    "air temperature",
    "Obs Date",
    "a.b`c",
    "",
    None,
]
DAYS = [
    "2000-01-01",
    "2024-01-30",
    "2024-01-31",
    "2024-02-01",
    "2024-02-27",
    "2024-02-28",
    "2024-02-29",
    "2024-03-10",
]
DAYS += ["2024-03-29", "2024-03-31", "2024-04-01", "2024-04-02"]
TIMES = ["00:00:00", "00:00:00", "02:30:00", "23:59:59.999999"]
TIME_SUFFIXES = [
    "",
    "T00:00:00-08:00",
    "T23:30:00-08:00",
    "T00:30:00+02:00",
    "T12:00:00Z",
    "T06:00:00-18:00",
    " 10:00",
]
TIME_SUFFIXES += [
    "T24:00:00Z",
    "T10:00:00+18:01",
    "T10:00:00Z\n",
    "T16:00:00-08:00",
    "T02:00:00+02:00",
]
BAD_TIMES = [
    None,
    "",
    "None",
    "2024-02-30T00:00:00Z",
    "2024-3-1",
    " 2024-03-10",
    "2024-03",
]
POSITIONS = [
    (50.0, -120.0),
    (50.000001, -120.0),
    (50.0008, -120.0),
    (50.0016, -120.0),
    (50.1, -120.1),
    (50.1, -119.9),
]
POSITIONS += [
    (10.0, 179.9999),
    (10.0, -179.9999),
    (90.0, 0.0),
    (89.9999, 170.0),
    (91.0, 0.0),
    (math.inf, 0.0),
]
POSITIONS += [(NAN, -120.0), (50.0, None)]

HEADERS = [
    "station_number,station_name,datetime,pressure,sensor_depth,water_level,water_temperature",
    'water_level,"datetime",station_number,voltage,water_level,Pressure,voltage',
    "station_number,station_name,water_level",
    'station_number,"datetime',
]
CSV_VALUES = {
    "station_number": ["L1", "L1", '"007"', "7", "G1", "NA", "unlisted", ""],
    "station_name": [
        "Creek",
        '"The ""Upper"", reach"',
        '""',
        "None",
        '5" pipe',
        '"open',
        '"open""',
    ],
    "datetime": [
        "2023-10-28",
        "2023-10-29 10:00:00",
        '"2023-11-30T23:30:00-08:00"',
        "2023-12-01",
        "2023-11-31",
        "",
    ],
}
CSV_NUMBERS = [
    "1",
    "1.0",
    '"1.0000001"',
    "+2.5",
    "-.5e1",
    "3.",
    "",
    "",
    "",
    "NA",
    "#N/A N/A",
    "nan",
    "<NA>",
] * 3
CSV_NUMBERS += [" 1", "1d", "inf", '"1,5"']
JSON_TIMES = [
    "2023-10-28",
    "2023-10-29T00:00:00Z",
    "2023-11-30T23:30:00-08:00",
    "2023-11-31",
    20231101,
]
JSON_VALUES = [
    1,
    1.0,
    1.0000001,
    2.5,
    1e-7,
    12345678901234567890,
    None,
    None,
    "None",
    "1.0",
    True,
    [1],
    {"a": 1},
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime | None:
        return (
            None
            if rng.random() < 0.05
            else datetime.fromisoformat(f"{choice(DAYS)} {choice(TIMES)}")
        )

    def random_loaded_at() -> datetime:
        return datetime.fromisoformat(f"{choice(DAYS[6:])} 02:30") + timedelta(
            seconds=choice([0, 0, 1, 2, 61, 3600])
        )

    def random_position(lat_col: str, lon_col: str) -> dict:
        return dict(zip((lat_col, lon_col), choice(POSITIONS + POSITIONS[:4])))

    def make_readings(count: int, **pools: list) -> list[dict]:
        pools = {"station_number": WATER_IDS, "obs_value": NUMBERS, **pools}
        rows = [
            {
                "obs_date": random_timestamp(),
                "loaded_at": random_loaded_at(),
                **sample_fields(pools),
            }
            for _ in range(count)
        ]
        return rows + rows[:20]

    def sample_fields(pools: dict[str, list]) -> dict:
        return {name: choice(pool) for name, pool in pools.items()}

    def random_climate_values() -> dict:
        default_pools = {
            name: [1.0, 1.0000001] if name in CLIMATE_MEASURES else FLAGS[:4]
            for name in CLIMATE_FIELDS
        }
        edge_case_fields = rng.sample(list(CLIMATE_FIELDS), choice([0, 0, 1, 6]))
        return sample_fields(
            default_pools
            | {
                name: NUMBERS if name in CLIMATE_MEASURES else FLAGS
                for name in edge_case_fields
            }
        )

    def random_water_values() -> dict:
        return {
            field: choice(NUMBERS if rng.random() < fill_rate else [None, NAN])
            for field, fill_rate in fill_rates.items()
        }

    def make_stored_records(station_ids: list, values: list[dict]) -> list[dict]:
        return [
            {
                "id": record_id,
                "station": choice(
                    [
                        None,
                        *[
                            sample_fields(
                                {
                                    "station_id": [*station_ids, "gone"],
                                    "location_name": NAMES,
                                }
                            )
                        ]
                        * 20,
                    ]
                ),
                "datetime": (
                    choice(BAD_TIMES)
                    if rng.random() < 0.1
                    else choice(DAYS) + choice(TIME_SUFFIXES)
                ),
                **sample_fields(
                    {
                        "published": [True, False, None],
                        "owner_code": [7, 8, 9, 9, None],
                        "comments": NAMES,
                    }
                ),
                **fields,
            }
            for record_id, fields in zip(rng.sample(range(10_000), len(values)), values)
        ]

    def add_duplicates(records: list[dict]) -> list[dict]:
        return records + [
            {**record, "id": 20_000 + n}
            for n, record in enumerate(records[:30] + records[:10])
        ]

    fill_rates = dict(zip(WATER_FIELDS, [0.6, 0.9, 0.1, 0.1, 0.1]))
    years = [2022.0, 2023.0, 2024.0, NAN, None]
    sensor_pools = dict.fromkeys(
        ["water_temperature", "staff_gauge", "voltage", "barometric_pressure"],
        [True, False, None],
    )
    known_ids = [
        station for station in WATER_IDS if station not in ("unlisted", "7", "l1")
    ] + [f"S{n}" for n in range(8)]
    end_dates = [
        datetime(2022, 12, 31, 23, 59, 59, 999999),
        datetime(2023, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        None,
    ]
    logger_pools = {
        "station_id": known_ids,
        "station_name": NAMES,
        "site_info": NAMES,
        "end_date": end_dates,
        **sensor_pools,
    }
    climate_pools = {
        "station_id": CLIMATE_NUMBERS + [20.0, 21.0, 22.0, 23.0],
        "station_name": NAMES,
    }
    climate_pools |= {
        "wmo_id": WATER_IDS,
        "dly_last_year": years,
        "hly_last_year": years,
        "elevation_m": NUMBERS,
    }
    gauge_statuses = [
        "ACTIVE",
        "ACTIVE-REALTIME",
        "Active-Realtime",
        "DISCONTINUED",
        None,
    ]
    gauge_pools = {
        "station_number": known_ids,
        "station_name": NAMES,
        "hyd_status": gauge_statuses,
        "datum_id": NUMBERS,
    }
    stored_pools = {
        "station_id": known_ids + CLIMATE_IDS,
        "monitoring_type": [
            "SURFACE_WATER",
            "SURFACE_WATER",
            "CLIMATE",
            "CLIMATE",
            "GROUNDWATER",
            None,
        ],
        "monitoring_status": ["ACTIVE", "ACTIVE", "DISCONTINUED", None],
        "owner_code": [1, 7, 8, 9, None],
        "location_name": NAMES,
        "prov_terr_state_lc": ["BC", "AB", None],
    }
    stored_climate = [
        dict(zip(CLIMATE_FIELDS.values(), random_climate_values().values()))
        for _ in range(150)
    ]
    return write_tables(
        data_dir,
        logger_stations=[
            sample_fields(logger_pools) | random_position("lat", "lon")
            for _ in range(60)
        ],
        climate_stations=[
            sample_fields(climate_pools)
            | random_position("latitude_dd", "longitude_dd")
            for _ in range(50)
        ],
        gauge_stations=[
            sample_fields(gauge_pools) | random_position("latitude", "longitude")
            for _ in range(50)
        ],
        stored_stations=[
            sample_fields(stored_pools)
            | random_position("latitude", "longitude")
            | {"id": -n}
            for n in range(90)
        ],
        logger_readings=make_readings(900, param=PARAMS, station_name=NAMES),
        gauge_flow=make_readings(400, pub_status=STATUSES, symbol=["B", "E", None]),
        gauge_level=make_readings(200, pub_status=STATUSES),
        climate_daily=[
            sample_fields({"ec_station_id": CLIMATE_IDS, "station_name": NAMES})
            | {
                "datetime": random_timestamp(),
                "loaded_at": random_loaded_at(),
                **random_climate_values(),
            }
            for _ in range(400)
        ],
        stored_water=add_duplicates(
            make_stored_records(WATER_IDS, [random_water_values() for _ in range(300)])
        ),
        stored_climate=add_duplicates(make_stored_records(CLIMATE_IDS, stored_climate)),
        service_pages=_pages(rng),
        inbox_lines=_lines(rng),
    )


def _lines(rng: random.Random) -> list[dict]:
    def random_line(header: str) -> str:
        fields = [
            rng.choice(CSV_VALUES.get(name.strip('"'), CSV_NUMBERS))
            for name in header.split(",")
        ]
        return rng.choice(
            [",".join(fields)] * 12
            + ["", ",".join(fields[1:]), ",".join([*fields, ""])]
        )

    files = {
        f"file {n}.csv": [header, *(random_line(header) for _ in range(150))]
        for n, header in enumerate(HEADERS)
    }
    files["header only.csv"] = HEADERS[:1]
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rows.append(("no header.csv", 2, "L1,Creek,2023-11-01,1,1,1,1"))
    return [
        dict(zip(("file_name", "line_no", "line_text"), row))
        for row in rng.sample(rows, len(rows))
    ]


def _pages(rng: random.Random) -> list[dict]:
    choice = rng.choice
    urls = [f"/page?cursor={n}" for n in range(40)]

    def random_result() -> object:
        station = {
            "station_id": choice(["L1", "007", "G1", 7]),
            "location_name": choice(NAMES),
        }
        fields = {
            "id": choice([*range(60), "7", 7.5, None]),
            "station": choice([station] * 9 + [None, "L1"]),
            "datetime": choice(JSON_TIMES),
            "published": choice([True, False, None, "true", 1]),
            **{field: choice(JSON_VALUES) for field in rng.sample(WATER_FIELDS, 2)},
        }
        return choice(
            [dict(rng.sample(list(fields.items()), len(fields)))] * 20
            + [None, 5, "text", []]
        )

    def random_body() -> str | None:
        next_url = choice([*urls, None, None, 5, "/never-saved"])
        page = {
            "next": next_url,
            "results": [random_result() for _ in range(choice(range(6)))],
        }
        valid_json = json.dumps(
            dict(rng.sample(list(page.items()), 2)), indent=choice([None, 2])
        )
        malformed_bodies = [
            None,
            "",
            valid_json[:-1],
            valid_json[:-9],
            f"{valid_json} x",
            f"[{valid_json}]",
            "<html>",
            '{"results": {}}',
            "{}",
        ]
        return choice(malformed_bodies) if rng.random() < 0.25 else valid_json

    return [
        {
            "page_url": choice(urls),
            "first_page": rng.random() < 0.4,
            "fetched_at": datetime(2023, 12, 1),
            "body": random_body(),
        }
        for _ in range(160)
    ]
