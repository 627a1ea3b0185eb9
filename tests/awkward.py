"""Small synthetic input tables that cover many edge cases.

Values are sampled from short lists, so ties, duplicate keys and boundary values are common.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from cabstand import schemas
from cabstand.schemas import DROPOFF, FEES, PICKUP, TRIP_DETAILS, TRIP_RECORD
from tests.rows import ZONE_ROWS, make_arrow_table

# Near the period boundaries, both DST transitions, midnights, a leap day and a fee's start date.
_BASE_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 23, 59, 50),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 11, 9, 59, 55),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 4, 23, 45),
    datetime(2025, 1, 5),
    datetime(2025, 3, 9, 2, 15),
    datetime(2025, 3, 10, 19, 59, 59),
    datetime(2025, 10, 20, 16),
    datetime(2025, 11, 3, 7),
    datetime(2025, 12, 31),
]
_OFFSET_SECONDS = [
    0,
    0,
    -1e-6,
    1e-6,
    4,
    9.999999,
    10,
    20,
    20.000001,
    59.5,
    900,
    1800,
    3600,
    10800,
]
_DURATION_SECONDS = [
    1e-6,
    10,
    20,
    300,
    305,
    310,
    900,
    900,
    1800,
    3600,
    4500,
    4559.999999,
]

# Maps each column to (common values, rare values). Any column may also be null.
_COLUMN_VALUES = {
    "vendorid": ([1, 1, 2], [2**40]),
    "passenger_count": ([0.0, 1.0, 2.0, 4.0, 5.0], [2.5, -0.5, -1.0, 3e9]),
    "trip_distance": (
        [0.001, 0.62, 0.625, 3.107, 12.43, 21.74],
        [0.0, -1.0, 21.75, math.nan],
    ),
    "ratecodeid": ([1.0, 1.0, 1.0, 2.0], [0.5, 99.0, 1e12]),
    "store_and_fwd_flag": (
        ["N", "Y"],
        ["", " N", "y", "é", "\U0001f695", "\N{FULLWIDTH TILDE}"],
    ),
    "pulocationid": ([2, 2, 2, 3, 4, 6], [7, 8, 0, -5, 2**40]),
    "dolocationid": ([1, 2, 2, 3, 5], [4, 6, 8, 999]),
    "payment_type": ([1, 1, 1, 2, 6], [0, 7]),
    "fare_amount": (
        [10.0, 10.0, 10.01, 25.0, 100.0],
        [0.0, -0.0, 1.005, -0.01, 9999.99, math.nan],
    ),
    "tip_amount": ([0.0, 1.0, 2.0, 2.01], [-1.0, 0.0001, 0.125]),
    "total_amount": ([11.0, 12.01, 12.5, 30.35], [0.0, 1.005, 2.675, -0.01, math.nan]),
    **dict.fromkeys(FEES, ([0.0, 0.0, 0.0, 0.5], [-0.5, 0.005])),
}

_LOADS = [
    (datetime(2024, 3, 10, 2, 30), "yellow_tripdata_2024-01.parquet"),
    (datetime(2024, 5, 15, 6), "yellow_tripdata_2024-03.parquet"),
    (
        datetime(2024, 5, 15, 6),
        "a=b/c d%20é/" + "long" * 80 + "/YELLOW_TRIPDATA_2024-03.PARQUET",
    ),
    (datetime(2024, 5, 15, 6, 0, 0, 1), "yellow_tripdata_2024-03.parquet"),
    (datetime(2025, 3, 15, 6), "green_tripdata_2025-13_tripdata_2025-01.parquet"),
    (datetime(2025, 6, 1), ""),
    (datetime(2025, 6, 1), "yellowXtripdata_2024-08Xparquet"),
    (datetime(2026, 1, 9, 6), "yellow_tripdata_2025-11.parquet"),
    (
        datetime(2026, 1, 9, 6),
        "yellow_tripdata_2025-10.parquet/yellow_tripdata_2025-11.parquet.gz",
    ),
    (datetime(2026, 1, 9, 6), "manual fix"),
]

_CSV_LINES = [
    '"LocationID","Borough","Zone","service_zone"',
    '1,"Overwater","Out-of-town Airport","Overwater"',
    '2,"Manhattan","Superseded","Core Zone"',
    '002,"Manhattan"," Old  Market ","Core Zone"',
    '"3",Manhattan,Old "Market",Core Zone',
    '4,"Quillmoor","City Airport","Airports"',
    '6,"Île Vesperne","The ""Dunes"", East","airports "',
    '8,"",,""',
    '10,"N/A","' + 'very ""long"" ' * 2000 + '",""""',
    '11, "Quillmoor",a,b',
    "",
    '12,"Quillmoor","unclosed,"Outer Zone"',
    '13,"Quillmoor","closed"early,"Outer Zone"',
    "14,too,few",
    "15,one,too,many,",
    "1234567890123456789,a,b,c",
    "-16,a,b,c",
    " 17,a,b,c",
    "\N{ARABIC-INDIC DIGIT THREE},a,b,c",
]

_UPLOADS = [
    ("yellow_tripdata_2024-01.parquet", datetime(2024, 3, 10, 2, 30)),
    ("trips/YELLOW_TRIPDATA_2024-03.PARQUET", datetime(2024, 5, 15, 6, 0, 0, 1)),
    ("trips/yellow_tripdata_2024-08.parquet", datetime(2024, 8, 1)),
    ("trips/yellow_tripdata_2024-09.parquet\n", datetime(2024, 11, 1)),
    ("trips/ yellow_tripdata_2024-10.parquet", datetime(2024, 12, 1)),
    ("trips/yellow_tripdata_2024-11.parquet/", datetime(2025, 1, 1)),
    ("trips/yellow_tripdata_2024-13.parquet", datetime(2025, 2, 1)),
    ("trips/yellow_tripdata_2025-10.parquet", datetime(2025, 12, 1)),
    ("trips/yellow_tripdata_2025-11.parquet", datetime(2026, 1, 1)),
    ("trips/yellow_tripdata_2025-11.parquet", datetime(2026, 2, 1)),
    ("trips/yellow_tripdata_2025-12.parquet", datetime(2026, 2, 15, 6)),
    ("trips/yellow_tripdata_2026-01.parquet", datetime(2026, 2, 1)),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write every input table to `output_dir` as Parquet."""
    rng = random.Random(seed)
    raw_rows = _generate_raw_rows(rng, 2_500)
    november_rows = [row for row in raw_rows if "2025-11" in row["_source_file"]]
    new_rows = _generate_raw_rows(rng, 300)
    integer_types = {
        "passenger_count": "bigint",
        "ratecodeid": "bigint",
        "payment_type": "int",
    }
    tables = {
        "raw_trips": (raw_rows, schemas.RAW_TRIPS),
        "landed_2024_08": (
            [
                row | {"passenger_count": 2, "ratecodeid": 1}
                for row in new_rows[:100] + raw_rows[:20]
            ],
            _drop_column({**TRIP_RECORD, **integer_types}, "cbd_congestion_fee"),
        ),
        "landed_2025_11": (
            november_rows[30:] + november_rows[-30:] + new_rows[80:200],
            TRIP_RECORD,
        ),
        "landed_2025_12": (
            new_rows[180:] + raw_rows[:40],
            {"note": "string"}
            | _drop_column(dict(sorted(TRIP_RECORD.items())), "airport_fee"),
        ),
        "taxi_zones": (_rows_to_dicts(ZONE_ROWS, schemas.ZONES), schemas.ZONES),
        "zone_csv": (
            _rows_to_dicts(enumerate(_CSV_LINES, start=1), schemas.CSV_LINES),
            schemas.CSV_LINES,
        ),
        "published_files": (
            _rows_to_dicts(_UPLOADS, schemas.PUBLISHED_FILES),
            schemas.PUBLISHED_FILES,
        ),
        "weather_hours": (
            _rows_to_dicts(_generate_weather(rng), schemas.WEATHER_HOURS),
            schemas.WEATHER_HOURS,
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")


def _generate_raw_rows(rng: random.Random, num_rows: int) -> list[dict]:
    rows: list[dict] = []
    while len(rows) < num_rows:
        lineage = dict(zip(schemas.LINEAGE, rng.choice(_LOADS)))
        row = _generate_record(rng) | lineage
        random_value = rng.random()
        if rows and random_value < 0.35:
            base_row, changed_column = rng.choice(rows), rng.choice(TRIP_DETAILS)
            refund = {
                name: -(base_row[name] or 0.0)
                for name in ("fare_amount", "total_amount")
            }
            update = {changed_column: row[changed_column]}
            row = base_row | rng.choice(
                [{}, update, update, lineage, update | lineage, refund]
            )
        rows.append(row)
    return rows


def _generate_record(rng: random.Random) -> dict:
    pickup = rng.choice(_BASE_TIMESTAMPS) + timedelta(
        seconds=rng.choice(_OFFSET_SECONDS)
    )
    dropoff = pickup + timedelta(seconds=rng.choice(_DURATION_SECONDS))
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    columns = {
        **_COLUMN_VALUES,
        PICKUP: ([pickup], [pre_epoch]),
        DROPOFF: ([dropoff], [pickup, pre_epoch]),
    }
    return {
        name: rng.choice(common if rng.random() < 0.93 else [*rare, None])
        for name, (common, rare) in columns.items()
    }


def _generate_weather(rng: random.Random) -> list[tuple]:
    readings = [
        (
            timestamp.replace(minute=0, second=0) + timedelta(hours=offset_hours),
            borough,
            rng.choice([-3.5, 20.0, None]),
            rng.choice([0.0, 0.0, 1.5, None]),
            rng.choice([0.0, 0.0, 0.0, 2.0, None]),
            timestamp + timedelta(days=revision),
        )
        for timestamp in _BASE_TIMESTAMPS
        for borough in ("Manhattan", "Quillmoor", "manhattan")
        for offset_hours in rng.sample([-4, -3, -2, 0, 0.25, 1, 3], 2)
        for revision in range(rng.choice([1, 2]))
    ]
    return readings + readings[::5]


def _rows_to_dicts(rows: list[tuple], schema: schemas.Schema) -> list[dict]:
    return [dict(zip(schema, row)) for row in rows]


def _drop_column(schema: schemas.Schema, column: str) -> dict[str, str]:
    return {name: sql_type for name, sql_type in schema.items() if name != column}
