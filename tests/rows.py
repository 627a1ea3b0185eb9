"""Helpers for building small test inputs. All trips and zones are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cabstand.schemas import DROPOFF, PICKUP, RAW_TRIPS, TRIP_RECORD, Schema, to_ddl

ZONE_ROWS = [
    (1, "Overwater", "Out-of-town Airport", "Overwater"),
    (2, "Manhattan", "Old Market", "Core Zone"),
    (3, "Manhattan", "Old Market", "Core Zone"),
    (4, "Quillmoor", "City Airport", "Airports"),
    (5, "Quillmoor", "North Airport", "Airports"),
    (6, "Île Vesperne", 'The "Dunes", East', "airports "),
    (7, "Unknown", "N/A", "N/A"),
    (8, None, None, None),
    (9, "Manhattan", "Never Visited", "Core Zone"),
]

MONDAY = datetime(2024, 1, 8, 8)
FIRST_LOAD = datetime(2024, 3, 15, 6)
SECOND_LOAD = datetime(2024, 4, 15, 6)
THIRD_LOAD = datetime(2024, 5, 15, 6)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_trip(
    pickup: datetime = MONDAY, minutes: float = 15, **overrides: object
) -> dict:
    """Build a raw row, by default a valid 2-mile card trip from zone 2 to the airport ($20 + $4 tip)."""
    defaults = {
        "vendorid": 1,
        PICKUP: pickup,
        DROPOFF: pickup + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 2,
        "dolocationid": 4,
        "payment_type": 1,
        "fare_amount": 20.0,
        "tip_amount": 4.0,
        "total_amount": 24.0,
        "_loaded_at": FIRST_LOAD,
        "_source_file": "yellow_tripdata_2024-01.parquet",
    }
    assert set(overrides) <= set(RAW_TRIPS)
    return dict.fromkeys(RAW_TRIPS) | defaults | overrides


def make_arrow_table(rows: Iterable[Mapping], schema: Schema) -> pa.Table:
    """The rows as a table. Column names match in any case, and missing values are null."""
    rows = list(rows)
    return pa.table(
        {
            name: pa.array(
                [row.get(name.lower()) for row in rows], _ARROW_TYPES[sql_type]
            )
            for name, sql_type in schema.items()
        }
    )


def make_raw_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, RAW_TRIPS), to_ddl(RAW_TRIPS))


def write_monthly_file(
    directory: Path, month: str, *rows: Mapping, layout: Schema = TRIP_RECORD
) -> None:
    """Write the rows to the Parquet file for `month` (`YYYY-MM`) in `directory`."""
    directory.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, layout), directory / f"yellow_tripdata_{month}.parquet"
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order, as tuples or as scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def get_data_file_mtimes(path: str) -> dict[str, int]:
    """Map each of a table's data files to its modification time, to detect rewritten files."""
    files = Path(path).rglob("part-*.parquet")
    return {str(file.relative_to(path)): file.stat().st_mtime_ns for file in files}
