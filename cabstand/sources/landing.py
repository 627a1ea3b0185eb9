"""Read monthly files from the landing zone and conform their drifting schemas to a common one."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabstand.functions.clock import wall_clock
from cabstand.functions.file_names import MONTHLY_FILE_PATTERN, file_name
from cabstand.operators.unions import union_all
from cabstand.schemas import RAW_TRIPS, TRIP_RECORD, Schema
from cabstand.session import run_concurrently, create_small_df
from cabstand.sources.folders import list_names
from cabstand.sources.sizing import split_oversized_tasks


def conform_to_schema(df: DataFrame, schema: Schema = TRIP_RECORD) -> DataFrame:
    """Match columns to `schema` by name, ignoring case and order, and cast them to its types.

    Missing columns become null and unknown ones are dropped. Time-zone-aware timestamps keep
    their UTC wall-clock value, regardless of the session time zone.
    """
    column_exprs: dict[str, str] = {}
    for name, sql_type in df.dtypes:
        if name.lower() in column_exprs and name.lower() in schema:
            raise ValueError(
                f"more than one column is named {name.lower()}, ignoring case"
            )
        expr = f"`{name}`"
        if sql_type == "timestamp":
            expr = f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({expr}) * INTERVAL 1 MICROSECOND"
        column_exprs[name.lower()] = expr
    return df.selectExpr(
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS {schema[name]}) AS `{name}`"
            for name in schema
        )
    )


def add_lineage_columns(
    df: DataFrame, source_file: str, loaded_at: datetime
) -> DataFrame:
    """Add the load timestamp and source file name to every row."""
    return df.withColumns(
        {"_loaded_at": wall_clock(loaded_at), "_source_file": lit(source_file)}
    )


def parse_month_from_name(
    name: str, pattern: str = MONTHLY_FILE_PATTERN
) -> date | None:
    """Parse the month from `name`, if any. `pattern` must capture year and month in one group."""
    match = re.fullmatch(pattern, name, re.IGNORECASE | re.ASCII)
    if match is None or match[1].startswith("0000"):
        return None
    return date(int(match[1][:4]), int(match[1][-2:]), 1)


@dataclass(frozen=True)
class Landing:
    """The landing zone. Each month is a Parquet file or a directory of files with one schema."""

    spark: SparkSession
    paths: Mapping[date, str]

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, pattern: str = MONTHLY_FILE_PATTERN
    ) -> "Landing":
        """Discover the monthly files directly under `folder`, ignoring all other entries."""
        month_by_name = {
            name: parse_month_from_name(name, pattern)
            for name in list_names(spark, folder)
        }
        return cls(
            spark,
            {
                month: f"{folder}/{name}"
                for name, month in month_by_name.items()
                if month
            },
        )

    @property
    def months(self) -> list[date]:
        """The landed months in ascending order."""
        return sorted(self.paths)

    def read_month(self, month: date) -> DataFrame:
        """Read one month's trips with the file's own schema, then conform them to `TRIP_RECORD`."""
        if month not in self.paths:
            raise FileNotFoundError(f"{file_name(month)} has not been delivered")
        source_df = self.spark.read.parquet(self.paths[month], recursiveFileLookup=True)
        return split_oversized_tasks(conform_to_schema(source_df))

    def read_as_raw(self, months: Sequence[date], loaded_at: datetime) -> DataFrame:
        """Read the files for `months` into one DataFrame with the raw table's schema.

        Files are read separately because no single read schema fits a column that is an integer
        in one file and a double in another.
        """
        if not months:
            return create_small_df(self.spark, [], RAW_TRIPS)
        monthly_dfs = run_concurrently(
            self.spark, [partial(self.read_month, month) for month in months]
        )
        return union_all(
            add_lineage_columns(df, file_name(month), loaded_at)
            for month, df in zip(months, monthly_dfs)
        )
