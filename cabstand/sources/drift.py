"""Schema drift detection for landed files, which a load silently conforms to the raw schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from cabstand.functions.file_names import file_name
from cabstand.operators.unions import union_all
from cabstand.schemas import TRIP_RECORD
from cabstand.session import create_small_df
from cabstand.sources.landing import Landing

_SCHEMA = {
    "file_name": "string",
    "column_name": "string",
    "change": "string",
    "delivered_type": "string",
    "row_count": "bigint",
    "value_count": "bigint",
}


def detect_schema_drift(landing: Landing) -> DataFrame:
    """Return one row for each `missing`, `unknown` or `retyped` column in each file.

    `value_count` is the number of non-null values that a load would drop or cast.
    """
    report_dfs = [create_small_df(landing.spark, [], _SCHEMA)]
    for month, path in landing.paths.items():
        source_df = landing.spark.read.parquet(path)
        drift_exprs = [
            struct(
                lit(name.lower()).alias("column_name"),
                lit(change).alias("change"),
                lit(sql_type).cast("string").alias("delivered_type"),
                count("*").alias("row_count"),
                count(f"`{name}`" if sql_type else lit(None)).alias("value_count"),
            )
            for name, change, sql_type in _diff_schema(dict(source_df.dtypes))
        ]
        if drift_exprs:
            counts_df = source_df.agg(array(*drift_exprs).alias("findings"))
            name = lit(file_name(month)).alias("file_name")
            report_dfs.append(counts_df.select(name, inline("findings")))
    return union_all(report_dfs)


def _diff_schema(source_schema: dict[str, str]) -> list[tuple[str, str, str | None]]:
    """Return (name, change, source type) for each column that differs from the raw schema."""
    source_columns = {name.lower() for name in source_schema}
    missing = [
        (name, "missing", None) for name in TRIP_RECORD if name not in source_columns
    ]
    return missing + [
        (name, "retyped" if name.lower() in TRIP_RECORD else "unknown", sql_type)
        for name, sql_type in source_schema.items()
        if TRIP_RECORD.get(name.lower()) != sql_type
    ]
