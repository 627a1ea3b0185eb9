"""Parquet-backed tables, written only through Spark's commit protocol.

Tables assume a single writer. New files are staged and swapped in once the job succeeds, so a job
that fails or is interrupted while writing leaves the table unchanged. A full overwrite moves the
previous version to the sibling `_replaced` folder.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cabstand.functions.clock import month_of, date_in
from cabstand.months import dates_in_months, distinct_months
from cabstand.schemas import Schema, to_ddl
from cabstand.session import TRIP_SPLIT_BYTES, cap_split_size, create_small_df
from cabstand.sources.folders import list_names, qualify_path, rename_folder

# Callback that computes a table's rows for the given dates.
RowsForDates = Callable[[Collection[date]], DataFrame]

# Spark writes the success marker last in a commit, and its readers ignore hidden files.
_SUCCESS_MARKER = "_SUCCESS"
_HIDDEN_PREFIXES = ("_", ".")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_WRITERS_PER_MONTH = 8

# A row group is the smallest unit a task can read. Snappy would leave the hex trip ids uncompressed.
FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": TRIP_SPLIT_BYTES}


class Table:
    """A table that is always overwritten in full."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        parent, _, self.name = path.rpartition("/")
        self.staging_area = f"{parent}/_staged"
        self.replaced_area = f"{parent}/_replaced"

    def exists(self) -> bool:
        """Return whether anything has been committed, ignoring leftovers from incomplete writes."""
        names = list_names(self.spark, self.path)
        return any(
            name == _SUCCESS_MARKER or not name.startswith(_HIDDEN_PREFIXES)
            for name in names
        )

    def is_built(self) -> bool:
        """Return whether `replace` has completed, making the table safe for downstream use."""
        return _SUCCESS_MARKER in list_names(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table. Files are listed at call time, so call this again after a write."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        reader = (
            self.spark.read.schema(to_ddl(self.schema))
            if self.schema
            else self.spark.read
        )
        return reader.parquet(self.path)

    def as_query(self) -> str:
        """Return a SQL query that relists the table's files on each read and requires at least one."""
        path = qualify_path(self.spark, self.path).replace("`", "``")
        return f"SELECT {', '.join(self.schema)} FROM parquet.`{path}`"

    def replace(self, df: DataFrame) -> "Table":
        """Overwrite the table with `df` and return the resulting table."""
        self._swap_in(df.write, "part-")
        return Table(self.spark, self.path, dict(df.dtypes))

    def _swap_in(self, writer: DataFrameWriter, data_prefix: str) -> None:
        names = list_names(self.spark, self.path)
        for name in names:
            # Guard against moving unrelated files if the path is misconfigured.
            if not name.startswith((data_prefix, *_HIDDEN_PREFIXES)):
                raise ValueError(
                    f"{self.path} holds {name}, so it is not replaced as a table"
                )
        if not names:
            writer.parquet(self.path, mode="append")
            return
        version = f"{self.name}-{uuid.uuid4().hex}"
        writer.parquet(f"{self.staging_area}/{version}")
        rename_folder(self.spark, self.path, f"{self.replaced_area}/{version}")
        rename_folder(self.spark, f"{self.staging_area}/{version}", self.path)


class PartitionedTable(Table):
    """A table that supports per-partition overwrites. It reads as empty until first written."""

    partition_column: str
    # Physical layout columns: the partition column, plus any used for row group skipping.
    layout_columns: Schema
    # Sort columns within each file.
    file_order: Sequence[str] = ()

    def _lay_out(self, df: DataFrame) -> DataFrame:
        """Add any missing layout columns, then distribute and sort the rows for writing."""
        return df

    def partitions(self) -> set[str]:
        """Return the committed partition values as strings, without reading any data."""
        prefix = f"{self.partition_column}="
        names = list_names(self.spark, self.path)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def partition_value(self) -> Column:
        """Return the partition value of each `scan` row, formatted as in `partitions`."""
        return coalesce(col(self.partition_column).cast("string"), lit(_NULL_PARTITION))

    def scan(self) -> DataFrame:
        """Read the table with its layout columns, which can be filtered on to prune files."""
        storage_schema = {**self.schema, **self.layout_columns}
        if not self.exists():
            return create_small_df(self.spark, [], storage_schema)
        cap_split_size(self.spark)
        return self.spark.read.schema(to_ddl(storage_schema)).parquet(self.path)

    def read(self) -> DataFrame:
        return self.scan().select(*self.schema)

    def replace(self, df: DataFrame) -> "PartitionedTable":
        self._swap_in(self._writer(df), f"{self.partition_column}=")
        return self

    def append(self, df: DataFrame) -> None:
        """Append `df` to its partitions as new files."""
        self._writer(df).parquet(self.path, mode="append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`, using dynamic partition overwrite."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite")

    def empty_partitions(self, values: Iterable[str | date]) -> None:
        """Truncate the given partitions, which `replace_partitions` cannot do."""
        target_partitions = self.partitions() & {str(value) for value in values}
        if not target_partitions:
            return
        view = f"emptied_{uuid.uuid4().hex}"
        table_df = self.scan()
        table_df.createTempView(view)
        nulls = ", ".join(["NULL"] * (len(table_df.columns) - 1))
        for value in sorted(target_partitions):
            self.spark.sql(
                f"INSERT OVERWRITE {view} PARTITION ({self.partition_column} = '{value}') "
                f"SELECT {nulls} WHERE false"
            )
        self.spark.catalog.dropTempView(view)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            self._lay_out(df)
            .write.options(**FILE_OPTIONS)
            .partitionBy(self.partition_column)
        )


class DatePartitionedTable(PartitionedTable):
    """A large table partitioned by `pickup_date`.

    Input should be clustered by date, or every task will write a file for every date.
    """

    partition_column = "pickup_date"
    layout_columns = {"pickup_date": "date"}

    def refresh_dates(
        self, dates: Collection[date], compute_rows: RowsForDates
    ) -> None:
        """Recompute and overwrite the rows for `dates`."""
        self.replace_partitions(compute_rows(dates))


class MonthPartitionedTable(PartitionedTable):
    """An aggregate table partitioned by the month of the date or timestamp column `dated_by`."""

    partition_column = "month"
    layout_columns = {"month": "date"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        dated_by: str,
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.dated_by = dated_by
        self.file_order = (dated_by, *sorted_by)

    def _lay_out(self, df: DataFrame) -> DataFrame:
        partitioned_df = self._distribute(
            df.withColumn("month", month_of(col(self.dated_by)))
        )
        return partitioned_df.sortWithinPartitions("month", *self.file_order)

    def _distribute(self, df: DataFrame) -> DataFrame:
        # One file per month. An explicit partition count stops Spark from writing them serially.
        return df.repartition(_WRITERS_PER_MONTH, "month")

    def refresh_dates(
        self, dates: Collection[date], compute_rows: RowsForDates
    ) -> None:
        """Recompute the rows for `dates`, preserving the other days in the affected months.

        Missing months are recomputed in full. This makes a rerun safe even if the previous run
        stopped between removing a month's old files and moving its new ones into place.
        """
        months = distinct_months(dates)
        existing_months = self.partitions()
        target_dates = set(dates) | dates_in_months(
            month for month in months if str(month) not in existing_months
        )
        unchanged_df = (
            self.scan()
            .withColumn("_date", col(self.dated_by).cast("date"))
            .filter(date_in("month", months) & ~date_in("_date", target_dates))
            .select(*self.schema)
        )
        self.replace_partitions(compute_rows(target_dates).unionByName(unchanged_df))


class MonthPartitionedTripTable(MonthPartitionedTable):
    """A month-partitioned table of trip-level rows, too large for one file per month."""

    def _distribute(self, df: DataFrame) -> DataFrame:
        # Coalesce small months and split large ones to keep files near the advisory partition size.
        return df.hint("rebalance", "month")


class PrepartitionedTripTable(MonthPartitionedTripTable):
    """A trip table whose input is already clustered by month, so writes need no shuffle."""

    def refresh_dates(
        self, dates: Collection[date], compute_rows: RowsForDates
    ) -> None:
        """Refresh `dates`, rebalancing by month as new and unchanged rows come from different tasks."""
        rebalancing_table = MonthPartitionedTripTable(
            self.spark, self.path, self.schema, self.dated_by, self.file_order[1:]
        )
        rebalancing_table.refresh_dates(dates, compute_rows)

    def _distribute(self, df: DataFrame) -> DataFrame:
        return df
