"""The raw table: all trip records as loaded, with their source file name and load timestamp."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    regexp_replace,
    to_date,
)

from cabstand.functions.clock import date_in, wall_clock
from cabstand.functions.file_names import extract_file_months
from cabstand.schemas import PICKUP, RAW_TRIPS
from cabstand.session import cap_split_size, create_small_df
from cabstand.sources.sizing import tune_shuffle_partitions, split_oversized_tasks
from cabstand.sources.tables import PartitionedTable, Table

_NO_MONTH_PARTITION = "other"


class RawTable(PartitionedTable):
    """Raw trips, partitioned by source file month.

    Each month is one partition that becomes visible when its load commits. A partial load therefore
    never counts as loaded, and finding loaded months needs a directory listing instead of a scan.
    File names can be long and contain any character, so the partition value is `YYYY-MM`. In the
    rare case that a name contains several monthly file names, all are used: `2025-01_2025-02`.

    Rows within each file are sorted by pickup date to enable data skipping on date filters.
    """

    partition_column = "file_months"
    layout_columns = {"pickup_date": "date", "file_months": "string"}
    file_order = ("pickup_date",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, RAW_TRIPS)
        self._saved = Table(spark, f"{path}_saved", RAW_TRIPS)

    def _lay_out(self, df: DataFrame) -> DataFrame:
        cap_split_size(df.sparkSession)
        return _with_layout_columns(df).sortWithinPartitions(
            "file_months", *self.file_order
        )

    def scan(self) -> DataFrame:
        tune_shuffle_partitions(self.spark, self.path)
        return super().scan()

    def create_if_absent(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.append(self.read())

    def ensure_a_file(self) -> None:
        """Write an empty Parquet file if the table has no files, so SQL can infer its schema."""
        if not self.scan().inputFiles():
            empty_df = self.scan().drop("file_months")
            empty_df.write.parquet(
                f"{self.path}/file_months={_NO_MONTH_PARTITION}", mode="append"
            )

    def adopt(self, history_df: DataFrame) -> None:
        """Import raw rows that were loaded elsewhere, skipping those already in the table."""
        if existing_partitions := self.partitions():
            with_layout_df = _with_layout_columns(history_df)
            in_existing_partition = col("file_months").isin(*existing_partitions)
            overlap_df = with_layout_df.filter(in_existing_partition).select(
                *self.schema
            )
            self.append(overlap_df.exceptAll(self.read()))
            history_df = with_layout_df.filter(~in_existing_partition)
        self.replace_partitions(split_oversized_tasks(history_df))

    def loaded_months(self, months: Collection[date]) -> set[date]:
        """Return the subset of `months` whose source files have rows in the table."""
        loaded_labels = {
            label for partition in self.partitions() for label in partition.split("_")
        }
        return {month for month in months if _format_month(month) in loaded_labels}

    def read_months(self, months: Collection[date]) -> DataFrame:
        """Read the rows loaded from the source files for `months`."""
        return self._read_partitions(self._partitions_of(months))

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the rows with a pickup date in `dates`, regardless of source file."""
        return self.scan().filter(date_in("pickup_date", dates)).select(*self.schema)

    def append_load(self, df: DataFrame, loaded_at: datetime) -> None:
        """Append the rows of one load, keeping any existing rows for the same months.

        Retries are idempotent: rows written by an earlier attempt at the same load are skipped.
        """
        target_partitions = self._lay_out(df).select("file_months").distinct().collect()
        existing_df = self._read_partitions(
            {row.file_months for row in target_partitions}
        )
        already_loaded_df = existing_df.filter(
            col("_loaded_at") == wall_clock(loaded_at)
        )
        if not already_loaded_df.isEmpty():
            df = df.select(*self.schema).exceptAll(already_loaded_df)
        self.append(df)

    def replace_month(self, month: date, df: DataFrame) -> None:
        """Overwrite all rows from the month's source file with `df`."""
        overwritten_partitions = set() if df.isEmpty() else {_format_month(month)}
        self.replace_partitions(df)
        self.empty_partitions(self._partitions_of([month]) - overwritten_partitions)

    def delete_load(self, loaded_at: datetime) -> None:
        """Delete the rows of one load, rewriting only partitions shared with other loads."""
        in_load = col("_loaded_at") == wall_clock(loaded_at)
        existing_df = self.scan()
        affected_partitions = (
            existing_df.groupBy("file_months")
            .agg(bool_or(in_load).alias("touched"), bool_and(in_load).alias("alone"))
            .filter("touched")
            .collect()
        )
        shared_partitions = [
            row.file_months for row in affected_partitions if not row.alone
        ]
        if shared_partitions:
            # The remaining rows have no other copy, so back them up before overwriting their files.
            self._saved.replace(
                self._read_partitions(shared_partitions).filter(~in_load)
            )
            self.replace_partitions(self._saved.read())
            self._release_saved()
        self.empty_partitions(
            row.file_months for row in affected_partitions if row.alone
        )

    def recover(self) -> None:
        """Restore from backup any partitions left missing by an interrupted `delete_load`."""
        if self._saved.exists() and not self._saved.read().isEmpty():
            self.adopt(self._saved.read())
            self._release_saved()

    def _release_saved(self) -> None:
        self._saved.replace(create_small_df(self.spark, [], self.schema))

    def _read_partitions(self, partitions: Collection[str]) -> DataFrame:
        return (
            self.scan()
            .filter(col("file_months").isin(*partitions))
            .select(*self.schema)
        )

    def _partitions_of(self, months: Collection[date]) -> set[str]:
        labels = {_format_month(month) for month in months}
        return {
            partition
            for partition in self.partitions()
            if labels & set(partition.split("_"))
        }


def _with_layout_columns(df: DataFrame) -> DataFrame:
    file_months = array_join(extract_file_months(col("_source_file")), "_")
    layout_exprs = {
        "pickup_date": to_date(PICKUP),
        "file_months": regexp_replace(file_months, "^$", _NO_MONTH_PARTITION),
    }
    return df.withColumns(layout_exprs)


def _format_month(month: date) -> str:
    return f"{month.year:04d}-{month.month:02d}"
