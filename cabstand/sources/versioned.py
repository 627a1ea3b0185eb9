"""A versioned table that stays readable while it is being overwritten."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cabstand.schemas import Schema, to_ddl
from cabstand.sources.folders import list_names, rename_folder

_VERSION_PREFIX = "version-"


class VersionedTable:
    """A table stored as immutable snapshots in numbered folders, of which the highest is current.

    Each version is fully written, then committed with a single rename. Readers never see a missing,
    partial or mixed table during an overwrite, and reads of an earlier version can still finish.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path
        self.schema = schema

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been committed."""
        names = (
            name
            for name in list_names(self.spark, self.path)
            if name.startswith(_VERSION_PREFIX)
        )
        return max(
            (int(name.removeprefix(_VERSION_PREFIX)) for name in names), default=0
        )

    def read(self) -> DataFrame:
        """Read the current version."""
        if not (version := self.version()):
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            self._folder(version)
        )

    def stage(self, df: DataFrame) -> str:
        """Write `df` to a new staging folder hidden from readers and return its path."""
        staging_path = f"{self.path}/_staged/{uuid.uuid4().hex}"
        df.select(*self.schema).write.parquet(staging_path)
        return staging_path

    def commit(self, staging_path: str) -> str:
        """Commit a staging folder as the current version and return its new path."""
        version_path = self._folder(self.version() + 1)
        rename_folder(self.spark, staging_path, version_path)
        return version_path

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by committing `df` as a new version."""
        self.commit(self.stage(df))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version:06d}"
