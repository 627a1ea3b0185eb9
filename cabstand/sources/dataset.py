"""Access to a directory of input tables, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabstand import schemas
from cabstand.cleaning.trips import clean_trips, get_required_zone_joins
from cabstand.marts.summaries import compute_marts
from cabstand.session import cap_split_size
from cabstand.sources.landing import Landing
from cabstand.sources.sizing import tune_shuffle_partitions, tune_task_sizes

_LANDED_TABLE_PATTERN = r"landed_([0-9]{4}_(?:0[1-9]|1[0-2]))\.parquet"


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the input tables. Each table is opened on demand."""

    spark: SparkSession
    folder: str

    def raw_trips(self) -> DataFrame:
        """Read all trip records loaded so far."""
        cap_split_size(self.spark)
        tune_shuffle_partitions(self.spark, self._path("raw_trips"))
        return self._read("raw_trips", schemas.RAW_TRIPS)

    def divided_trips(self) -> DataFrame:
        """Read `raw_trips` with bounded task sizes, for jobs that sort or group by trip.

        Such tasks hold their entire input in memory, so large row groups are split first.
        """
        return tune_task_sizes(self.raw_trips(), self._path("raw_trips"))

    def zones(self) -> DataFrame:
        """Read the current zone lookup table."""
        return self._read("taxi_zones", schemas.ZONES)

    def zone_csv(self) -> DataFrame:
        """Read the next version of the zone lookup as numbered CSV lines."""
        return self._read("zone_csv", schemas.CSV_LINES)

    def uploads(self) -> DataFrame:
        """Read the publisher's upload log."""
        return self._read("published_files", schemas.PUBLISHED_FILES)

    def weather(self) -> DataFrame:
        """Read hourly weather observations per borough, including revisions."""
        return self._read("weather_hours", schemas.WEATHER_HOURS)

    def landing(self) -> Landing:
        """Return the landing zone of monthly files named `landed_YYYY_MM.parquet`."""
        return Landing.in_folder(self.spark, self.folder, _LANDED_TABLE_PATTERN)

    def clean_trips(self, *columns: str) -> DataFrame:
        """Compute the requested columns of the clean layer."""
        zones_df = self.zones() if get_required_zone_joins(columns) else None
        return clean_trips(self.divided_trips(), zones_df, columns)

    def mart(self, name: str) -> DataFrame:
        """Compute the named mart without writing it to the warehouse."""
        return compute_marts(self.divided_trips(), self.zones(), [name])[name]

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
