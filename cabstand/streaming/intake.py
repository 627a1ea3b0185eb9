"""Streaming ingestion: load monthly files into the raw table and validate incoming rows."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, isnull, regexp_extract

from cabstand.cleaning.validity import rejected_trips, valid_trips
from cabstand.functions.file_names import MONTHLY_FILE_PATTERN
from cabstand.plans.incremental import refresh_for_months
from cabstand.plans.ingest import ingest_months
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.schemas import RAW_TRIPS
from cabstand.session import run_concurrently
from cabstand.sources.landing import Landing, parse_month_from_name
from cabstand.sources.warehouse import Warehouse
from cabstand.streaming.job import UNLIMITED_FILE_AGE, BatchTable, StreamJob

_COUNT_METRICS = ("valid_rows", "rejected_rows", "missing_id_rows")


class LandingWatcher(StreamJob):
    """Ingests each new monthly file anywhere under `folder` once and refreshes downstream tables.

    File schemas vary but a stream's schema is fixed, so only file paths are streamed. Each month must
    be moved into the folder atomically, whether it is one file or a folder of part files. If new rows
    arrive for an already loaded month, the job fails until that month is reloaded.
    """

    def __init__(self, warehouse: Warehouse, folder: str):
        super().__init__(warehouse.spark, f"{warehouse.location}/streams/landing")
        self.warehouse = warehouse
        self.raw = warehouse.raw
        self.folder = folder

    def arrivals(self) -> DataFrame:
        """Return this job's input stream: the monthly `delivery` path of each new file."""
        file_schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        reader = self.spark.readStream.format("binaryFile").schema(file_schema)
        files = reader.options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        ).load(self.folder)
        delivery_path = regexp_extract(
            "path", rf"(?is)^(.*/{MONTHLY_FILE_PATTERN})(?:/|\z)", 1
        )
        return files.select(delivery_path.alias("delivery")).filter("delivery != ''")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        months = set()
        for (path,) in sorted(batch_df.distinct().collect()):
            if month := parse_month_from_name(path.rpartition("/")[2]):
                self._load(month, path)
                months.add(month)
        refresh_for_months(self.warehouse, months)

    def _load(self, month: date, path: str) -> None:
        landing = Landing(self.spark, {month: path})
        (load_result,) = ingest_months(self.raw, landing, [month], datetime.now())
        if load_result.status == "skipped":
            incoming_df = landing.read_month(month)
            existing_df = self.raw.read_months([month]).select(incoming_df.columns)
            if not incoming_df.exceptAll(existing_df).isEmpty():
                raise ValueError(
                    f"{path} has rows that the loaded month lacks; reload that month"
                )

    def result(self) -> DataFrame:
        return self.raw.read()


class QuarantineJob(StreamJob):
    """Routes each raw row to the `valid` table, or to `rejected` along with the rules it failed."""

    def __init__(
        self, spark: SparkSession, location: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, location)
        self.rules = rules
        self.valid = BatchTable(spark, f"{self.location}/valid", RAW_TRIPS)
        self.rejected = BatchTable(
            spark, f"{self.location}/rejected", {**RAW_TRIPS, "failed_rules": "string"}
        )
        self.counts = BatchTable(
            spark,
            f"{self.location}/counts",
            {"_source_file": "string", **dict.fromkeys(_COUNT_METRICS, "bigint")},
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = run_concurrently(
            self.spark,
            [
                lambda: self.valid.write_batch(
                    valid_trips(batch_df, self.rules), batch_id
                ),
                lambda: self.rejected.write_batch(
                    rejected_trips(batch_df, self.rules), batch_id
                ),
            ],
        )
        is_valid = isnull("failed_rules")
        is_missing_id = (
            isnull("vendorid") | isnull("pulocationid") | isnull("dolocationid")
        )
        conditions = (is_valid, ~is_valid, is_valid & is_missing_id)
        counts_df = (
            valid_df.unionByName(rejected_df, allowMissingColumns=True)
            .groupBy("_source_file")
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in zip(_COUNT_METRICS, conditions)
                )
            )
        )
        self.counts.write_batch(counts_df, batch_id)

    def result(self) -> DataFrame:
        """Aggregate the per-batch counts into running totals per source file."""
        return (
            self.counts.read()
            .groupBy("_source_file")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_METRICS))
            .withColumn(
                "rejected_share", expr("rejected_rows / (valid_rows + rejected_rows)")
            )
        )
