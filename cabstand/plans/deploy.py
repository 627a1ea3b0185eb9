"""Publish the clean view and the marts to the catalog, per environment.

Environments share only a warehouse's raw table and zone lookup. Published models persist for the
lifetime of the catalog, so any session using it can query them by name without knowing a path.
"""

import logging
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabstand.cleaning.trips import CLEAN_VIEW
from cabstand.cleaning.view import clean_trips_sql
from cabstand.marts.summaries import compute_marts
from cabstand.operators.unions import union_all
from cabstand.plans.build import MODELS, describe_models
from cabstand.schemas import Schema, to_ddl
from cabstand.session import run_concurrently
from cabstand.sources.folders import qualify_path
from cabstand.sources.versioned import VersionedTable
from cabstand.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each target to its (clean view namespace, mart namespace).
NAMESPACES = {
    "dev": ("dbt_{user}", "dbt_{user}"),
    "preprod": ("dbt_preprod", "dbt_preprod"),
    "prod": ("staging", "final"),
}


@dataclass(frozen=True)
class Environment:
    """A deployment environment for models. Each `user` has their own development environment."""

    target: str = "dev"
    user: str = "dev"

    def __post_init__(self) -> None:
        if self.target not in NAMESPACES:
            raise ValueError(
                f"unknown target {self.target}; choose from {', '.join(NAMESPACES)}"
            )
        if not re.fullmatch(r"\w+", self.user, re.ASCII):
            raise ValueError(
                f"a user name has only letters, digits and _, unlike {self.user!r}"
            )
        if self.target == "dev" and self.namespace(CLEAN_VIEW) in NAMESPACES["preprod"]:
            raise ValueError(
                f"the user {self.user} would share pre-production's namespace"
            )

    def namespace(self, model: str) -> str:
        """Return the namespace in which a model is published."""
        view_namespace, mart_namespace = NAMESPACES[self.target]
        return (view_namespace if model == CLEAN_VIEW else mart_namespace).format(
            user=self.user.lower()
        )

    def name(self, model: str) -> str:
        """Return a model's qualified name in the catalog."""
        return f"`{self.namespace(model)}`.{model}"


def deploy(warehouse: Warehouse, target: str = "dev", user: str = "dev") -> Environment:
    """Publish all four models to a target, replacing its previous deployment.

    The view reflects later changes to the raw table. The tables are snapshots as of deployment.
    """
    environment = Environment(target, user)
    publish_tables(warehouse, environment, fresh_marts(warehouse))
    publish_view(warehouse, environment)
    return environment


def fresh_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Compute the marts from the current contents of the raw table."""
    return compute_marts(
        warehouse.raw.read(), warehouse.zones.read(), rules=warehouse.rules
    )


def publish_view(warehouse: Warehouse, environment: Environment) -> None:
    """Register the clean layer as a view that reads the raw table and zone lookup at query time."""
    spark = warehouse.spark
    name = environment.name(CLEAN_VIEW)
    warehouse.raw.ensure_a_file()
    source_queries = warehouse.raw.as_query(), warehouse.zones.as_query()
    _create_namespace(warehouse, environment.namespace(CLEAN_VIEW))
    # CREATE OR REPLACE would drop the view first, making it briefly unavailable.
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(
        f"{command} VIEW {name} AS {clean_trips_sql(spark, *source_queries, warehouse.rules)}"
    )


def publish_tables(
    warehouse: Warehouse, environment: Environment, model_dfs: Mapping[str, DataFrame]
) -> None:
    """Stage a new version of each table, and update the catalog only after all writes succeed.

    If a write fails, the error is logged and re-raised, and every table keeps its previous data.
    A session that has read a table stays on that version until it runs `REFRESH TABLE`.
    """
    spark, tables = warehouse.spark, {}
    for model, df in model_dfs.items():
        path = _create_namespace(warehouse, environment.namespace(model))
        tables[model] = VersionedTable(spark, f"{path}/{model}", dict(df.dtypes))

    def stage_table(model: str) -> str:
        try:
            return tables[model].stage(model_dfs[model])
        except Exception:
            log.error(
                "writing %s failed, so no table is replaced", environment.name(model)
            )
            raise

    staged_paths = run_concurrently(
        spark, [partial(stage_table, model) for model in tables]
    )
    for (model, table), path in zip(tables.items(), staged_paths):
        _create_or_repoint_table(
            spark, environment.name(model), table.commit(path), table.schema
        )


def describe_published(
    spark: SparkSession, environment: Environment, models: Collection[str] = MODELS
) -> DataFrame:
    """Return each published model's kind, row count, trip count and revenue, as seen by `spark`."""
    stats_dfs = []
    for model in models:
        name = environment.name(model)
        is_view = spark.catalog.getTable(name).tableType == "VIEW"
        stats_dfs.append(
            describe_models({model: spark.table(name)}).select(
                lit(environment.target).alias("target"),
                "model",
                lit(environment.namespace(model)).alias("namespace"),
                lit("view" if is_view else "table").alias("kind"),
                "row_count",
                "trips",
                "revenue",
            )
        )
    return union_all(stats_dfs)


def _create_namespace(warehouse: Warehouse, namespace: str) -> str:
    """Create a namespace if it does not exist, and return the base path for its tables."""
    spark = warehouse.spark
    path = f"{warehouse.location}/published/{namespace}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{namespace}` {_location_clause(spark, path)}"
    )
    return path


def _create_or_repoint_table(
    spark: SparkSession, name: str, path: str, schema: Schema
) -> None:
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET {_location_clause(spark, path)}")
    else:
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(schema)}) USING parquet {_location_clause(spark, path)}"
        )


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped_path = re.sub(r"['\\]", r"\\\g<0>", qualify_path(spark, path))
    return f"LOCATION '{escaped_path}'"
