"""SQL definition of the clean layer, needed because a catalog can store a view only as SQL text.

Spark generates the SQL from the same expressions that `clean_trips` uses, so no rule is duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cabstand.cleaning.trips import build_derived_columns
from cabstand.cleaning.validity import is_valid
from cabstand.cleaning.versions import GROUPING_KEY, DEDUP_ORDER_COLUMNS
from cabstand.cleaning.zones import TRIP_ENDPOINTS, ZONE_ATTRIBUTES, join_zone
from cabstand.operators.dedup import (
    BLOOM_BLOCK_EXPR,
    BLOOM_MIGHT_CONTAIN_EXPR,
    BLOOM_AGG_EXPR,
    short_hash,
)
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.schemas import CLEAN_TRIPS, RAW_TRIPS, ZONES
from cabstand.session import create_small_df


def clean_trips_sql(
    spark: SparkSession,
    raw_query: str,
    zones_query: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> str:
    """Build the SQL equivalent of `clean_trips` over the given raw trip and zone queries.

    As in `clean_trips_low_shuffle`, only trips that may have duplicates are shuffled.
    """
    raw_df = create_small_df(spark, [], RAW_TRIPS)
    zones_df = create_small_df(spark, [], ZONES)
    measures, labels = build_derived_columns()
    enriched_df = raw_df.select(*measures)
    for endpoint in TRIP_ENDPOINTS:
        enriched_df = join_zone(enriched_df, zones_df, endpoint)
    order_exprs = (f"{name} DESC NULLS LAST" for name in DEDUP_ORDER_COLUMNS)
    zone_columns = (
        f"{endpoint}.{name} AS {endpoint}_{name}"
        for endpoint in TRIP_ENDPOINTS
        for name in ZONE_ATTRIBUTES
    )
    zone_joins = (
        f"LEFT JOIN lookup {endpoint} ON {endpoint}.locationid = {endpoint}_location_id"
        for endpoint in TRIP_ENDPOINTS
    )
    return f"""
        WITH lookup AS ({zones_query}),
        hashed AS (
            SELECT *, {_expressions_to_sql(raw_df, [short_hash(GROUPING_KEY).alias("_hash")])}
            FROM ({raw_query})
            WHERE {_expressions_to_sql(raw_df, [is_valid(rules)], named=False)}
        ),
        repeated AS (SELECT _hash FROM hashed GROUP BY _hash HAVING count(*) > 1),
        marks AS (SELECT {BLOOM_BLOCK_EXPR} AS _block, {BLOOM_AGG_EXPR} AS _marks FROM repeated GROUP BY {BLOOM_BLOCK_EXPR}),
        flagged AS (
            SELECT /*+ BROADCAST(marks) */ {", ".join(RAW_TRIPS)}, {BLOOM_MIGHT_CONTAIN_EXPR} AS _repeats
            FROM hashed LEFT JOIN marks ON ({BLOOM_BLOCK_EXPR}) = _block
        ),
        ranked AS (
            SELECT *, 1 AS _rank FROM flagged WHERE NOT _repeats
            UNION ALL
            SELECT *, row_number() OVER (
                PARTITION BY {", ".join(GROUPING_KEY)} ORDER BY {", ".join(order_exprs)}
            ) AS _rank
            FROM flagged
            WHERE _repeats
        ),
        measured AS (SELECT {_expressions_to_sql(raw_df, measures)} FROM ranked WHERE _rank = 1),
        located AS (SELECT measured.*, {", ".join(zone_columns)} FROM measured {" ".join(zone_joins)}),
        labelled AS (SELECT *, {_expressions_to_sql(enriched_df, labels)} FROM located)
        SELECT {", ".join(CLEAN_TRIPS)} FROM labelled
    """


def _expressions_to_sql(
    df: DataFrame, columns: Sequence[Column], named: bool = True
) -> str:
    """Render expressions over `df` as SQL via the JVM, since PySpark has no public API for this."""
    project_list = df.select(*columns)._jdf.queryExecution().analyzed().projectList()
    aliases = (project_list.apply(index) for index in range(len(columns)))
    return ", ".join((alias if named else alias.child()).sql() for alias in aliases)
