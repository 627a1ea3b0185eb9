"""Measure how different cleaning rules or a different zone lookup would change the marts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from cabstand.marts.summaries import MART_KEYS, compute_marts
from cabstand.operators.unions import union_all
from cabstand.rules import CleaningRules


@dataclass(frozen=True)
class MartComparison:
    """Row-level diffs from `diff_rows` between each mart's production and candidate builds."""

    matched: Mapping[str, DataFrame]

    def differences(self, mart: str) -> DataFrame:
        """Return a mart's added, removed and changed rows, with the values from both builds."""
        return self.matched[mart].filter("change != 'same'")

    def summary(self) -> DataFrame:
        """Return diff row counts and the largest absolute change per mart and non-key column."""
        return union_all(
            _count_changes(diff_df).select(lit(mart).alias("model"), "*")
            for mart, diff_df in self.matched.items()
        )


def compare_candidate(
    production: Mapping[str, DataFrame],
    raw: DataFrame,
    zones: DataFrame,
    rules: CleaningRules,
) -> MartComparison:
    """Diff `production` against marts rebuilt with `zones` and `rules`, without publishing."""
    candidate = compute_marts(raw, zones, list(production), rules)
    return MartComparison(
        {
            mart: diff_rows(production[mart], candidate[mart], MART_KEYS[mart])
            for mart in candidate
        }
    )


def diff_rows(
    production: DataFrame, candidate: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's `change`, with the non-key columns as `production` and `candidate` structs.

    `change` is `added`, `removed`, `changed` or `same`. Key and value comparisons are null-safe.
    """
    key = struct(*keys).alias("key")
    values = struct(*production.drop(*keys).columns)
    change = (
        when(isnull("production"), "added")
        .when(isnull("candidate"), "removed")
        .when(col("production") == col("candidate"), "same")
        .otherwise("changed")
    )
    return (
        production.select(key, values.alias("production"))
        .join(candidate.select(key, values.alias("candidate")), "key", "full")
        .select("key.*", change.alias("change"), "production", "candidate")
    )


def _count_changes(diff_df: DataFrame) -> DataFrame:
    change = col("change")

    def build_column_stats(field: StructField) -> Column:
        old = col("production")[field.name]
        new = col("candidate")[field.name]
        abs_diff = lit(None)
        if isinstance(field.dataType, NumericType):
            # Check equality first, because subtracting equal infinities gives NaN instead of 0.
            abs_diff = when(old == new, 0).otherwise(F.abs(new - old))
        return struct(
            lit(field.name).alias("column_name"),
            count_if((change == "changed") & ~old.eqNullSafe(new)).alias(
                "changed_rows"
            ),
            F.max(abs_diff.cast("double")).alias("max_change"),
        )

    count_conditions = {
        "added_rows": change == "added",
        "removed_rows": change == "removed",
        "matched_rows": change.isin("same", "changed"),
    }
    totals = diff_df.agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        array(*map(build_column_stats, diff_df.schema["production"].dataType)).alias(
            "by_column"
        ),
    )
    by_column = totals.select(*count_conditions, inline("by_column"))
    return by_column.select(
        "column_name", *count_conditions, "changed_rows", "max_change"
    )
