"""Generic data quality checks and functions to evaluate them on any DataFrame."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    to_json,
    when,
)

from cabstand.functions.keys import key_hash
from cabstand.operators.unions import union_all


@dataclass(frozen=True)
class Check:
    """A named data quality rule, violated by every row that matches the `suspect` predicate.

    If `per` is set, matching rows are grouped by those columns and each group of at least
    `min_rows` rows is one violation. If `subject` is set, it transforms the input before the check.
    """

    name: str
    suspect: Column
    per: tuple[str, ...] = ()
    min_rows: int = 1
    subject: Callable[[DataFrame], DataFrame] | None = None

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the violating rows, or the violating groups with their `row_count`."""
        flagged = (self.subject(df) if self.subject else df).filter(self.suspect)
        if not self.per:
            return flagged
        group_counts = flagged.groupBy(*self.per).agg(count("*").alias("row_count"))
        return group_counts.filter(col("row_count") >= self.min_rows)


def not_null(column: str) -> Check:
    """Build a check that flags each row where `column` is null."""
    return Check(f"not_null_{column}", isnull(column))


def unique(column: str) -> Check:
    """Build a check that flags each duplicated non-null value of `column`."""
    return Check(f"unique_{column}", isnotnull(column), per=(column,), min_rows=2)


def unique_together(name: str, *columns: str) -> Check:
    """Build a check that flags each duplicated composite key, treating nulls as equal."""
    return Check(name, lit(True), per=columns, min_rows=2)


def accepted_values(name: str, column: str, values: Sequence[int | str]) -> Check:
    """Build a check that flags each distinct value not in `values`. Nulls are allowed."""
    return Check(name, ~col(column).isin(*values), per=(column,))


def find_orphans(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the `child` rows whose non-null foreign key `column` has no match in `parent`."""
    keys = parent.select(col(parent_key).alias("_known"))
    return child.filter(isnotnull(column)).join(
        keys, col(column) == col("_known"), "anti"
    )


def evaluate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with `check_name`, `failures` and `status` (`pass` or `fail`).

    Checks that share a `subject` are evaluated in a single pass. Checks without one also report
    the input's `row_count`.
    """
    results = []
    for subject in dict.fromkeys(check.subject for check in checks):
        subject_checks = [check for check in checks if check.subject is subject]
        counts = _count_violations(subject(df) if subject else df, subject_checks)
        results.append(
            counts.withColumn("row_count", lit(None).cast("bigint"))
            if subject
            else counts
        )
    return union_all(results).withColumn(
        "status", F.expr("if(failures = 0, 'pass', 'fail')")
    )


def list_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per violation with `check_name` and the row or group as a JSON `violation`.

    All row-level checks run in a single pass, regardless of how many fail.
    """
    violation = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("violation")
    results = [
        check.violations(df).select(lit(check.name).alias("check_name"), violation)
        for check in checks
        if check.per or check.subject
    ]
    if failed := [when(c.suspect, c.name) for c in checks if not (c.per or c.subject)]:
        check_name = explode(array_compact(array(*failed))).alias("check_name")
        results.append(
            df.filter(coalesce(*failed).isNotNull()).select(check_name, violation)
        )
    return union_all(results)


def _count_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Count the violations of all checks in a single pass, shuffling only numeric columns.

    Each row is keyed by a bitmask of the row-level checks it fails. For each grouped check whose
    predicate it matches, it is also keyed by a 128-bit hash of the grouping columns.
    """
    grouped_checks = [check for check in checks if check.per]
    bitmask = lit(0).cast("bigint")
    failure_exprs = {}
    for bit, check in enumerate(check for check in checks if not check.per):
        bitmask += when(check.suspect, 1 << bit).otherwise(0)
        failure_exprs[check.name] = (
            f"sum(count) FILTER (WHERE part = 0 AND getbit(high, {bit}) = 1)"
        )
    stack_args = [lit(0), bitmask, lit(0).cast("bigint")]
    for part, check in enumerate(grouped_checks, start=1):
        hashes = (
            when(check.suspect, key_hash(*check.per, seed=seed)) for seed in (0, 1)
        )
        stack_args += [lit(part), *hashes]
        failure_exprs[check.name] = (
            f"count_if(part = {part} AND count >= {check.min_rows})"
        )
    agg_exprs = {"row_count": "sum(count) FILTER (WHERE part = 0)"}
    agg_exprs |= {check.name: failure_exprs[check.name] for check in checks}
    return (
        df.select(
            stack(lit(len(grouped_checks) + 1), *stack_args).alias(
                "part", "high", "low"
            )
        )
        .filter(isnotnull("high"))
        .groupBy("part", "high", "low")
        .count()
        .agg(
            *(
                F.expr(f"coalesce({expr}, 0) AS `{name}`")
                for name, expr in agg_exprs.items()
            )
        )
        .unpivot("row_count", None, "check_name", "failures")
    )
