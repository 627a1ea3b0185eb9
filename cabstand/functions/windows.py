"""Window functions that Spark does not provide."""

from pyspark.sql import Column, Window
from pyspark.sql.functions import dense_rank, desc


def count_distinct_over(column: str, *partition_columns: str) -> Column:
    """Count distinct values of `column` per window partition, counting null as a value."""
    window = Window.partitionBy(*partition_columns)
    asc_window = window.orderBy(column)
    desc_window = window.orderBy(desc(column))
    return dense_rank().over(asc_window) + dense_rank().over(desc_window) - 1
