"""Error metrics for model predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count


def compute_error_metrics(
    scored: DataFrame, actual_column: str, *prediction_columns: str
) -> DataFrame:
    """Return the row count, MAE and MSE of each prediction column against `actual_column`."""
    error = col("predicted") - col(actual_column).cast("double")
    return (
        scored.unpivot(
            actual_column, list(prediction_columns), "predictor", "predicted"
        )
        .groupBy("predictor")
        .agg(
            count("*").alias("row_count"),
            avg(F.abs(error)).alias("mean_absolute_error"),
            avg(error * error).alias("mean_squared_error"),
        )
    )
