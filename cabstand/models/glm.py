"""Generalised linear models fitted on trips grouped by their feature values.

Each group is one training row, labelled with its mean outcome and weighted by its trip count.
The size of the training table therefore depends on feature cardinality rather than data volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, lit

from cabstand.session import materialize

# Columns that `area_feature` reads from the clean layer.
AREA_COLUMNS = (
    "pickup_borough",
    "pickup_service_zone",
    "dropoff_borough",
    "dropoff_service_zone",
)

# Ridge penalty in units of trips. It shrinks rare categories and weakens as the data grows.
_PRIOR_TRIPS = 2.0

# Summation order affects the last digits of a fit, so round predictions for reproducibility.
_PREDICTION_DECIMALS = 4


@dataclass(frozen=True)
class FittedModel:
    """A fitted pipeline and the `mean` training outcome, which is None without training data.

    `pipeline` is None if the outcome does not vary, in which case the mean is the prediction.
    """

    mean: float | None
    pipeline: PipelineModel | None

    def score(
        self, features: DataFrame, baseline_column: str, prediction_column: str
    ) -> DataFrame:
        """Add baseline (mean) and prediction columns. Return no rows if training data was empty."""
        df = features.withColumn(baseline_column, lit(self.mean).cast("double"))
        if self.pipeline is None:
            return df.withColumn(prediction_column, col(baseline_column)).filter(
                isnotnull(baseline_column)
            )
        prediction = F.round("prediction", _PREDICTION_DECIMALS)
        return self.pipeline.transform(df).select(
            *df.columns, prediction.alias(prediction_column)
        )


def area_feature(prefix: str) -> Column:
    """Combine the pickup or dropoff borough and service zone into a non-null feature."""
    return concat_ws("/", lit(prefix), f"{prefix}_borough", f"{prefix}_service_zone")


def fit(
    df: DataFrame,
    family: str,
    categorical_columns: Sequence[str],
    numeric_columns: Sequence[str] = (),
) -> FittedModel:
    """Fit a GLM to pre-aggregated rows with features, a `trips` count and a summed `outcome`."""
    sums = (F.sum(name).alias(name) for name in ("trips", "outcome"))
    df = df.groupBy(*categorical_columns, *numeric_columns).agg(*sums)
    df = materialize(df.withColumn("label", col("outcome") / col("trips")), "cells")
    total_trips, total_outcome, label_varies = df.agg(
        F.sum("trips"), F.sum("outcome"), F.min("label") < F.max("label")
    ).first()
    if not label_varies:
        return FittedModel(total_outcome / total_trips if total_trips else None, None)

    indexed_columns = [f"{name}_index" for name in categorical_columns]
    encoded_columns = [f"{name}_flags" for name in categorical_columns]
    stages = [
        StringIndexer(
            inputCols=list(categorical_columns),
            outputCols=indexed_columns,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        # The encoder drops the last category, which holds unseen values, so they get no coefficient.
        OneHotEncoder(inputCols=indexed_columns, outputCols=encoded_columns),
        VectorAssembler(
            inputCols=[*encoded_columns, *numeric_columns], outputCol="features"
        ),
        GeneralizedLinearRegression(
            family=family,
            weightCol="trips",
            regParam=_PRIOR_TRIPS / total_trips,
            tol=1e-3,
        ),
    ]
    return FittedModel(total_outcome / total_trips, Pipeline(stages=stages).fit(df))
