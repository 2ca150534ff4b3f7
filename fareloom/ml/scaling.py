"""Feature and label scalers fitted on the training data.

These operate on scalar columns, so nulls pass through and the result stays within whole-stage codegen. Spark
ML's vector scalers reject nulls, and its standard scaler divides by the sample standard deviation.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expm1,
    lit,
    log1p,
    nullif,
    stddev_pop,
    when,
)

from fareloom.ml.base import JsonStateModel

# Returns aggregate expressions for a column's centre and scale. A null scale is treated as 1.
Scaling = Callable[[Column], tuple[Column, Column]]


def standard(value: Column) -> tuple[Column, Column]:
    """Return the mean and population standard deviation aggregates for standard scaling."""
    return avg(value), when(F.min(value) < F.max(value), stddev_pop(value))


def max_abs(value: Column) -> tuple[Column, Column]:
    """Return the aggregates for scaling by the maximum absolute value, which preserves zeros."""
    return lit(0.0), nullif(F.max(F.abs(value)), lit(0.0))


def _learn(
    df: DataFrame, values: Sequence[Column], scaling: Scaling
) -> list[list[float | None]]:
    agg_exprs = (scaling(value.cast("double")) for value in values)
    return list(
        df.agg(
            *(array(centre, coalesce(scale, lit(1.0))) for centre, scale in agg_exprs)
        ).first()
    )


class ScalerModel(JsonStateModel):
    """Adds each scaled column as ``<prefix><column>``, which is null if there were no training values to centre on."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                self.learned["prefix"]
                + column: (col(column).cast("double") - lit(centre)) / scale
                for column, (centre, scale) in self.learned["columns"].items()
            }
        )


class ColumnScaler(Estimator):
    """Computes the centre and scale of numeric columns in one pass."""

    def __init__(
        self,
        columns: Sequence[str],
        scaling: Scaling = standard,
        prefix: str = "scaled_",
    ) -> None:
        super().__init__()
        self.columns = list(columns)
        self.scaling = scaling
        self.prefix = prefix

    def _fit(self, df: DataFrame) -> ScalerModel:
        statistics = _learn(df, [col(column) for column in self.columns], self.scaling)
        return ScalerModel(
            {"prefix": self.prefix, "columns": dict(zip(self.columns, statistics))}
        )


class LogLabelModel(JsonStateModel):
    """Adds ``label_z``, the standardized ln(1 + label)."""

    def restore(self, scaled: Column) -> Column:
        """Inverse-transform a value from the ``label_z`` scale to the label's original units."""
        return expm1(scaled * self.learned["spread"] + lit(self.learned["centre"]))

    def _transform(self, df: DataFrame) -> DataFrame:
        centred = log1p(self.learned["label"]) - lit(self.learned["centre"])
        return df.withColumn("label_z", centred / self.learned["spread"])


class LogLabelScaler(Estimator):
    """Fits an invertible log transform and standardization for count labels, so large outliers do not dominate."""

    def __init__(self, label: str) -> None:
        super().__init__()
        self.label = label

    def _fit(self, df: DataFrame) -> LogLabelModel:
        [(mean, stddev)] = _learn(df, [log1p(self.label)], standard)
        return LogLabelModel({"label": self.label, "centre": mean, "spread": stddev})
