"""Missing value imputation using statistics from the training data.

Spark ML's built-in imputer uses an approximate median and fails on columns where every value is missing.
"""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fareloom.functions.numbers import is_finite
from fareloom.ml.base import JsonStateModel
from fareloom.operators.quantiles import exact_medians


class ImputerModel(JsonStateModel):
    """Replaces null and NaN with each column's learned fill value, skipping columns whose fill value is None."""

    def _transform(self, df: DataFrame) -> DataFrame:
        fill_values = {
            name: value for name, value in self.learned.items() if value is not None
        }
        return df.fillna(fill_values) if fill_values else df


class MedianImputer(Estimator):
    """Learns the exact median of floating-point columns.

    ``fallback`` is the fill value for columns with no values, and ``weight`` names a column of frequency weights.
    """

    def __init__(
        self,
        columns: Sequence[str],
        fallback: float | None = None,
        weight: str | None = None,
    ) -> None:
        super().__init__()
        self.columns = list(columns)
        self.fallback = fallback
        self.weight = weight

    def _fit(self, df: DataFrame) -> ImputerModel:
        medians = exact_medians(df, self.columns, self.weight)
        return ImputerModel(
            {
                name: self.fallback if median is None else median
                for name, median in medians.items()
            }
        )


class FiniteImputerModel(JsonStateModel):
    """Replaces null, NaN and infinite values with each column's learned fill value."""

    def _transform(self, df: DataFrame) -> DataFrame:
        fill_values = self.learned.items()
        return df.withColumns(
            {
                name: when(is_finite(name), col(name)).otherwise(val)
                for name, val in fill_values
            }
        )


class FiniteImputer(Estimator):
    """Learns fill values for missing and non-finite data, since a single infinite value would break a model.

    Columns in ``by_median`` use their training median if it is finite; all others are filled with 0.
    """

    def __init__(self, columns: Sequence[str], by_median: Sequence[str]) -> None:
        super().__init__()
        self.columns = list(columns)
        self.by_median = list(by_median)

    def _fit(self, df: DataFrame) -> FiniteImputerModel:
        medians = exact_medians(df, self.by_median) if self.by_median else {}
        finite_medians = {
            name: val
            for name, val in medians.items()
            if val is not None and math.isfinite(val)
        }
        return FiniteImputerModel(
            dict.fromkeys([*self.columns, *self.by_median], 0.0) | finite_medians
        )
