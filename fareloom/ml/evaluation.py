"""Regression metrics, residuals and feature importances."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from fareloom.operators.profiling import stack_statistics
from fareloom.session import create_local_df


def error_metrics(label_col: str, prediction_col: str) -> dict[str, Column]:
    """Build aggregate expressions over the residuals (label minus prediction). R2 is null for a constant label."""
    residual = col(label_col) - col(prediction_col)
    mse = avg(F.pow(residual, 2))
    return {
        "mean_residual": avg(residual),
        "mae": avg(F.abs(residual)),
        "mse": mse,
        "rmse": sqrt(mse),
        "r2": when(
            F.min(label_col) < F.max(label_col), 1 - try_divide(mse, var_pop(label_col))
        ),
    }


def scores(
    df: DataFrame, prediction_to_label: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute regression metrics per ``model`` and group in a single pass.

    ``prediction_to_label`` maps each model's prediction column to its label column.
    """
    count_metric = {"row_count": count("*")}
    metrics = {
        model: count_metric | error_metrics(label, model)
        for model, label in prediction_to_label.items()
    }
    return stack_statistics(df, metrics, "model", by)


def with_residuals(
    df: DataFrame, label_col: str, prediction_cols: Sequence[str]
) -> DataFrame:
    """Add ``<prediction>_residual`` for each prediction column."""
    return df.withColumns(
        {f"{name}_residual": col(label_col) - col(name) for name in prediction_cols}
    )


def importance_table(
    spark: SparkSession, importances: Mapping[str, float], top_n: int | None = None
) -> DataFrame:
    """Return the top features by importance with their rank in ``place``, breaking ties by name."""
    ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))[:top_n]
    rows = [(*item, rank) for rank, item in enumerate(ranked, 1)]
    return create_local_df(spark, rows, "feature string, importance double, place int")
