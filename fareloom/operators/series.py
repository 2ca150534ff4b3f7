"""Lags and gap filling for sparse time series.

These functions run on aggregated rows, so series length is bounded by the calendar regardless of trip
volume per zone or route. All lags in one call share a single shuffle and sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from fareloom.functions import clock


def with_row_lags(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    lags: Mapping[str, tuple[str, int]],
    default: float | None = None,
) -> DataFrame:
    """Add lag columns offset by a number of *observed rows*, regardless of time gaps.

    ``lags`` maps each new column to its source column and row offset.
    """
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    return df.withColumns(
        {
            name: lag(source_col, offset, default).over(window)
            for name, (source_col, offset) in lags.items()
        }
    )


def with_time_lags(
    df: DataFrame,
    partition_cols: Sequence[str],
    period: Column,
    lags: Mapping[str, tuple[Column, int]],
) -> DataFrame:
    """Add lag columns offset by an exact number of *periods*, using 0 where that period has no rows.

    ``period`` is a day or hour index. ``lags`` maps each new column to an aggregate and a period offset.
    The aggregate covers all rows of the earlier period, so the input grain may be finer than the period:
    hourly rows get the previous day's totals without a second aggregation and a join.
    """
    window = Window.partitionBy(*partition_cols).orderBy("_period")
    lag_exprs = {
        name: coalesce(agg_expr.over(window.rangeBetween(-offset, -offset)), lit(0))
        for name, (agg_expr, offset) in lags.items()
    }
    return df.withColumn("_period", period).withColumns(lag_exprs).drop("_period")


def with_last_observed_total(
    df: DataFrame,
    partition_cols: Sequence[str],
    period_col: str,
    source_col: str,
    target_col: str,
) -> DataFrame:
    """Add the total of the series' previous observed period, or 0. The input grain may be finer than the period."""
    window = Window.partitionBy(*partition_cols).orderBy(period_col)
    period_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    previous_total = when(
        lag(period_col).over(window) < col(period_col), lag(target_col).over(window)
    )
    return (
        df.withColumn(target_col, F.sum(source_col).over(period_window))
        .withColumn(target_col, previous_total)
        .withColumn(target_col, coalesce(F.max(target_col).over(period_window), lit(0)))
    )


def interpolate(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    source_col: str,
    target_col: str,
) -> DataFrame:
    """Fill nulls by linear interpolation between the nearest non-null values, based on row position.

    Leading nulls are left as is; trailing nulls are forward-filled.
    """
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    position = col("_position")
    value = col(source_col)
    point = when(value.isNotNull(), struct(position.alias("at"), value.alias("value")))
    points_df = df.withColumn("_position", row_number().over(window)).withColumn(
        "_point", point
    )
    prev_point = expr("lag(_point) IGNORE NULLS").over(window)
    next_point = expr("lead(_point) IGNORE NULLS").over(window)
    slope = (next_point["value"] - prev_point["value"]) / (
        next_point["at"] - prev_point["at"]
    )
    interpolated = coalesce(
        value,
        prev_point["value"] + slope * (position - prev_point["at"]),
        prev_point["value"],
    )
    return points_df.withColumn(target_col, interpolated).drop("_position", "_point")


def build_year_grid(
    keys_df: DataFrame, year: int, hours: Column | None = None
) -> DataFrame:
    """Expand each key to every ``pickup_date`` in the year and ``pickup_hr`` in the ``hours`` array (default: all)."""
    if hours is None:
        hours = sequence(lit(0), lit(clock.HOURS_PER_DAY - 1))
    # Repartition first: the keys fit in one task, but each explodes into thousands of rows.
    repartitioned_df = keys_df.repartition(
        keys_df.sparkSession.sparkContext.defaultParallelism
    )
    daily_df = repartitioned_df.withColumn(
        "pickup_date", explode(clock.days_of_year(year))
    )
    return daily_df.withColumn("pickup_hr", explode(hours))


def zero_fill_grid(grid_df: DataFrame, observed_df: DataFrame) -> DataFrame:
    """Left join observed measures onto a grid of keys and fill missing values with 0."""
    measures = [name for name in observed_df.columns if name not in grid_df.columns]
    return grid_df.join(observed_df, grid_df.columns, "left").fillna(0, measures)
