"""Top-k ranking and comparisons across the rows of an aggregated report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, row_number


def top_k(
    rows: DataFrame, k: int, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the top k rows, overall or per group, with a 1-based rank in ``place``.

    ``order`` should end in a unique key so that ties are broken deterministically. Spark keeps k
    rows per task before the shuffle.
    """
    candidates_df = rows if within else rows.orderBy(*order).limit(k)
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order))
    return candidates_df.select(rank.alias("place"), "*").filter(col("place") <= k)


def over_all_rows(agg_expr: Column) -> Column:
    """Evaluate an aggregate over an unpartitioned window, repeating the result on every row.

    This moves all rows to one partition, so use it only on reports bounded by the calendar or a top-k limit.
    """
    return agg_expr.over(Window.partitionBy())


def flag_above_mean(report_df: DataFrame, column: str, mean_col: str) -> DataFrame:
    """Add a column's unweighted mean and an ``above_mean`` flag for rows that exceed it."""
    with_mean_df = report_df.withColumn(mean_col, over_all_rows(avg(column)))
    return with_mean_df.withColumn("above_mean", col(column) > col(mean_col))
