"""Compute sums of column cross-products and derive correlations from them.

Plain sums are additive across groups and need one accumulator per pair where ``covar_pop`` needs four.
That keeps an eight-column matrix within whole-stage codegen, which is ten times faster. Each column is
shifted by a typical value (its pivot) to avoid catastrophic cancellation with a large mean and small variance.
"""

from collections.abc import Sequence
from statistics import median_low

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from fareloom.functions.numbers import is_finite, known
from fareloom.session import create_local_df

_PIVOT_SAMPLE_ROWS = 1000


def _estimate_pivots(df: DataFrame, exprs: Sequence[Column]) -> list[float]:
    """Estimate each column's median from the first rows. The choice of pivot only affects rounding error."""
    sample = df.select(*(when(is_finite(expr), expr) for expr in exprs)).take(
        _PIVOT_SAMPLE_ROWS
    )
    return [
        median_low([row[i] for row in sample if row[i] is not None] or [0.0])
        for i in range(len(exprs))
    ]


def compute_moments(df: DataFrame, columns: Sequence[str], by: Column) -> DataFrame:
    """Compute the row count ``n``, column ``sums``, ``low``, ``high`` and ``products`` per ``group``.

    ``products`` is the matrix of summed cross-products. Values are shifted by ``pivots``, shared by all groups.
    The min and max identify constant columns, whose computed variance may be nonzero due to rounding error.
    """
    aliases = [f"x{i}" for i in range(len(columns))]
    exprs = [known(col(column).cast("double")) for column in columns]
    pivots = _estimate_pivots(df, exprs)
    shifted_df = df.select(
        by, *(expr - pivot for expr, pivot in zip(exprs, pivots))
    ).toDF("group", *aliases)

    def aggregate_columns(agg_func: str) -> Column:
        return F.expr(f"array({', '.join(f'{agg_func}({name})' for name in aliases)})")

    # Both halves of the symmetric matrix use the same operand order, so Spark computes each pair once.
    matrix_rows = [
        ", ".join(f"sum({min(a, b)} * {max(a, b)})" for b in aliases) for a in aliases
    ]
    return shifted_df.groupBy("group").agg(
        count("*").alias("n"),
        aggregate_columns("sum").alias("sums"),
        aggregate_columns("min").alias("low"),
        aggregate_columns("max").alias("high"),
        array(*(F.expr(f"array({row_sql})") for row_sql in matrix_rows)).alias(
            "products"
        ),
        lit(pivots).alias("pivots"),
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using pairwise-complete rows.

    Rows are grouped by a bitmask of their missing columns, so each is aggregated once. Each pair then pools
    the groups in which both columns are present. The coefficient is null if either column is constant.
    """
    null_mask = sum(
        known(col(name).cast("double")).isNull().cast("long") * 2**i
        for i, name in enumerate(columns)
    )
    stats_df = compute_moments(df, columns, null_mask)
    # A zero-count placeholder group keeps every pair in the result when the input is empty.
    stats_df = stats_df.unionByName(
        create_local_df(df.sparkSession, [(0,)], "n bigint"), allowMissingColumns=True
    )
    column_names = lit(list(columns))
    pairs_df = stats_df.select(
        "*", posexplode(column_names).alias("a", "variable_a")
    ).select("*", posexplode(column_names).alias("b", "variable_b"))

    def pool(agg_sql: str) -> Column:
        return F.expr(f"{agg_sql} FILTER (WHERE products[a][b] IS NOT NULL)")

    def comoment(left: str, right: str) -> Column:
        mean_correction = (
            pool(f"sum(sums[{left}])") * pool(f"sum(sums[{right}])") / pool("sum(n)")
        )
        return pool(f"sum(products[{left}][{right}])") - mean_correction

    both_vary = (pool("min(low[a])") < pool("max(high[a])")) & (
        pool("min(low[b])") < pool("max(high[b])")
    )
    coefficient = try_divide(
        comoment("a", "b"), sqrt(comoment("a", "a") * comoment("b", "b"))
    )
    return pairs_df.groupBy("variable_a", "variable_b").agg(
        coalesce(pool("sum(n)"), lit(0)).alias("pair_count"),
        when(both_vary, coefficient).alias("correlation"),
    )
