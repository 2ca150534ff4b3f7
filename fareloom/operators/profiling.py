"""Data profiling: missing values, distributions and summary statistics."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from fareloom.functions.numbers import known, total
from fareloom.operators.cleaning import nan_to_null
from fareloom.operators.joins import join_lookup
from fareloom.operators.quantiles import exact_medians, exact_quantiles
from fareloom.session import create_local_df
from fareloom.sources.storage import materialize

QUARTILES = (0.25, 0.5, 0.75)


def stack_statistics(
    df: DataFrame,
    statistics: Mapping[str, Mapping[str, Column]],
    label_col: str = "column_name",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute statistics for several columns in one aggregation, then unpivot to one row per column.

    Unpivoting after the aggregation avoids multiplying the input rows.
    """
    structs = [
        struct(
            lit(column).alias(label_col),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        for column, agg_exprs in statistics.items()
    ]
    return (
        df.groupBy(*by)
        .agg(array(*structs).alias("stacked"))
        .select(*by, inline("stacked"))
    )


def audit_amounts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the minimum and the counts of negative and missing values for each amount column."""
    statistics = {
        name: {
            "min_value": F.min(name),
            "negative_count": count_if(F.col(name) < 0),
            "null_count": count_if(isnull(name)),
        }
        for name in columns
    }
    return stack_statistics(nan_to_null(df.select(*columns)), statistics)


def _materialize_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Materialize the ``count`` of each ``value``, including null, per group and ``measure`` (column index).

    Amounts, durations and passenger counts have low cardinality, so this frequency table is much smaller
    than the input. Multi-pass statistics scan it instead.
    """
    value_array = array(*(known(F.col(name).cast("double")) for name in columns))
    values_df = df.select(*by, posexplode(value_array).alias("measure", "value"))
    return materialize(
        values_df.groupBy(*by, "measure", "value").count(), "frequencies"
    )


def describe(
    df: DataFrame, columns: Sequence[str], median_filled: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of numeric columns in one scan.

    Missing values in the ``median_filled`` columns are imputed with the column's median.
    """
    is_measure = {name: F.col("measure") == i for i, name in enumerate(columns)}
    freq_df = _materialize_value_counts(df, columns).select(
        "measure",
        "count",
        *(when(is_measure[name], F.col("value")).alias(name) for name in columns),
    )
    if median_filled:
        medians = exact_medians(freq_df, median_filled, weight="count")
        freq_df = freq_df.withColumns(
            {col: coalesce(col, when(is_measure[col], medians[col])) for col in medians}
        )
    quartiles = exact_quantiles(freq_df, columns, QUARTILES, weight="count")

    def build_statistics(name: str) -> dict[str, Column]:
        p25, p50, p75 = (lit(value).cast("double") for value in quartiles[name])
        # Center on the median before summing to avoid losing precision with large values.
        delta, weight = F.col(name) - p50, F.col("count")
        n = total(when(isnotnull(name), weight))
        sum_delta = F.sum(weight * delta)
        sum_sq = F.sum(weight * delta**2)
        return {
            "value_count": n,
            "mean": p50 + try_divide(sum_delta, n),
            "std": sqrt(try_divide(sum_sq - try_divide(sum_delta**2, n), n - 1)),
            "min_value": F.min(name),
            "p25": p25,
            "p50": p50,
            "p75": p75,
            "max_value": F.max(name),
        }

    return stack_statistics(freq_df, {name: build_statistics(name) for name in columns})


def value_counts(
    df: DataFrame, column: str, count_name: str = "row_count"
) -> DataFrame:
    """Count the occurrences of each non-null value in a column."""
    return (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias(count_name))
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], stages: Mapping[str, Column]
) -> DataFrame:
    """Compute row, null and exact distinct counts per column for several subsets at once.

    ``stages`` maps a subset's name to its filter condition. The input is scanned once and partially
    aggregated before the shuffle, so a skewed value contributes only one row per task.
    """
    flags = {stage: f"in_{stage}" for stage in stages}
    flagged_df = nan_to_null(
        df.select(
            *columns, *(expr.alias(flags[stage]) for stage, expr in stages.items())
        )
    )
    dtypes = dict(flagged_df.dtypes)

    # Each struct has one field per data type and sets only the matching one, which avoids casting to string.
    fields = {
        f"value_{i}": dtype
        for i, dtype in enumerate(sorted({dtypes[name] for name in columns}))
    }

    def to_struct(index: int, name: str) -> Column:
        values = (
            lit(F.col(name) if dtypes[name] == dtype else None).cast(dtype)
            for dtype in fields.values()
        )
        return struct(
            lit(index).alias("position"),
            *(value.alias(field) for value, field in zip(values, fields)),
        )

    long_df = flagged_df.select(
        *flags.values(),
        inline(array(*(to_struct(*item) for item in enumerate(columns)))),
    )
    counts_df = long_df.groupBy("position", *fields).agg(
        *(count_if(flags[stage]).alias(stage) for stage in stages)
    )
    is_missing = reduce(and_, map(isnull, fields))
    column_name = get(lit(list(columns)), "position")
    named_counts_df = counts_df.select(
        column_name.alias("column_name"), is_missing.alias("missing"), *stages
    )
    # Placeholder rows keep every column in the result when the input is empty.
    placeholder_df = create_local_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    all_counts_df = placeholder_df.unionByName(
        named_counts_df, allowMissingColumns=True
    )

    missing, n = F.col("missing"), F.col("n")
    stage_counts_df = all_counts_df.unpivot(
        ["column_name", "missing"], list(stages), "stage", "n"
    )
    profile_df = stage_counts_df.groupBy("stage", "column_name").agg(
        total(n).alias("row_count"),
        total(when(missing, n)).alias("null_count"),
        count_if(~missing & (n > 0)).alias("distinct_count"),
    )
    null_rank_window = Window.partitionBy("stage").orderBy(
        desc("null_count"), "column_name"
    )
    return profile_df.withColumn("null_place", row_number().over(null_rank_window))


def compute_histograms(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int,
    by: Sequence[str] = (),
    count_name: str = "row_count",
) -> DataFrame:
    """Compute an equal-width histogram per ``measure`` and group, each over its own value range.

    The last bin includes the maximum, empty bins are included, and a constant series gets a range of width 1
    centered on its value. The input is scanned once.
    """
    keys = [*by, "measure"]
    freq_df = _materialize_value_counts(df, columns, by).dropna()

    min_value = F.min("value")
    max_value = F.max("value")
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    ranges_df = freq_df.groupBy(*keys).agg(
        (min_value - padding).alias("low"), (max_value + padding).alias("high")
    )

    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_index = F.col("bin")
    assigned_bin = least(
        floor((F.col("value") - low) / span * num_bins), lit(num_bins - 1)
    ).cast("int")
    binned_df = join_lookup(freq_df, ranges_df, keys, "inner").withColumn(
        "bin", assigned_bin
    )
    all_bins_df = ranges_df.withColumn(
        "bin", explode(sequence(lit(0), lit(num_bins - 1)))
    )
    combined_df = all_bins_df.unionByName(binned_df, allowMissingColumns=True)
    return (
        combined_df.groupBy(*all_bins_df.columns)
        .agg(total("count").alias(count_name))
        .select(
            *by,
            get(lit(list(columns)), "measure").alias("measure"),
            "bin",
            (low + span * bin_index / num_bins).alias("bin_low"),
            (low + span * (bin_index + 1) / num_bins).alias("bin_high"),
            count_name,
        )
    )
