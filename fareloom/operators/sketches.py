"""Single-pass approximate aggregates with bounded error, per month and across all months."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from fareloom.operators.profiling import QUARTILES, stack_statistics

# Sentinel ``pickup_month`` for the rollup row that covers all months.
ALL_MONTHS = 0

# Each month's sketches are first merged in this many groups, so no single task merges those of every other task.
MERGE_GROUPS = 64


def _group_for_merge(trips_df: DataFrame) -> GroupedData:
    merge_group = pmod(spark_partition_id(), MERGE_GROUPS)
    return trips_df.withColumn("merge_group", merge_group).groupBy(
        "pickup_month", "merge_group"
    )


def _with_all_months_rollup(sketches_df: DataFrame) -> DataFrame:
    return sketches_df.withColumn(
        "pickup_month", explode(array("pickup_month", lit(ALL_MONTHS)))
    )


def approx_monthly_quartiles(
    trips_df: DataFrame, columns: Sequence[str], sketch_size: int = 8192
) -> DataFrame:
    """Estimate quartiles with KLL sketches. At the default size, the rank error is about 0.01%."""
    sketches_df = _group_for_merge(trips_df).agg(
        *(kll_sketch_agg_double(name, sketch_size).alias(name) for name in columns)
    )
    merge_exprs = {name: {"sketch": kll_merge_agg_double(name)} for name in columns}
    merged_df = stack_statistics(
        _with_all_months_rollup(sketches_df), merge_exprs, "measure", ["pickup_month"]
    )
    non_empty_df = merged_df.withColumn(
        "trip_count", kll_sketch_get_n_double("sketch")
    ).filter("trip_count > 0")
    estimates = posexplode(
        kll_sketch_get_quantile_double("sketch", lit(list(QUARTILES)))
    )
    return non_empty_df.select("*", estimates.alias("position", "estimate")).selectExpr(
        "pickup_month", "measure", "position + 1 AS quartile", "trip_count", "estimate"
    )


def approx_monthly_distinct_counts(
    trips_df: DataFrame,
    keys: Mapping[str, Sequence[Column | str]],
    log2_registers: int = 15,
) -> DataFrame:
    """Compute the exact ``rides`` count and an approximate distinct count for each composite key.

    HyperLogLog sketches of the default size have a standard error of about 0.6%.
    """
    sketches_df = _group_for_merge(trips_df).agg(
        count("*").alias("rides"),
        *(
            hll_sketch_agg(xxhash64(*key_cols), log2_registers).alias(name)
            for name, key_cols in keys.items()
        ),
    )
    merged = {name: hll_union_agg(name) for name in keys}
    # A sketch's running estimate depends on input order. A self-union makes it use only the registers.
    estimates = [
        hll_sketch_estimate(hll_union(sketch, sketch)).alias(name)
        for name, sketch in merged.items()
    ]
    return (
        _with_all_months_rollup(sketches_df)
        .groupBy("pickup_month")
        .agg(F.sum("rides").alias("rides"), *estimates)
    )


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return keys that account for at least ``min_share`` of all rows, with ``key_rows`` and ``all_rows`` counts.

    For low-cardinality keys such as routes, exact counting costs no more than a frequent-items sketch.
    The grand total reuses the same shuffle.
    """
    counts_df = df.groupBy(*keys).agg(count("*").alias("key_rows"))
    with_total_df = counts_df.withColumn(
        "all_rows", counts_df.agg(F.sum("key_rows")).scalar()
    )
    return with_total_df.filter(col("key_rows") / col("all_rows") >= min_share)
