"""Exact quantiles by iterative histogram refinement, without sorting or shuffling the input rows.

Spark's ``percentile`` collects every distinct value of a column in one task. Here each pass only computes
the count, min and max of narrow bins, which identifies the bin containing a target rank. If that does
not determine the exact value, the next pass subdivides only that bin. Counts, cents and whole seconds
nearly always take one pass; arbitrary doubles take two to four.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    isnotnull,
    lit,
    log1p,
    posexplode,
    signum,
    struct,
    when,
)

from fareloom.functions.numbers import known

# Bins per factor of e in the first pass, and per subdivided bin in later passes. Because doubles have a
# finite range, this bounds the result size of each pass regardless of the row count.
RESOLUTION = 4096


@dataclass(frozen=True)
class _Bin:
    """A histogram bin covering values ``low`` to ``high`` and ranks ``first`` to ``last``, inclusive."""

    column: str
    low: float
    high: float
    first: int
    last: int

    def value_at(self, rank: int) -> float | None:
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[str, list[float | None]]:
    """Return each column's quantiles, linearly interpolated at positions ``p * (n - 1)`` in sorted order.

    Null and NaN are ignored, and a column without values yields None for each quantile. ``weight`` names
    a column of positive integer frequency weights.
    """
    row_weight = lit(1) if weight is None else col(weight).cast("long")
    bin_counts = _count_bins(
        df, [_logarithmic_bins(name) for name in columns], row_weight
    )
    histograms = {name: bins for name, bins in zip(columns, bin_counts) if len(bins)}
    positions = {
        name: [p * (int(bins["n"].sum()) - 1) for p in probabilities]
        for name, bins in histograms.items()
    }
    rank_bins = {
        (name, rank): _find_bin_for_rank(rank, name, histograms[name])
        for name in histograms
        for position in positions[name]
        for rank in (math.floor(position), math.ceil(position))
    }
    rank_values = _refine_bins(df, rank_bins, row_weight)

    def interpolate(name: str, position: float) -> float:
        lower = rank_values[name, math.floor(position)]
        upper = rank_values[name, math.ceil(position)]
        return (
            lower
            if lower == upper
            else lower + (upper - lower) * (position - math.floor(position))
        )

    quantiles = {
        name: [interpolate(name, position) for position in positions[name]]
        for name in histograms
    }
    return {name: quantiles.get(name, [None] * len(probabilities)) for name in columns}


def exact_medians(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, float | None]:
    """Return the median of each column, averaging the two middle values when the count is even."""
    return {
        name: values[0]
        for name, values in exact_quantiles(df, columns, [0.5], weight).items()
    }


def _refine_bins(
    df: DataFrame, rank_bins: dict[tuple[str, int], _Bin], row_weight: Column
) -> dict[tuple[str, int], float]:
    """Subdivide bins until every rank is resolved. Each pass separates a bin's min and max, so this terminates."""
    while unresolved := list(
        {bin_ for (_, rank), bin_ in rank_bins.items() if bin_.value_at(rank) is None}
    ):
        sub_bins = dict(
            zip(
                unresolved,
                _count_bins(
                    df, [_equal_width_bins(bin_) for bin_ in unresolved], row_weight
                ),
            )
        )
        rank_bins = {
            (name, rank): (
                _find_bin_for_rank(rank, name, sub_bins[bin_], bin_.first)
                if bin_ in sub_bins
                else bin_
            )
            for (name, rank), bin_ in rank_bins.items()
        }
    return {
        (name, rank): bin_.value_at(rank) for (name, rank), bin_ in rank_bins.items()
    }


def _logarithmic_bins(column: str) -> Column:
    value = known(col(column).cast("double"))
    return _to_bin_struct(value, signum(value) * log1p(F.abs(value)))


def _equal_width_bins(parent_bin: _Bin) -> Column:
    value = col(parent_bin.column).cast("double")
    value_in_bin = when(value.between(parent_bin.low, parent_bin.high), value)
    return _to_bin_struct(
        value_in_bin,
        (value_in_bin - parent_bin.low) / (parent_bin.high - parent_bin.low),
    )


def _to_bin_struct(value: Column, scaled_value: Column) -> Column:
    return struct(value.alias("value"), floor(scaled_value * RESOLUTION).alias("bin"))


def _count_bins(
    df: DataFrame, bin_exprs: Sequence[Column], row_weight: Column
) -> list[pd.DataFrame]:
    """Collect the count, min and max of each expression's non-empty bins in one pass, sorted by bin."""
    values_df = df.select(
        posexplode(array(*bin_exprs)).alias("binning", "item"),
        row_weight.alias("copies"),
    )
    bins_df = (
        values_df.where(isnotnull("item.value"))
        .groupBy("binning", col("item.bin").alias("bin"))
        .agg(
            F.sum("copies").alias("n"),
            F.min("item.value").alias("low"),
            F.max("item.value").alias("high"),
        )
    )
    bins_pdf = bins_df.toArrow().to_pandas().sort_values("bin")
    return [bins_pdf[bins_pdf["binning"] == i] for i in range(len(bin_exprs))]


def _find_bin_for_rank(
    rank: int, column: str, bins: pd.DataFrame, first_rank: int = 0
) -> _Bin:
    end_ranks = first_rank + bins["n"].to_numpy().cumsum()
    index = int(end_ranks.searchsorted(rank, side="right"))
    low, high, count = (bins[field].iloc[index] for field in ("low", "high", "n"))
    return _Bin(
        column,
        float(low),
        float(high),
        int(end_ranks[index] - count),
        int(end_ranks[index] - 1),
    )
