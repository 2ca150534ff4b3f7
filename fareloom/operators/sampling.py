"""Deterministic sampling and dataset splits.

Samples and splits use a seeded hash of each row's content rather than its position, so results do not
depend on input order, partitioning or task retries.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fareloom.functions import clock
from fareloom.functions.numbers import total
from fareloom.sources.storage import materialize

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Hold out 20% for testing, and 30% of the remainder for validation.
SPLIT_FRACTIONS = {TRAIN: 0.56, VALIDATION: 0.24, TEST: 0.20}
SPLIT_SEED = 123
SAMPLE_SEED = 42


def hash_columns(columns: Sequence[str], seed: int) -> Column:
    """Return a seeded 64-bit hash of the columns. ``xxhash64`` skips nulls, so null indicators are hashed too."""
    return xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / float(2**53)


def random_split(
    rows: DataFrame,
    keys: Sequence[str],
    shares: Mapping[str, float] = SPLIT_FRACTIONS,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add a ``split`` column that depends only on the seed and each row's keys."""
    if min(shares.values()) < 0 or not math.isclose(sum(shares.values()), 1):
        raise ValueError(
            f"shares must not be negative and must add up to 1, not {dict(shares)}"
        )
    random_value = col("_draw")
    *leading_splits, last_split = shares
    cases = [
        when(random_value < bound, name)
        for name, bound in zip(leading_splits, accumulate(shares.values()))
    ]
    hashed_df = rows.withColumn(
        "_draw", _hash_to_unit_interval(hash_columns(keys, seed))
    )
    return hashed_df.withColumn("split", coalesce(*cases, lit(last_split))).drop(
        "_draw"
    )


def temporal_split(rows: DataFrame, timestamp_col: str, cutoff: date) -> DataFrame:
    """Add a ``split`` column: 'train' before the cutoff date, 'test' on or after it."""
    is_before_cutoff = col(timestamp_col).cast("timestamp_ntz") < clock.start_of_day(
        cutoff
    )
    return rows.withColumn("split", when(is_before_cutoff, TRAIN).otherwise(TEST))


def filter_splits(rows: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return rows.filter(col("split").isin(*splits))


def shuffle_rows(rows: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Randomize row order and distribute rows, including duplicates, evenly across partitions.

    The hash here is based on row position, so the result is reproducible for rows read directly from files.
    """
    hashed_df = rows.withColumn(
        "_draw", xxhash64(lit(seed), monotonically_increasing_id())
    )
    return (
        hashed_df.repartition(num_partitions, "_draw")
        .sortWithinPartitions("_draw")
        .drop("_draw")
    )


def sample_exactly(rows: DataFrame, size: int, seed: int = SAMPLE_SEED) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are at most ``size``.

    Each row's hash gives a uniform value u. Its m copies get the sort keys u/m, (u+1)/m and so on, and the lowest
    keys are selected, so duplicates are sampled proportionally regardless of their count or the table size.
    Duplicates are counted by hash alone. Only candidate rows are shuffled with all their columns.
    """
    row_count = rows.count()
    if row_count <= size:
        return rows

    hashed_df = rows.withColumn("_fingerprint", hash_columns(rows.columns, seed))
    counts_df = hashed_df.groupBy("_fingerprint").agg(count("*").alias("_copies"))
    offset = _hash_to_unit_interval(col("_fingerprint"))
    copies = col("_copies")
    # The threshold is only an optimization: any value that leaves enough candidates yields the same sample.
    threshold = (size + 10 * math.sqrt(size) + 100) / row_count
    while True:
        num_eligible = least(ceil(copies * threshold - offset), copies)
        candidates_df = materialize(
            counts_df.withColumn("_issued", num_eligible).filter("_issued > 0"),
            "contenders",
        )
        if candidates_df.agg(total("_issued")).first()[0] >= size:
            break
        threshold *= 2

    matched_df = hashed_df.join(
        broadcast(candidates_df.select("_fingerprint")), "_fingerprint", "left_semi"
    )
    deduplicated_df = matched_df.groupBy("_fingerprint").agg(
        *(first(name).alias(name) for name in rows.columns)
    )
    copy_index = explode(sequence(lit(0), col("_issued") - 1))
    exploded_df = deduplicated_df.join(candidates_df, "_fingerprint").withColumn(
        "_copy", copy_index
    )
    return (
        exploded_df.orderBy((offset + col("_copy")) / copies, "_fingerprint")
        .limit(size)
        .select(*rows.columns)
    )
