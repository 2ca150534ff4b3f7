"""Skew-resistant joins between a fact table and a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from fareloom.sources.storage import materialize

BROADCAST_BYTES = 16 * 2**20
NUM_SALT_BUCKETS = 64


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, broadcasting or salting to avoid skew from hot keys.

    A small lookup is broadcast, so the fact table is not shuffled. Spark greatly overestimates the size
    of filtered or aggregated lookups, so any over the threshold are materialized and measured again. A
    lookup that is still too large is replicated per salt bucket, and facts are spread across the buckets.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if estimate_size_bytes(lookup_df) > broadcast_bytes:
        lookup_df = materialize(lookup_df, "lookup")
    if estimate_size_bytes(lookup_df) <= broadcast_bytes:
        return fact_df.join(broadcast(lookup_df), join_keys, how)

    salted_df = fact_df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id()), NUM_SALT_BUCKETS)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
