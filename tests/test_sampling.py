from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, when

from fareloom.operators import sampling
from fareloom.operators.sampling import (
    random_split,
    sample_exactly,
    shuffle_rows,
    temporal_split,
)
from fareloom.plans.features import random_split_cells
from fareloom.plans.trips import sample_trips
from fareloom.session import create_local_df
from fareloom.sources.storage import materialize
from tests.support import assert_same_rows, run_reference_sql, to_pandas


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows in which a third of the values are null and each non-null value appears twice."""
    return spark.range(30_000).select(
        when(col("id") >= 10_000, floor(col("id") / 2)).alias("value")
    )


def test_sample_has_exact_size_and_proportional_duplicates(skewed):
    value_counts = Counter(
        row.value for row in sample_exactly(skewed, 3000, seed=1).collect()
    )
    assert value_counts.total() == 3000
    assert value_counts.pop(None) == pytest.approx(1000, abs=60)
    assert max(value_counts.values()) <= 2


def test_low_frequency_duplicates_are_sampled_proportionally(spark):
    df = spark.range(400_000).select((col("id") % 4000).alias("value"))
    value_counts = Counter(row.value for row in sample_exactly(df, 10_000).collect())
    assert value_counts.total() == 10_000
    assert (len(value_counts), set(value_counts.values())) == (4000, {2, 3})


def test_sample_depends_on_seed_but_not_partitioning(skewed):
    sample_df = sample_exactly(skewed, 500, seed=1)
    assert_same_rows(
        sample_exactly(shuffle_rows(skewed, 5, seed=9), 500, seed=1), sample_df
    )
    assert sample_exactly(skewed, 500, seed=2).exceptAll(sample_df).count() > 250


def test_sample_size_near_or_above_row_count(skewed):
    assert skewed.exceptAll(sample_exactly(skewed, 29_999, seed=1)).count() == 1
    assert_same_rows(sample_exactly(skewed, 30_001, seed=1), skewed)


def test_sampling_shuffles_only_candidate_rows(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        sampling,
        "materialize",
        lambda *args: materialized.append(materialize(*args)) or materialized[-1],
    )
    assert sample_exactly(spark.range(300_000), 1000).distinct().count() == 1000
    assert sum(df.count() for df in materialized) < 2000


def test_trip_sample_preserves_month_and_zone_distributions(spark, large_dir):
    sample = to_pandas(sample_trips(spark, large_dir))
    population = (
        run_reference_sql("plausible_trips", large_dir)
        .select(list(sample.columns))
        .to_pandas()
    )
    assert len(sample) == 100_000
    for get_key in (
        lambda trips: trips["tpep_pickup_datetime"].dt.month,
        lambda trips: trips["pulocationid"],
    ):
        proportions = [
            get_key(trips).value_counts(normalize=True)
            for trips in (sample, population)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.01


def test_random_split_depends_only_on_keys_fractions_and_seed(spark):
    df = spark.range(2000)
    fractions = {"a": 0.5, "b": 0.5}
    split_df = random_split(df, ["id"], fractions, seed=1)
    assert_same_rows(
        random_split(shuffle_rows(df, 3, seed=4), ["id"], fractions, seed=1), split_df
    )
    assert random_split(df, ["id"], fractions, seed=2).exceptAll(
        split_df
    ).count() == pytest.approx(1000, abs=100)
    with pytest.raises(ValueError, match="add up to 1"):
        random_split(df, ["id"], {"a": 0.5, "b": 0.4})


def test_temporal_split_assigns_cutoff_midnight_to_test_set(spark):
    timestamps = [
        (datetime(2024, 10, 31, 23, 59, 59, 999_999),),
        (datetime(2024, 11, 1),),
    ]
    split_df = temporal_split(
        create_local_df(spark, timestamps, "at timestamp_ntz"), "at", date(2024, 11, 1)
    )
    assert [row.split for row in split_df.collect()] == ["train", "test"]


def test_shuffle_distributes_duplicates_evenly_across_partitions(skewed):
    partition_sizes = (
        shuffle_rows(skewed, 4, seed=0)
        .where("value IS NULL")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert [row["count"] for row in partition_sizes] == pytest.approx(
        [2500] * 4, abs=200
    )
