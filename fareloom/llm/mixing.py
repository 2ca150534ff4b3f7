"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source contributes as many full epochs as fit its target. The remainder is sampled from its documents
in order of an exponential random key divided by quality, which favors higher-quality documents.
The implementation uses only DataFrame expressions and avoids shuffling document text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fareloom.llm.runtime import broadcast_if_small, lookup, shuffle_partitions, store
from fareloom.sources.storage import temporary_tables

_KEY_RANGES_PER_PARTITION = 2
_LEAST_QUALITY, _MOST_QUALITY = 1e-100, 1e100
_SORT_COLUMNS = ("key", "doc_id", "content_hash")


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence of weights is instead assigned
    round-robin to the sources in code point order, nulls last. The total budget is ``volume`` times the corpus
    word count. Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def prose_quality(text: Column) -> Column:
    """Return a quality score from 0.1 to 1 that decreases with the density of symbol runs."""
    symbol_runs = regexp_count(text, lit(r"[!#$%&*|<>{}=_~^]+"))
    return greatest(lit(0.1), 1 - 10 * try_divide(symbol_runs, octet_length(text)))


def plan_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Compute how many times each row of ``docs`` (doc_id, source, text) appears in the mix.

    Returns doc_id, source, size, source_size, target, copies and taken, with all sizes in words. Documents are
    never split, so a source deviates from its target by at most half a document.

    ``quality`` is a deterministic expression over ``docs`` and defaults to ``prose_quality``; rows where it is null,
    NaN or not positive are sampled last. Null and empty texts have size 0, and long texts are not truncated. Null
    is treated as a regular source. The sampling key is derived from doc_id, or from the content if doc_id is null.
    Ties are broken by doc_id. Duplicate rows are all counted and are sampled together. Other columns are ignored.
    Empty input produces an empty plan. The result is deterministic.
    """
    copies = (col("epochs") + col("in_fraction").cast("int")).alias("copies")
    plan = _plan_sampling(docs, config, quality).select(
        "doc_id", "source", "size", "source_size", "target", copies
    )
    return plan.withColumn("taken", col("copies") * col("size"))


def mix(docs: DataFrame, config: MixConfig, quality: Column | None = None) -> DataFrame:
    """Repeat each row of ``docs`` as many times as ``plan_mix`` specifies, preserving all columns.

    A source's partial epoch is a prefix of its sort order, so the last sampled sort key serves as a cutoff.
    Only one cutoff row per source needs to be broadcast, which avoids shuffling the documents.
    """
    with temporary_tables(docs.sparkSession):
        cutoff_key = F.max(when(col("in_fraction"), struct(*_SORT_COLUMNS))).alias(
            "last_place"
        )
        cutoffs = (
            _plan_sampling(docs, config, quality)
            .groupBy("source_key", "epochs")
            .agg(cutoff_key)
        )
        cutoffs = broadcast_if_small(store(cutoffs, "mix-cutoffs", lasting=True))
    in_fraction = coalesce(struct(*_SORT_COLUMNS) <= col("last_place"), lit(False))
    rows = _add_sampling_keys(
        docs, config.seed, quality, struct("*").alias("row")
    ).join(cutoffs, "source_key")
    return rows.select(
        inline(array_repeat("row", col("epochs") + in_fraction.cast("int")))
    )


def _plan_sampling(
    docs: DataFrame, config: MixConfig, quality: Column | None
) -> DataFrame:
    """Return keyed rows with their source's target, full ``epochs`` and a partial-epoch flag, ``in_fraction``."""
    keyed_docs = store(_add_sampling_keys(docs, config.seed, quality), "mix-keys")
    source_targets = lookup(_source_targets(keyed_docs, config), "mix-targets")

    # Sort and sum within key ranges so that a large source is distributed across many tasks.
    bucketed_docs = keyed_docs.join(source_targets, "source_key").withColumn(
        "key_range", _key_range_bucket(docs.sparkSession)
    )
    preceding_window = (
        Window.partitionBy("source_key")
        .orderBy("key_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_starts = (
        bucketed_docs.groupBy("source_key", "key_range")
        .agg(F.sum("size").alias("words"))
        .select(
            "source_key",
            "key_range",
            coalesce(F.sum("words").over(preceding_window), lit(0)).alias(
                "range_start"
            ),
        )
    )
    bucket_window = Window.partitionBy("source_key", "key_range").orderBy(
        *_SORT_COLUMNS
    )
    peer_words = F.sum("size").over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    midpoint = col("range_start") + F.sum("size").over(bucket_window) - peer_words / 2
    return (
        bucketed_docs.join(range_starts, ["source_key", "key_range"])
        .withColumn(
            "epochs",
            coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int"),
        )
        .withColumn(
            "in_fraction", midpoint < col("target") - col("epochs") * col("source_size")
        )
    )


def _key_range_bucket(spark: SparkSession) -> Column:
    """Bucket log(key) into equal-width ranges, using narrower ranges for sources with more rows.

    Quality only shifts log(key), whose density is at most 1/e, so no quality distribution can overload a bucket.
    """
    buckets_per_unit = least(
        sqrt("source_rows"), lit(_KEY_RANGES_PER_PARTITION * shuffle_partitions(spark))
    )
    return floor(buckets_per_unit * log("key"))


def _add_sampling_keys(
    docs: DataFrame, seed: int, quality: Column | None, *extra_columns: Column
) -> DataFrame:
    """Compute each row's size and exponential key. ``source_key`` is non-null and sorts by source, nulls last."""
    quality = prose_quality(col("text")) if quality is None else quality
    positive_quality = greatest(
        nanvl(quality.cast("double"), lit(0.0)), lit(_LEAST_QUALITY)
    )
    weight = least(positive_quality, lit(_MOST_QUALITY))
    source_key = coalesce(concat(lit("0"), col("source")), lit("1"))
    content_hash = xxhash64(source_key, "text")
    sample_hash = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), content_hash))
    uniform = (shiftrightunsigned(sample_hash, 12) + 0.5) / 2.0**52
    return docs.select(
        "doc_id",
        "source",
        source_key.alias("source_key"),
        content_hash.alias("content_hash"),
        word_count(col("text")).alias("size"),
        (-log(uniform) / weight).alias("key"),
        *extra_columns,
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*weight_cases, lit(0.0))
    weight_index = (row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    return lit([float(weight) for weight in weights])[weight_index]


def _source_targets(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a shared level, capped at its limit.

    Sources saturate in order of limit / weight. Assuming each prefix is saturated gives a candidate level
    for the remaining sources, and the maximum is the true level. The windows process only one row per source.
    """
    sources = (
        keyed_docs.groupBy("source_key", "source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("source_rows"))
        .withColumns(
            {
                "weight": _source_weight(config.weights),
                "limit": config.max_epochs * col("source_size"),
            }
        )
    )
    saturation_window = Window.orderBy(
        try_divide("limit", "weight").asc_nulls_last(), "source_key"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = config.volume * F.sum("source_size").over(full_window)
    allocated = coalesce(
        F.sum("limit").over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0),
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(saturation_window)
        + col("weight")
    )
    level = when(col("weight") > 0, (budget - allocated) / remaining_weight).otherwise(
        0.0
    )
    target = least(
        col("limit").cast("double"), col("weight") * F.max("level").over(full_window)
    )
    return sources.withColumn("level", level).select(
        "source_key", "source_size", "source_rows", target.alias("target")
    )
