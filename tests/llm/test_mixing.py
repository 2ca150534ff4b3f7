import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, when

from fareloom.llm import mixing, queries, runtime
from fareloom.llm.mixing import MixConfig, mix, plan_mix
from fareloom.llm.tables import read_corpus_table
from tests.llm.support import create_corpus_df
from tests.support import get_physical_plan, settings

DOCS_SCHEMA = "doc_id long, text string, source string"


def assert_near_targets(plan: list, max_epochs: int) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        epochs = (
            math.floor(rows[0].target / rows[0].source_size)
            if rows[0].source_size
            else 0
        )
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, max_epochs)}


def test_small_source_shortfall_is_redistributed_by_weight(spark):
    doc_counts = {"B": 10, "a": 300, "z": 50, "é": 0, None: 240}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        *((doc_id, "one\ttwo", source) for doc_id, source in enumerate(sources)),
        (-1, None, "é"),
        (-2, " ", "é"),
    ]
    plan = plan_mix(
        create_corpus_df(spark, rows, DOCS_SCHEMA), queries.MIX_CONFIG
    ).collect()
    assert {row.source: row.target for row in plan} == {
        "B": 40,
        "a": 780,
        "z": 200,
        "é": 0,
        None: 780,
    }
    assert len(plan) == len(rows)
    assert_near_targets(plan, max_epochs=2)


def test_fractional_epoch_samples_lowest_keys_and_favours_high_quality(spark):
    docs_df = create_corpus_df(
        spark,
        [(doc_id, "w " * (1 + doc_id % 7), "web") for doc_id in range(6000)],
        DOCS_SCHEMA,
    )
    quality = when(col("doc_id") % 3 == 0, 4.0).when(col("doc_id") % 3 == 1, 1.0)
    config = MixConfig({"web": 1}, volume=0.1)
    plan = plan_mix(docs_df, config, quality).collect()
    sampled_ids = {row.doc_id for row in plan if row.copies}

    lowest_keys_df = (
        mixing._add_sampling_keys(docs_df, config.seed, quality)
        .orderBy("key")
        .limit(len(sampled_ids))
    )
    assert sampled_ids == {row.doc_id for row in lowest_keys_df.collect()}
    quality_group_counts = Counter(doc_id % 3 for doc_id in sampled_ids)
    assert (
        quality_group_counts[0] / quality_group_counts[1] == pytest.approx(3.7, abs=0.9)
        and not quality_group_counts[2]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(
            plan_mix(docs_df.repartition(5), config, quality).collect()
        ) == sorted(plan)


def test_mix_replicates_rows_as_planned_and_preserves_columns(spark):
    rows = [(doc_id, "w " * doc_id, "ab"[doc_id % 2]) for doc_id in range(40)]
    rows += [(7, "w " * 7, "b"), (7, "other text", "b"), (None, "no id", None)]
    rows += [(50, None, "a"), (51, "w " * 500_000, "c")]
    docs_df = create_corpus_df(spark, rows, DOCS_SCHEMA)
    config = MixConfig({"a": 1, "b": 3, None: 1}, volume=0.002, max_epochs=3)
    planned_copies = Counter()
    for row in plan_mix(docs_df, config).collect():
        planned_copies[row.doc_id, row.size] += row.copies
    mixed_df = mix(docs_df, config)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(
            (row.doc_id, len((row.text or "").split())) for row in mixed_df.collect()
        )
        == +planned_copies
    )
    assert planned_copies[None, 2] == 3 and planned_copies[51, 500_000] == 0


def test_rows_with_null_ids_get_independent_sampling_keys(spark):
    docs_df = create_corpus_df(
        spark, [(None, f"text {i}", "web") for i in range(3000)], DOCS_SCHEMA
    )
    is_even = col("text").rlike("[02468]$")
    mixed_df = mix(
        docs_df, MixConfig({"web": 1}, volume=0.1), when(is_even, 2.0).otherwise(1.0)
    )
    assert mixed_df.count() == 300
    assert mixed_df.filter(is_even).count() == pytest.approx(200, abs=30)


@pytest.mark.parametrize(
    "quality", ["NULL", "double('inf')", "if(doc_id = 0, 1e9, 1)", "doc_id % 2"]
)
def test_quality_distribution_does_not_skew_key_ranges(spark, quality):
    docs_df = spark.range(8000).selectExpr(
        "id AS doc_id", "'one two' AS text", "'web' AS source"
    )
    sampling_plan = mixing._plan_sampling(
        docs_df, MixConfig({"web": 1}, volume=0.75), expr(quality)
    ).collect()
    assert max(Counter(row.key_range for row in sampling_plan).values()) < 8000 / 30
    assert sum(row.in_fraction for row in sampling_plan) == 6000


def test_mix_does_not_shuffle_text_when_plan_exceeds_broadcast_limit(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 4000)
    docs_df = read_corpus_table(spark, small_dir, "documents")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = mix(docs_df, queries.MIX_CONFIG)
        assert "hashpartitioning" not in get_physical_plan(mixed_df)
    planned_copies = Counter(
        {
            row.doc_id: row.copies
            for row in plan_mix(docs_df, queries.MIX_CONFIG).collect()
        }
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == +planned_copies


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix(create_corpus_df(spark, [], DOCS_SCHEMA), queries.MIX_CONFIG).collect()
        == []
    )


def test_source_mix_query_meets_targets_without_python_udfs(spark, large_dir):
    result_df = queries.source_mix(spark, large_dir)
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    plan = result_df.collect()
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan)
    )
    assert_near_targets(plan, max_epochs=2)
