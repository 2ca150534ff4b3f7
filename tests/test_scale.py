"""Check that query plans scale: no unnecessary shuffles, row-wise Python UDFs or skewed tasks."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from fareloom.catalog import discover_jobs
from fareloom.operators.joins import join_lookup
from fareloom.plans import profiles, routes, trends
from fareloom.session import create_local_df
from fareloom.sources.tables import read_table
from fareloom.sources.trip_files import parse_lines
from tests.support import assert_same_rows, get_physical_plan, settings

REPORT_MODULES = {module.__name__ for module in (profiles, routes, trends)}
REPORT_JOBS = [
    name for name, job in discover_jobs().items() if job.__module__ in REPORT_MODULES
]
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (?:hash|range)partitioning", plan))


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_python_udfs_and_cross_joins(spark, tiny_dir, name):
    plan = get_physical_plan(discover_jobs()[name](spark, tiny_dir))
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("clean_trips", 0),
        ("label_trips", 0),
        ("trip_train_stats", 0),
        ("encode_trip_locations", 0),
        ("aggregate_trip_files", 1),
        ("route_period_cells", 2),
        ("route_calendar_lags", 2),
        ("hourly_route_lags", 2),
        ("route_profitability", 2),
        ("zone_hour_fare_features", 2),
    ],
)
def test_shuffle_count(spark, tiny_dir, name, expected):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        assert (
            count_shuffles(get_physical_plan(discover_jobs()[name](spark, tiny_dir)))
            == expected
        )


def test_trip_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(routes.route_rankings(spark, tiny_dir))
    [scan] = [line for line in plan.splitlines() if "trips.parquet" in line]
    assert (
        "GreaterThan(fare_amount,0.0)" in scan
        and "GreaterThan(trip_distance,0.0)" in scan
    )
    assert scan.partition("ReadSchema: ")[2].count(":") == 6


def test_parser_codegen_stays_under_jit_method_size_limit(spark, tiny_dir, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        parse_lines(read_table(spark, tiny_dir, "trip_lines")).explain("codegen")
        for name in ("aggregate_trip_files", "trip_file_audit"):
            discover_jobs()[name](spark, tiny_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.fixture
def hot_facts(spark):
    return spark.range(0, 4000, numPartitions=40).selectExpr(
        "id", "if(id < 3900, 1, nullif(id - 3900, 50)) AS key"
    )


@pytest.fixture
def names(spark):
    return create_local_df(
        spark, [(1, "hot"), (2, "cold"), (None, "nobody")], "key bigint, name string"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(
    hot_facts, names, how
):
    expected_df = hot_facts.join(names, "key", how)
    assert_same_rows(join_lookup(hot_facts, names, "key", how), expected_df)
    assert_same_rows(
        join_lookup(hot_facts, names, "key", how, broadcast_bytes=0), expected_df
    )


def test_non_broadcast_lookup_join_distributes_hot_key_across_partitions(
    spark, hot_facts, names
):
    with settings(
        spark, NO_AUTOMATIC_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_lookup(hot_facts, names, "key", broadcast_bytes=0)
        assert "Broadcast" not in get_physical_plan(joined_df)
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 4000 / 3
