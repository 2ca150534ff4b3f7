"""Helpers for building inputs, comparing results and interrupting jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom.plain_sql import build_sql
from fareloom.session import create_local_df
from fareloom.sources.schemas import TABLE_SCHEMAS, TRIPS_SCHEMA


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(build_sql(query_name)).to_arrow_table()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _normalize_for_comparison(table: pa.Table) -> pd.DataFrame:
    """Sort by non-float columns, then rounded floats, adding null indicators to distinguish NaN from null."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    pdf = table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
    pdf = pdf.assign(
        **{
            f"{name} is null": table[name].is_null().to_pandas()
            for name in float_columns
        }
    )
    sort_keys = [
        name for name in pdf.columns if name not in float_columns
    ] + float_columns
    return pdf.loc[
        pdf.round(dict.fromkeys(float_columns, 6)).sort_values(sort_keys).index
    ].reset_index(drop=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order, with a float tolerance of 1e-9."""
    left, right = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in left.schema] == [
        (field.name, field.type) for field in right.schema
    ]
    assert left.num_rows == right.num_rows
    pd.testing.assert_frame_equal(
        _normalize_for_comparison(left),
        _normalize_for_comparison(right),
        rtol=1e-9,
        atol=1e-9,
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    data_type: str,
    values: list,
) -> list:
    """Apply a column function to the given values and collect the results."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def create_trips_df(spark: SparkSession, trips: list[dict]) -> DataFrame:
    return create_local_df(
        spark,
        [[trip[name] for name in TRIPS_SCHEMA.names] for trip in trips],
        TRIPS_SCHEMA,
    )


def read_export(export_dir: Path) -> pd.DataFrame:
    """Read a CSV export as a downstream consumer would: part files in order, each with its own header."""
    return pd.concat(
        [pd.read_csv(part_file) for part_file in sorted(export_dir.glob("part-*.csv"))],
        ignore_index=True,
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, to detect rewritten output."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


class SimulatedInterrupt(Exception):
    """Raised to simulate an external job interruption."""


@contextmanager
def stopping_at(owner: type, method: str, when: Callable[..., bool]) -> Iterator[None]:
    """Interrupt the enclosed job at the first call to `method` whose arguments satisfy `when`."""
    original = getattr(owner, method)

    def maybe_interrupt(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedInterrupt("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, method, maybe_interrupt)
        yield
