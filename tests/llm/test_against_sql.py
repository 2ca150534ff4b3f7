import duckdb
import pytest

from fareloom.llm import queries
from fareloom.llm.plain_sql import get_query_sql
from fareloom.llm.tables import SCHEMAS
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            query(spark, small_dir),
            connection.sql(get_query_sql(query.__name__)).to_arrow_table(),
        )
