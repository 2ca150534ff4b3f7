"""Categorical feature encoding."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from fareloom.ml.base import JsonStateModel
from fareloom.operators.joins import join_lookup
from fareloom.session import create_local_df

# Categories are stored in the model, so cap the cardinality to keep it from growing with the data.
MAX_CATEGORIES = 1_000_000


def one_hot_columns(
    column: Column, categories: Mapping[str, object]
) -> dict[str, Column]:
    """Build one-hot expressions for predefined categories, keyed by output column name."""
    return {
        name: column.eqNullSafe(category).cast("int")
        for name, category in categories.items()
    }


class CategoryModel(JsonStateModel):
    """Encodes each column as an index into its sorted training categories. Nulls are encoded as the mode.

    Adds ``<column>_code``, an integer index that is -1 for unseen values, and ``<column>_level``, the input for
    Spark ML's one-hot encoder. Unseen values get an extra last level, which that encoder maps to all zeros.
    """

    def categories(self, column: str) -> list:
        """Return a column's training categories in ascending order (code point order for strings)."""
        return self.learned[column]["categories"]

    def one_hot_slots(self) -> tuple[dict[str, Column], int]:
        """Return each column's active index in the concatenated one-hot vector (null if unseen) and the vector size."""
        indices, vector_size = {}, 0
        for column in self.learned:
            code = col(f"{column}_code")
            indices[column] = when(code >= 0, code + vector_size)
            vector_size += len(self.categories(column))
        return indices, vector_size

    def _transform(self, rows: DataFrame) -> DataFrame:
        for column, encoding in self.learned.items():
            unseen_idx = max(len(encoding["categories"]), 1)
            schema = f"_position int, _category {rows.schema[column].dataType.simpleString()}"
            lookup_df = create_local_df(
                rows.sparkSession, enumerate(encoding["categories"]), schema
            )
            imputed_df = rows.withColumn(
                "_category", coalesce(column, lit(encoding["commonest"]))
            )
            metadata = {"ml_attr": {"type": "nominal", "num_vals": unseen_idx + 1}}
            rows = join_lookup(imputed_df, lookup_df, "_category").select(
                *rows.columns,
                coalesce("_position", lit(-1)).alias(f"{column}_code"),
                coalesce("_position", lit(unseen_idx))
                .cast("double")
                .alias(f"{column}_level", metadata=metadata),
            )
        return rows


class CategoryEncoder(Estimator):
    """Learns each column's distinct values and mode (the smallest value on ties) in a single pass."""

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__()
        self.columns = list(columns)

    def _fit(self, rows: DataFrame) -> CategoryModel:
        grouped = rows.groupingSets(
            [[column] for column in self.columns], *self.columns
        )
        frequencies = (
            grouped.agg(count("*").alias("_rows"))
            .limit(MAX_CATEGORIES + 1)
            .toArrow()
            .to_pydict()
        )
        if len(frequencies["_rows"]) > MAX_CATEGORIES:
            raise ValueError(
                f"{self.columns} hold over {MAX_CATEGORIES} values, too many to be categories"
            )
        encodings = {}
        for column in self.columns:
            counts = {
                value: n
                for value, n in zip(frequencies[column], frequencies["_rows"])
                if value is not None
            }
            categories = sorted(counts)
            encodings[column] = {
                "categories": categories,
                "commonest": max(categories, key=counts.get, default=None),
            }
        return CategoryModel(encodings)
