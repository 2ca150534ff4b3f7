"""What the forecasting jobs have in common."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from fareloom.ml import evaluation
from fareloom.ml.base import TooFewRowsError
from fareloom.ml.training import FittedModels
from fareloom.operators.sampling import TEST, filter_splits
from fareloom.session import run_concurrently, create_local_df
from fareloom.sources.output import OutputFolder

log = logging.getLogger(__name__)

ACTUAL, PREDICTED = "y_true", "y_pred"


def empty_if_no_training_data(schema: str) -> Callable:
    """Let a job with nothing to learn from warn and return no rows of its schema, instead of failing."""

    def decorate(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def guarded(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except TooFewRowsError as shortage:
                log.warning("%s gives no result: %s", job.__name__, shortage)
                return create_local_df(spark, [], schema)

        return guarded

    return decorate


def publish_predictions(
    out: OutputFolder,
    scored: DataFrame,
    predictions: Sequence[str],
    reports: Mapping[str, DataFrame],
) -> DataFrame:
    """Store scored rows and their reports, and return the rows as stored.

    The folder gets the table ``predictions`` (with residuals), and as CSV ``metrics`` per model and
    split, ``test_predictions`` (``y_true`` and ``y_pred``) and the given reports. Rows are scored once.
    """
    stored = out.write_table(
        "predictions", evaluation.with_residuals(scored, ACTUAL, predictions)
    )
    out.write_reports(
        {
            "metrics": evaluation.scores(
                stored, dict.fromkeys(predictions, ACTUAL), by=["split"]
            ),
            "test_predictions": filter_splits(stored, TEST).select(ACTUAL, PREDICTED),
            **reports,
        }
    )
    return stored.select(*scored.columns)


def publish_forecast(
    out: OutputFolder,
    fitted: FittedModels,
    rows: DataFrame,
    keys: Sequence[str],
    reports: Mapping[str, DataFrame] | None = None,
    top_features: int | None = None,
    save_model: bool = False,
) -> DataFrame:
    """Score every split with every model and publish the result, with the main model's importances."""
    reports = dict(reports or {})
    if importances := fitted.importances(PREDICTED):
        reports["feature_importance"] = evaluation.importance_table(
            out.spark, importances, top_features
        )
    scored = (
        fitted.pipeline().transform(rows).select(*keys, "split", ACTUAL, *fitted.models)
    )
    steps = [partial(publish_predictions, out, scored, list(fitted.models), reports)]
    if save_model:
        steps.append(partial(out.save_model, "model", fitted.pipeline()))
    return run_concurrently(out.spark, steps)[0]
