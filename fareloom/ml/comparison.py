"""Train and compare multiple regression models across multiple targets."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fareloom.ml.base import TooFewRowsError
from fareloom.ml.evaluation import scores
from fareloom.ml.settings import Regressor
from fareloom.ml.training import FittedModels, TrainingSet
from fareloom.session import create_local_df

LEADERBOARD_SCHEMA = "target string, model string, test_rows bigint, mae double, rmse double, r2 double, place int"


@dataclass(frozen=True)
class ComparisonResult:
    """Test metrics and rank for every model, plus the prediction column of the best model per target."""

    leaderboard: DataFrame
    winners: dict[str, str]


@dataclass(frozen=True)
class ModelComparison:
    """Compares a set of named models on each target column."""

    targets: tuple[str, ...]
    models: Mapping[str, Regressor]

    def fit(self, training_set: TrainingSet, seed: int) -> FittedModels:
        """Fit every (target, model) combination on the same training set."""
        tasks = {
            column: (self.models[name], target)
            for column, (target, name) in self._entrants().items()
        }
        return training_set.fit(tasks, seed)

    def rank(self, predictions_df: DataFrame) -> ComparisonResult:
        """Rank the models for each target by test RMSE in a single pass, breaking ties by name."""
        candidates = self._entrants()
        results = scores(
            predictions_df,
            {column: target for column, (target, _) in candidates.items()},
        ).collect()
        if not results[0].row_count:
            raise TooFewRowsError("there are no test rows to rank the models by")
        results.sort(key=lambda result: (result.rmse, candidates[result.model]))

        rows, best_columns = [], {}
        for target in self.targets:
            ranked = [
                result for result in results if candidates[result.model][0] == target
            ]
            best_columns[target] = ranked[0].model
            for rank, result in enumerate(ranked, 1):
                rows.append(
                    (
                        *candidates[result.model],
                        result.row_count,
                        result.mae,
                        result.rmse,
                        result.r2,
                        rank,
                    )
                )
        return ComparisonResult(
            create_local_df(predictions_df.sparkSession, rows, LEADERBOARD_SCHEMA),
            best_columns,
        )

    def _entrants(self) -> dict[str, tuple[str, str]]:
        """Map each prediction column to its (target, model name) pair."""
        return {
            f"{target}_by_{name.lower().replace(' ', '_')}": (target, name)
            for target in self.targets
            for name in self.models
        }
