"""Hyperparameters for the four regression model types."""

import math
from dataclasses import dataclass
from typing import Literal

# The maximum tree depth that Spark ML supports, used to mean "no limit".
UNLIMITED_DEPTH = 30


@dataclass(frozen=True)
class Linear:
    """Least squares with an intercept."""


@dataclass(frozen=True)
class Forest:
    """A random forest that considers all features at every split."""

    n_trees: int = 100
    max_depth: int = UNLIMITED_DEPTH
    min_split: int = 2
    min_leaf: int = 1

    @property
    def smallest_leaf(self) -> int:
        """The effective minimum leaf size.

        Spark ML has no minimum split size, so it is approximated by requiring half of ``min_split`` per leaf.
        """
        return max(self.min_leaf, math.ceil(self.min_split / 2))


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with squared error loss. Depth 6 allows 64 leaves.

    Attributes:
        min_gain: Minimum reduction in the sum of squared errors for a split of all training rows. Spark ML
            applies the same per-row threshold at every node.
    """

    n_trees: int
    learning_rate: float
    max_depth: int = 6
    min_leaf: int = 1
    min_gain: float = 0.0


@dataclass(frozen=True)
class Network:
    """A ReLU network trained with Adam.

    Attributes:
        loss: The loss function to minimize.
        stop_on: The early stopping metric, which must improve by ``tolerance`` within ``patience`` epochs:
            'holdout' is R-squared on a held-out ``holdout_share`` of the rows, and 'loss' is half the training
            MSE. The best epoch's weights are kept. With None, all epochs run and the final weights are kept.
    """

    hidden: tuple[int, ...] = (100,)
    max_epochs: int = 200
    learning_rate: float = 0.001
    batch_size: int = 200
    l2: float = 0.0001
    loss: Literal["squared", "absolute"] = "squared"
    stop_on: Literal["holdout", "loss"] | None = "loss"
    tolerance: float = 0.0001
    patience: int = 10
    holdout_share: float = 0.1


Regressor = Linear | Forest | Boosting | Network
