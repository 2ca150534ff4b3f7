"""Shared base class and exception for this package's fitted stages."""

from typing import Any

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class TooFewRowsError(ValueError):
    """Raised when there are too few rows for model fitting or model selection."""


class JsonStateModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A model whose state is a single JSON value, which Spark ML saves and loads as a parameter."""

    state = Param(
        Params._dummy(), "state", "what the stage learned from its training rows"
    )

    def __init__(self, fitted_state: dict[str, Any] | None = None) -> None:
        super().__init__()
        self.set(self.state, fitted_state or {})

    @property
    def learned(self) -> dict[str, Any]:
        """The state fitted from the training data."""
        return self.getOrDefault(self.state)
