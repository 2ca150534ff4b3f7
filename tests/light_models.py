"""Lightweight model configurations for testing the library's jobs. The models still train on all rows."""

from dataclasses import replace

from fareloom.catalog import discover_jobs
from fareloom.ml.settings import Boosting, Forest, Linear, Network
from fareloom.plans import route_forecasts, trip_forecasts

FOREST = Forest(n_trees=5, max_depth=8, min_leaf=2)
BOOSTING = Boosting(n_trees=8, learning_rate=0.5, max_depth=5, min_leaf=50)
DEEP_BOOSTING = Boosting(
    n_trees=5, learning_rate=0.5, max_depth=9, min_leaf=50, min_gain=2
)
NETWORK = Network(max_epochs=5, learning_rate=0.005)
DEEP_NETWORK = replace(route_forecasts.DEEP_NETWORK, max_epochs=5)
TRIP_NETWORK = replace(trip_forecasts.FARE_NETWORK, max_epochs=5, learning_rate=0.005)
LONG_TRAINING_NETWORK = replace(TRIP_NETWORK, max_epochs=30)

DEMAND_MODELS = {"pred_forest": FOREST, "pred_network": NETWORK, "y_pred": BOOSTING}
FARE_MODELS = {
    "pred_linear": Linear(),
    "pred_network": replace(NETWORK, stop_on="holdout"),
    "y_pred": BOOSTING,
}
CANDIDATE_MODELS = {
    "Linear Regression": Linear(),
    "Random Forest": FOREST,
    "Neural Network": TRIP_NETWORK,
}
LOCATION_MODELS = {
    "pred_linear": Linear(),
    "pred_forest": FOREST,
    "pred_network": replace(NETWORK, hidden=(64, 32)),
}
