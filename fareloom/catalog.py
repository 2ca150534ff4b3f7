"""Registry of the library's jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fareloom.plans import (
    features,
    loading,
    profiles,
    route_forecasts,
    routes,
    runs,
    trends,
    trip_forecasts,
    trips,
    zone_forecasts,
    zone_series,
)
from fareloom.streaming import backfill

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loading,
    trips,
    profiles,
    routes,
    zone_series,
    trends,
    features,
    route_forecasts,
    zone_forecasts,
    trip_forecasts,
    runs,
    backfill,
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in ``JOB_MODULES`` with the signature ``(spark, data_dir, ...) -> DataFrame``."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_") and _is_job(member)
    }
