"""Demand and fare analytics for cab trip records on Apache Spark."""

from fareloom.study import Study

__all__ = ["Study"]
