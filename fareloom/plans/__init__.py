"""Predefined jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write results also take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds SQL reference implementations of the exact jobs.
"""
