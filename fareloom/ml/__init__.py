"""Feature preparation, training and evaluation on Spark ML.

Every fitted stage is a Spark ML model, so it can be chained in a ``Pipeline``, saved and loaded.
"""
