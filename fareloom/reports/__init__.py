"""Report tables for the demand and fare charts, computed from trip aggregates (cells).

Unless documented otherwise, averages are unweighted over the observed aggregate rows: a row with one
ride has the same weight as a row with a thousand, and periods without trips are not counted as zero.
"""
