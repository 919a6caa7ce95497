"""Generic, domain-independent DataFrame operators.

Each gives exact results and keeps partitions balanced when the data is skewed on a key or value.
"""
