"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries materialize intermediate results in a scratch directory, configurable through
``lotwise.jobs`` or the command line. Each module has a companion ``<module>_sql`` with reference
implementations in DuckDB SQL, where expressible, and the tests compare the results of the two.
"""
