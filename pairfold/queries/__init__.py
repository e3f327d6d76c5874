"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

Queries that write output use a scratch folder on shared storage. To keep the output, call the
underlying job with a path.

Where a query can be expressed in SQL, a `*_SQL` constant next to it holds a DuckDB reference
implementation, written for clarity rather than scale. The tests compare the two.
"""
