"""Predefined queries that take `(spark, tables)`, where `tables` is a directory of Parquet tables.

Queries that write output use a new scratch directory and return the written data. Where a query
can be expressed in SQL, an adjacent `*_SQL` constant provides a DuckDB reference implementation,
written for clarity rather than scale. The tests compare the two results.
"""
