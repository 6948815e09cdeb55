"""Predefined queries over a directory of Parquet tables, each called as `query(spark, data_dir)`.

They apply the library's operators, jobs and streams to the tables of a `Dataset`. Queries that
write output use `out_dir`, defaulting to a new scratch directory, and return the written data.

Next to each topic's `queries.py`, `<query>.sql` provides a DuckDB reference implementation that is
not designed to scale. The tests check that both produce the same result.
"""
