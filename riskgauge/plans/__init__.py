"""Predefined queries. Each takes ``(spark, data_dir)``, reads the input tables in that directory
and returns a DataFrame.

Queries that write output use a new scratch directory; call the functions in
:mod:`riskgauge.jobs` and :mod:`riskgauge.streaming` to persist results. Each module has a
companion ``_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""
