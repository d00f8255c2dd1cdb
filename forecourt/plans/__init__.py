"""Runnable jobs: each takes a Spark session and a table folder and returns a DataFrame.

Plans wire the operators to the input tables of one folder (see
``forecourt.sources.tables``).  Modules keep the DuckDB reference SQL of
their jobs beside the code, as ``*_SQL`` constants over views named after
the input tables; the test-suite runs both and compares the results.
"""
