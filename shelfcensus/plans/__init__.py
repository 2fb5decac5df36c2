"""Analyses, grouped by subject area.

Each analysis has two forms: a DataFrame transformation that contains the logic, and a *query*
that takes ``(spark, data_dir)`` and runs it on the Parquet tables in that directory.
"""
