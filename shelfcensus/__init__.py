"""Retail price and city demography analytics on Apache Spark.

Each layer builds on the ones before it:

* ``functions``: column expressions for money, ages, weeks and text fields.
* ``operators``: reusable DataFrame transformations that take column names as parameters.
* ``sources``: Parquet tables, delimited text and versioned tables.
* ``plans`` and ``models``: the analyses, as functions from DataFrames to a DataFrame.
* ``jobs`` and ``streaming``: batch and streaming jobs that read input paths and keep stored outputs up to date.
* ``catalog`` and ``cli``: the query registry and the command-line interface.
"""

__version__ = "0.2.0"
