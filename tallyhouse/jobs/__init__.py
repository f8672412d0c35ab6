"""Job entry points. Each takes a SparkSession and a folder, runs one job and returns a DataFrame.

``folder`` contains the input Parquet tables. Jobs that write output also take ``target``, which
defaults to a temporary folder that exists for the lifetime of the Spark application. All tables
written by a batch job are committed atomically, as one version of the target.

Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries. These are
written for clarity rather than scale, and the tests compare job output against them.
"""
