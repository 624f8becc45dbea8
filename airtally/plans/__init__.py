"""Predefined queries: each takes a Spark session and the input table folder and returns a DataFrame.

They run the library's operators and jobs with their default parameters. Queries that write tables
use a new folder under ``spark.checkpoint.dir`` and return the written data.
"""
