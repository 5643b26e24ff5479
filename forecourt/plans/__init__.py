"""Built-in analyses. Each takes a SparkSession and a data directory and returns a DataFrame.

Analyses that run a job write its output to a new directory under ``spark.checkpoint.dir``.
"""
