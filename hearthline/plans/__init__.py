"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding job module, used in tests.
"""
