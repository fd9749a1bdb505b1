"""Batch jobs. Each takes a SparkSession and the path of an extract or store, and returns a DataFrame.

Jobs that modify tables also take a ``target`` store, which may be the same as the source. If it is omitted,
they publish to a new directory under ``spark.checkpoint.dir``.
"""
