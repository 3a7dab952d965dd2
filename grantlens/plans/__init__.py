"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write their result also take an `output_dir`. If it is omitted, they write to temporary
storage under ``spark.checkpoint.dir``, which lasts until the application ends.
"""
