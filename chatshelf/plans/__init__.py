"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write output also take an ``output_dir``. If it is omitted, they write to scratch storage that
lasts for the lifetime of the application.
"""
