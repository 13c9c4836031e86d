"""Batch jobs that connect operators to their inputs and outputs.

Each job takes a Spark session and the raw table folder and returns its result. Jobs that write
output also take ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
