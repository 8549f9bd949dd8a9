"""Batch jobs. Each takes ``(spark, data_dir)``, reads the input tables in that folder and returns its result.

Jobs that write output also take an ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
The ``sql`` folder contains equivalent reference queries for the jobs with deterministic results.
"""
