"""Batch jobs, grouped by domain.

A job is a function ``job(spark, source, ...)`` that returns a DataFrame. ``source`` is a
warehouse or a directory of raw extracts. Jobs that write tables take an ``output`` or
``warehouse`` directory, and create a new one under ``spark.checkpoint.dir`` if none is given.
"""
