"""Batch jobs, grouped by domain.

A job is a function of ``(spark, source)`` that returns its result as a DataFrame. ``source`` is a
folder of Parquet tables or a ``Tables`` instance. Jobs that depend on the business date or on
policy also take ``settings``; jobs that write files also take ``out``, which defaults to a new
folder under ``spark.checkpoint.dir``.
"""
