"""Batch jobs for the study.

Each module defines DataFrame transformations, followed by jobs that take ``(spark, data_dir)`` and
apply them to the input tables. Jobs that write files also take ``output_dir``, which defaults to a
new directory in the session's shared scratch space.
"""
