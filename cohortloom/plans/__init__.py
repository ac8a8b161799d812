"""End-to-end jobs that run on a directory of tables.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a new folder inside the session's shared folder. For testing, ``sql`` provides plain
SQL reference implementations of most jobs.
"""
