"""End-to-end jobs that run on a directory of Parquet tables.

Every job is a function of ``(spark, data_dir)`` that returns its result. Jobs that also write
tables take an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
