"""Predefined jobs that run on a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; further arguments are optional. Jobs
that also write files take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent queries in plain DuckDB SQL.
"""
