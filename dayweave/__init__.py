"""Spark jobs that combine sleep, activity, weather, commit and heart-rate data into daily tables.

Every job is a function ``job(spark, data_dir, out_dir=None, **options) -> DataFrame``. It reads
the input tables in ``data_dir`` and writes any persisted output to ``out_dir``. Jobs are composed of
plain ``DataFrame -> DataFrame`` functions, which can be used on their own.
"""

__version__ = "0.1.0"
