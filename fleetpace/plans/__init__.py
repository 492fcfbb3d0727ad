"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take ``output`` and write a new version of each table there.
If ``output`` is omitted, a new directory under ``spark.checkpoint.dir`` is used.

Jobs that span all weeks also take ``history``, the output of ``violation_history_build``, to read
precomputed violations instead of joining episodes and sessions again.
"""
