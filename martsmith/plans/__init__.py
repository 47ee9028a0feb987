"""Batch jobs.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame, where ``data_dir`` contains
the raw feeds. Some jobs also accept:

- ``output_dir``: where the job writes its tables. Defaults to a new directory under the session's
  checkpoint directory.
- ``mart_dir``: the output directory of a refresh. Tables stored there are read instead of being
  recomputed from the feeds.
- ``warehouse``: a database in which published tables are also overwritten.
"""
