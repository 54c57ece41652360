"""Spark jobs. Each takes a session and a data directory, and returns its result as a DataFrame.

Jobs that write output take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that apply business rules take ``rules``.
"""
