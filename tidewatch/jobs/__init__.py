"""Built-in jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write results also take an ``output`` folder, which defaults to a new one under ``spark.checkpoint.dir``.
Streaming jobs also take ``run`` options, and resume when rerun with the same ``output``. Unless
documented otherwise, a job processes only the valid rows of its feeds, as defined in ``sources.feeds``.
"""
