"""Predefined queries that run each job and report on a feed capture with its standard settings.

A query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. If it runs a job, the job
writes to a new folder under ``spark.checkpoint.dir`` and the query reads the result back from that output.
The ``.sql`` file named after a query is its independent reference implementation; see ``catalog``.
"""
