"""Spark jobs, grouped by domain.

A job is a function ``job(spark, data, ...)`` that returns a DataFrame. ``data`` is a directory of
input tables or a `Sources`. Jobs that write output also take a `Run`; without one they start from
scratch in the shared directory. Shared logic lives in DataFrame transformations next to the jobs.
"""
