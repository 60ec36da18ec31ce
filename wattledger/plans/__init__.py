"""Batch job entry points.

Each job takes `(spark, data_dir, settings=DEFAULTS)`, reads the landed tables in `data_dir` and
returns its result. All writes and checkpoints complete before the job returns. Functions that take
a `Run` are steps shared by several jobs.
"""
