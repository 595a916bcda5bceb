"""Batch jobs that read a data directory, apply transformations, and write or return the result.

Every job is called as `job(spark, data_dir)` and returns a DataFrame. Jobs that write tables also
accept `out_dir`, which defaults to a new directory under the session's checkpoint directory.
Jobs that may encounter invalid rows quarantine them, or fail if `strict` is set.
"""
