"""Batch jobs, grouped by domain: integer arrays, the CRM, the game catalogue and models.

Each module provides DataFrame transformations, plus jobs that take `(spark, data_dir)`, read the
input tables from that directory and return the result. Jobs that write tables also take an `output`
directory, which defaults to scratch space that lasts until the application ends.
"""
