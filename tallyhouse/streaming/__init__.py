"""Structured Streaming jobs.

Each job takes a streaming DataFrame, so it works with both Kafka and file sources. By default it
processes the available data and returns; with `follow` it keeps running. When restarted with the
same directory, it resumes from its checkpoint without double counting.

Functions that take `(spark, data_dir)` replay an archived table through a job, reading it in place.
`files_per_batch` sets their micro-batch size. Stateful jobs use `state_partitions` state store
partitions if given, and the session's shuffle partition count otherwise. Spark commits every state
partition after each batch, and the partition count cannot change once the checkpoint exists.
"""
