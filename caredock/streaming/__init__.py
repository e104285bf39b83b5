"""Structured Streaming versions of the incremental jobs.

Feeds land as Parquet files in a landing folder; each job reads it with
``readStream`` and writes through ``foreachBatch``. Every micro-batch writes
into a folder named by its epoch id with overwrite, so a micro-batch Spark
replays after a failure replaces its own output: results are exactly once.
Progress and operator state live in the query's checkpoint folder, so a
stopped query restarts where it left off.
"""
