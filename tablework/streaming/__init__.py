"""Structured Streaming jobs that keep tables current as input files arrive.

Every job reads its landing folder as a file stream with a declared schema, keeps its progress
in a checkpoint folder on shared storage, and writes through ``foreachBatch`` with updates
that are safe to replay: Spark re-runs an unfinished micro-batch with the same id and the same
rows after a restart, and each update is written so that a replay leaves the table unchanged.
"""
