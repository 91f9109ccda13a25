"""Structured Streaming jobs over the arriving reading and price feeds.

Every query keeps its progress in a checkpoint folder, so stopping and
starting it again resumes from the last committed micro-batch. Sinks are
either Spark's file sink (exactly-once through its commit log) or
foreachBatch writers whose effect depends only on the batch's rows, so a
replayed batch leaves the same result.
"""
