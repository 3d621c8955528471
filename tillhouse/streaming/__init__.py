"""Structured Streaming jobs that update warehouse tables as files arrive.

These jobs must never drop late data, which rules out event-time watermarks. Where Spark's state store would grow
unbounded as a result, a job keeps its state in a partitioned table and reads only the partitions it needs.
Tables compact small appends on write, so a job never has to be stopped for compaction.
"""
