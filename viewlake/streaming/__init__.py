"""Structured Streaming jobs.

These jobs accept arbitrarily late data, so a watermark could never evict anything from Spark's
state store. They keep their state in partitioned tables instead, and each micro-batch reads only
the affected partitions. A job's output, state and checkpoint must be kept together under one location.
"""
