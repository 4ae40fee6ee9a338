"""Structured Streaming jobs that incrementally update lake tables as input data arrives.

The registry corrects months long after they end, so there are no watermarks and late data is never dropped.
Micro-batch writes are idempotent, which gives exactly-once results when a stream restarts from its checkpoint.
"""
