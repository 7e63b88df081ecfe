"""Structured Streaming jobs: listings arrive as files; results survive restarts.

Every job keeps a checkpoint folder.  Appending sinks are Spark's file sink
(exactly-once through its commit log); running aggregates are written with
``foreachBatch`` as a new version of the whole result, so readers always find
a complete one and replaying a batch after a failure gives the same again.
"""
