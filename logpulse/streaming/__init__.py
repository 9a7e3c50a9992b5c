"""Structured Streaming monitors over the log topic and the metrics feed.

Every query writes each micro-batch with ``foreachBatch`` into a folder named
after the batch id, overwriting it, so a batch retried after a failure
replaces its earlier write.  With a checkpoint, a restarted query resumes
from its last committed offsets and never counts a record twice.
"""
