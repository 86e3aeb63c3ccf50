"""Structured Streaming jobs over the change-request feed.

Each job reads a folder of change-request files with the declared schema and processes every
micro-batch with ``foreachBatch``. Each attempt at a batch writes its outputs to fresh folders and
then a commit row naming the attempt; later batches and readers use committed attempts only. A
batch replayed after a failure starts from the same committed state and writes a new attempt with
the same rows, so together with the stream checkpoint every request is applied exactly once, and
nothing is overwritten or deleted.
"""
