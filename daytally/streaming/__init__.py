"""Structured Streaming jobs over deliveries dropped into a landing folder.

Each job reads the landing folder with ``readStream`` and updates versioned tables from
``foreachBatch``. A micro-batch's epoch id is recorded in the version it commits, so a
micro-batch replayed after a failure is recognised and skipped, and the streaming
checkpoint keeps the source progress. Run a job once per drop with ``trigger(availableNow)``
to get one micro-batch per delivery.
"""
