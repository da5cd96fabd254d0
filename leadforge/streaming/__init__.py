"""Structured Streaming jobs: resumable enrichment, de-duplicated loads and windowed counts.

Each job reads a table as a file stream, handles every micro-batch in ``foreachBatch``
and writes that batch's output under its own ``batch_id`` partition. A replayed batch
overwrites exactly its own partition, so with the checkpoint the results are
exactly-once whatever the batch boundaries and restarts. Windowed counts are stored
as per-batch partial aggregates and summed when read, so late rows update earlier
windows and no row is dropped by a watermark.
"""
