"""Structured Streaming jobs: continuous ingest and streamed EF upserts.

Arrivals are files in a landing folder (listing rows, or staging loads); each
micro-batch runs the same batch plan as the nightly job inside foreachBatch.
Every job keeps a checkpoint, and every write is keyed by the micro-batch id,
so a batch replayed after a restart replaces its own output instead of adding
to it.
"""
