"""Structured Streaming jobs over files landing in a folder.

Every job keeps a checkpoint, so it can be stopped at any point and
restarted without losing or repeating input: file sinks commit through
their metadata log, and ``foreachBatch`` jobs apply idempotent keyed merges,
so a micro-batch replayed after a crash changes nothing.
"""
