"""Structured Streaming jobs: producer, cleaner, raw-topic reader and writer.

Each job reads a recorded table or topic as a stream from its first record,
checkpoints under a folder the caller names, and can run continuously or,
with ``available_now=True``, drain what is there and stop.  Sinks are
file-backed topics and the append-only page tables; a restart resumes from
the checkpoint without loss or repeats.
"""
