"""Structured Streaming jobs.

Each job keeps its checkpoint and its output in one folder, so jobs never share a checkpoint and
resume independently. Results don't depend on batch boundaries, arrival order or restarts, and
there are no watermarks: late records are never dropped. After a failure Spark replays the last
batch, so every write is keyed by batch ID to make it idempotent.
"""
