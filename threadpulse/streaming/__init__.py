"""Structured Streaming jobs: relay, collect, score, index, and live counters.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off. Outputs are file sinks (exactly-once through the
sink's commit log) or Kafka topics; rejected records always go to an output
of their own, written by a second query with its own checkpoint so the main
output never waits on them.
"""
