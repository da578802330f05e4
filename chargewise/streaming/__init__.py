"""Structured Streaming jobs over the metering and storage feeds.

Each job reads a feed folder as a stream, keeps its progress in a checkpoint
below the shared checkpoint root, and writes to sinks that commit once per
micro-batch, so a restarted query neither loses nor repeats rows.
"""
