"""Structured Streaming jobs: line ingest, running counts and request scoring.

Each stream keeps its progress in a checkpoint folder and writes through a
sink that cannot double rows on a restart: file sinks record committed
batches, and the running counts are read back as the latest total per key.
"""
