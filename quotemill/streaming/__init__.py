"""Structured Streaming loads and monitors.

Each entry point takes a streaming DataFrame (e.g. from ``sources.inputs.read_landing_stream``) and
a warehouse, and returns the started query. By default the query stops after processing all
available input, which suits scheduled jobs; pass a trigger interval as ``every`` to keep it
running. Checkpoints are stored in the warehouse directory and all writes are idempotent, so a
stream can be stopped and restarted at any point.
"""
