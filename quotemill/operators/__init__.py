"""Reusable DataFrame transformations: cleaning, alignment, returns, quality checks and audits.

Two invariants let them scale. A table keyed by instrument and date has at most one row per
instrument per day, so a per-instrument window partition is bounded by the number of calendar days,
as is any DataFrame with one row per date. Raw feeds have no such bound, so they are always reduced
with map-side partial aggregation before any window or join.
"""
