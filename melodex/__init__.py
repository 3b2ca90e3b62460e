"""melodex: a PySpark engine for music-trend analytics.

It flattens landed catalog, chart and video API responses into typed
snapshots, merges daily batches into keyed snapshots, normalises and matches
tracks across the three sources, scores them by video engagement and builds
artist, genre and report tables.  Every step is a function from DataFrames to
a DataFrame, planned by Catalyst; I/O stays at the edges (``melodex.sources``).
"""

__all__ = ["constants", "schemas"]
