"""Operators: payload flattening, keyed merges, enrichment and graph grouping."""
