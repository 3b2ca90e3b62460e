"""Column expressions shared by the operators; all built from Spark functions."""

from melodex.functions.metrics import engagement_rate, genre_rank, term_rank, utc_wall_clock
from melodex.functions.text import (
    clean_title,
    iso8601_seconds,
    norm,
    parse_release_date,
    strip_marks,
)

__all__ = [
    "clean_title", "engagement_rate", "genre_rank", "iso8601_seconds", "norm",
    "parse_release_date", "strip_marks", "term_rank", "utc_wall_clock",
]
