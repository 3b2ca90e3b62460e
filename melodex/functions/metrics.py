"""Numeric and ordering expressions: engagement rate, term rank, UTC clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from melodex.constants import GENRE_IDS, SEARCH_TERMS


def engagement_rate(likes: Column, favorites: Column, comments: Column, views: Column) -> Column:
    """(likes + favourites + comments) / views, counting zero views as one view.

    The rate can exceed 1.  The guard avoids a division by zero, which fails
    under ANSI mode.
    """
    denom = F.when(views == 0, F.lit(1)).otherwise(views)
    return (likes + favorites + comments).cast("double") / denom.cast("double")


def term_rank(c: Column, terms: tuple[str, ...] = SEARCH_TERMS) -> Column:
    """1-based position of a search term in the fixed order; unknown terms rank last."""
    pos = F.array_position(F.array(*[F.lit(t) for t in terms]), c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(terms) + 1)).cast("int")


def genre_rank(c: Column, genres: tuple[int, ...] = GENRE_IDS) -> Column:
    """1-based position of a chart genre id in the fetch order; unknown ids rank last."""
    pos = F.array_position(F.array(*[F.lit(g).cast("bigint") for g in genres]), c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(genres) + 1)).cast("int")


def utc_wall_clock(ts: Column) -> Column:
    """An instant as its UTC wall-clock time without zone, whatever the session zone."""
    return F.to_utc_timestamp(ts, F.current_timezone()).cast("timestamp_ntz")


def utc_midnight(date: Column) -> Column:
    """The instant of midnight UTC at the start of a date, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * 86400)


def month_start(date: Column) -> Column:
    """Midnight UTC at the start of the first day of a date's month, as a timestamp."""
    return utc_midnight(F.trunc(date, "month"))
