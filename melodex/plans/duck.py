"""Snippets for the DuckDB SQL that states what several queries return.

DuckDB lower-cases the dotted capital I and a word-final capital sigma unlike
Spark (which follows Java); the snippets apply Spark's rule so that both
engines can be compared row for row.
"""

from __future__ import annotations

import datetime as _dt

from melodex.constants import DEFAULT_AS_OF, DEFAULT_RUN_TS


def lower(x: str) -> str:
    """Spark's lower-casing: İ becomes i plus a combining dot, a word-final Σ becomes ς."""
    marked = rf"regexp_replace(replace({x}, 'İ', 'i' || chr(775)), '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g')"
    return f"lower({marked})"


def strip_marks(x: str) -> str:
    return f"translate({lower(x)}, '()\"-', '')"


def norm(x: str) -> str:
    return f"trim({strip_marks(x)}, ' ')"


def release_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}') AND {x} <> '0000' "
            f"THEN make_date(CAST({x} AS INTEGER), 1, 1) "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr({x}, 1, 4) <> '0000' "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


# White_Space characters of Unicode plus U+001C..U+001F, as a character-class body.
WHITE_SPACE = (r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
               r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")


def clean_title(x: str) -> str:
    kept = rf"regexp_replace({x}, '[^\p{{L}}\p{{N}}_{WHITE_SPACE}.,!?\-]', '', 'g')"
    return f"trim(regexp_replace({kept}, '[{WHITE_SPACE}]+', ' ', 'g'), ' ')"


def rate(likes: str, favs: str, comments: str, views: str) -> str:
    return (f"CAST({likes} + {favs} + {comments} AS DOUBLE) / "
            f"CAST(CASE WHEN {views} = 0 THEN 1 ELSE {views} END AS DOUBLE)")


def ts_literal(ts: _dt.datetime = DEFAULT_RUN_TS) -> str:
    return f"TIMESTAMPTZ '{ts.astimezone(_dt.timezone.utc).strftime('%Y-%m-%d %H:%M:%S')}+00'"


def date_literal(d: _dt.date = DEFAULT_AS_OF) -> str:
    return f"DATE '{d.isoformat()}'"


def phrase(x: str) -> str:
    """The words of a text, joined by single spaces."""
    lowered = f"replace(lower(replace({x}, 'İ', 'i')), 'ς', 'σ')"
    return rf"array_to_string(regexp_extract_all({lowered}, '[\p{{L}}\p{{N}}]+'), ' ')"
