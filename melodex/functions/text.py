"""Text and date-text expressions used by the bronze models and the cleaner.

All of them are native Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted by the bronze models' strip step: parentheses, the double
# quote and the hyphen-minus.
STRIP_CHARS = '()"-'

# Unicode White_Space plus the four ASCII separators U+001C..U+001F, which the
# cleaner also treats as white space.
_WS = r"\p{IsWhite_Space}\x{1c}-\x{1f}"
# Anything that is not a letter, number, underscore, white space or . , ! ? -
_NOT_KEPT = r"[^\p{L}\p{N}_" + _WS + r".,!?\-]"
_WS_RUN = "[" + _WS + "]+"

# ISO-8601 duration PnWnDTnHnMnS; every part optional, at least one present,
# seconds may be fractional.
_ISO_DURATION = (
    r"\AP(?=\d|T\d)(?:(\d+)W)?(?:(\d+)D)?"
    r"(?:T(?=\d)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?)?\z"
)


def strip_marks(c: Column) -> Column:
    """Lower-case and delete every ( ) " - ; nothing is trimmed."""
    return F.translate(F.lower(c), STRIP_CHARS, "")


def norm(c: Column) -> Column:
    """Lower-case, delete ( ) " - and trim spaces (only U+0020) at both ends."""
    return F.trim(strip_marks(c))


def parse_release_date(c: Column) -> Column:
    """Release text to a date.

    Exactly four digits give January 1 of that year; exactly YYYY-MM-DD gives
    that day if it exists.  Everything else (YYYY-MM, padded or empty text,
    impossible days, year 0000) is NULL.
    """
    year_only = c.rlike(r"\A[0-9]{4}\z")
    full = c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    real_year = F.substring(c, 1, 4) != F.lit("0000")
    return (
        F.when(year_only & real_year, F.try_to_date(F.concat(c, F.lit("-01-01")), "yyyy-MM-dd"))
        .when(full & real_year, F.try_to_date(c, "yyyy-MM-dd"))
    )


def clean_title(c: Column) -> Column:
    """Delete symbols and emoji, collapse white-space runs to one space, trim.

    Kept: Unicode letters and numbers, underscore, white space and . , ! ? -.
    Case is kept and NULL stays NULL.  Applying it twice changes nothing.
    """
    kept = F.regexp_replace(c, _NOT_KEPT, "")
    return F.trim(F.regexp_replace(kept, _WS_RUN, " "))


def iso8601_seconds(c: Column) -> Column:
    """ISO-8601 duration text to seconds as a double; unparseable text is NULL."""

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(c, _ISO_DURATION, i).try_cast("double"), F.lit(0.0))

    total = part(1) * 604800 + part(2) * 86400 + part(3) * 3600 + part(4) * 60 + part(5)
    return F.when(c.rlike(_ISO_DURATION), total)


def words(c: Column) -> Column:
    """The runs of letters and numbers of lower-cased text, whatever separates them.

    The dotted capital I gives a plain i, and a final sigma is the same letter as any other.
    """
    lowered = F.translate(F.lower(F.translate(c, "İ", "i")), "ς", "σ")
    return F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
