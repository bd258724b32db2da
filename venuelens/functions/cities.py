"""Cleaning of owner-typed city names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match any Unicode white space; \z is the true end of input
# (Java's $ would also match before a final line feed).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"
_TRAILING_PAREN = r"(?U)\s*\([^)]*\)\s*\z"
_TRAILING_COMMA = r"(?U),\s*\z"
_SPACE_RUN = r"(?U)\s+"

# A title-cased piece starts after white space or one of these characters.
DEFAULT_WORD_BREAKS = r"\s\-/.,()&"


def title_case(c: Column, breaks: str = DEFAULT_WORD_BREAKS) -> Column:
    """Upper-case the first character of every piece and lower-case the rest.

    Pieces start at the beginning and after any character of ``breaks`` (a
    regex character-class body).  Unlike ``initcap`` this also breaks after
    punctuation, so 'mid-city' becomes 'Mid-City'.
    """
    pieces = F.split(F.lower(c), f"(?U)(?<=[{breaks}])")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )


def clean_city(c: Column, state_code: str = "ca", breaks: str = DEFAULT_WORD_BREAKS) -> Column:
    """Normalise a free-text city name.

    Steps, in order: strip white space at both ends; drop one trailing
    parenthetical; drop one trailing comma; drop a trailing state code preceded
    by white space (any case); collapse white-space runs, strip and title-case.
    The comma step runs before the state step, so 'Port Ellery, CA' keeps its
    comma ('Port Ellery,').  NULL stays NULL and '' stays ''.
    """
    s = F.regexp_replace(c, _EDGE_SPACE, "")
    s = F.regexp_replace(s, _TRAILING_PAREN, "")
    s = F.regexp_replace(s, _TRAILING_COMMA, "")
    s = F.regexp_replace(s, rf"(?iU)\s+{state_code}\z", "")
    s = F.regexp_replace(F.regexp_replace(s, _SPACE_RUN, " "), _EDGE_SPACE, "")
    return title_case(s, breaks)
