"""Text predicates and clean-ups used by the reports and ingest jobs.

All are built-in column expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer whitespace as the browser's String.prototype.trim sees it: Unicode white space
# plus the byte-order mark.  Spark's own trim() only strips the space character.
_OUTER_SPACE = r"(?U)^[\s﻿]+|[\s﻿]+$"


def is_blank_term(term: str | None) -> bool:
    return term is None or term == ""


def like_pattern(term: str) -> str:
    """Turn a search term into a LIKE pattern that finds it anywhere in a value.

    ``%`` and ``_`` in the term keep their wildcard meaning.  A backslash escapes the
    next character; before an ordinary character (or at the end) it is dropped, which
    is what a database with ``\\`` as the escape character does, whereas Spark rejects
    such a pattern.
    """

    def unescape(match: re.Match) -> str:
        escaped = match.group(1)
        if escaped is None:
            return ""
        return "\\" + escaped if escaped in "%_\\" else escaped

    return "%" + re.sub(r"\\(.)|\\$", unescape, term, flags=re.S) + "%"


def contains_term(column: Column | str, term: str | None) -> Column | None:
    """Case-insensitive containment with wildcards; ``None`` when the term is off.

    A NULL value never matches.  Callers skip the filter when ``None`` comes back,
    so Catalyst never sees a predicate for an absent argument.
    """
    if is_blank_term(term):
        return None
    col = F.col(column) if isinstance(column, str) else column
    return col.ilike(like_pattern(term))


def empty_to_null(column: Column | str) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.nullif(col, F.lit(""))


def digits(column: Column | str) -> Column:
    """The digits 0-9 of a phone number, in order; NULL when there is none.

    It names a person whatever spaces, signs and brackets their number is written with.
    """
    col = F.col(column) if isinstance(column, str) else column
    return empty_to_null(F.regexp_replace(col, "[^0-9]", ""))


def js_trim(column: Column | str) -> Column:
    """Remove outer whitespace, tabs and line breaks included."""
    col = F.col(column) if isinstance(column, str) else column
    return F.regexp_replace(col, _OUTER_SPACE, "")


def percent_decode(column: Column | str, plus_is_space: bool) -> Column:
    """Decode ``%XX`` escapes; a ``%`` not followed by two hex digits stays as it is.

    With ``plus_is_space`` a ``+`` becomes a space first, as in form-encoded query
    strings; otherwise (paths) it is kept.
    """
    col = F.col(column) if isinstance(column, str) else column
    fixed = F.regexp_replace(col, r"%(?![0-9A-Fa-f]{2})", "%25")
    if not plus_is_space:
        fixed = F.regexp_replace(fixed, r"\+", "%2B")
    return F.url_decode(fixed)
