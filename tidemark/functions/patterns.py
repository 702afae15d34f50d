"""Whole-string pattern tests and HTTP status classes.

Spark's ``rlike`` finds a match anywhere, and ``$`` also matches before a final line
break, so whole-string tests anchor with ``\\A`` and ``\\z``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_match(col: Column, regex: str) -> Column:
    """TRUE when the entire string matches ``regex``; NULL for a NULL string."""
    return col.rlike(rf"\A(?:{regex})\z")


def similar_to_regex(pattern: str) -> str:
    """Translate a SQL ``SIMILAR TO`` pattern into a Java regular expression.

    ``%`` matches any run of characters, ``_`` any one character and ``.`` itself;
    the regex operators ``| * + ? ( ) [ ] { }`` keep their meaning.
    """
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            out.append("(?s:.*)")
        elif ch == "_":
            out.append("(?s:.)")
        elif ch == "[":
            end = pattern.index("]", i + 1)
            out.append(pattern[i:end + 1])
            i = end
        elif ch in "|*+?(){}":
            out.append(ch)
        else:
            out.append(re.escape(ch))
        i += 1
    return "".join(out)


def similar_to(col: Column, pattern: str) -> Column:
    """SQL ``col SIMILAR TO pattern``: a whole-string match."""
    return whole_match(col, similar_to_regex(pattern))


def status_in_class(code: Column, first_digits: str) -> Column:
    """TRUE when ``code`` is exactly three ASCII digits whose first is in ``first_digits``.

    Dirty codes such as '404\\n', ' 403', '1404', '40' or '4O4' are FALSE; NULL gives FALSE.
    """
    return F.coalesce(whole_match(code, f"[{first_digits}][0-9][0-9]"), F.lit(False))


def valid_status(code: Column) -> Column:
    """TRUE when ``code`` is exactly three ASCII digits."""
    return status_in_class(code, "0-9")
