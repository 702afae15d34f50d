"""Tokenising text with JVM-side string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators for word counts: every run of characters other than ASCII letters,
# ASCII digits and underscore, the ASCII meaning of the regex class \W.
NON_WORD = r"[^A-Za-z0-9_]+"


def word_pieces(line: Column) -> Column:
    """Lower-case a line by Unicode rules and split it on runs of non-word characters.

    Accented Latin, Chinese and other non-ASCII letters act as separators, so
    ' Hi, 小明 café_1' gives '', 'hi', 'caf' and '_1'. Empty pieces are left in the array.
    """
    return F.split(F.lower(line), NON_WORD)


def blank_tokens(line: Column) -> Column:
    """Split at every single U+0020 space, keeping empty tokens (tabs stay in tokens)."""
    return F.split(line, " ", -1)


def space_words(text: Column) -> Column:
    """Words between runs of U+0020 spaces; no empty word for leading or trailing spaces."""
    return F.split(F.trim(text), " +")


def strip_spaces_left(text: Column) -> Column:
    """Remove leading U+0020 spaces only (tabs and other white space stay)."""
    return F.ltrim(text)


def strip_spaces_right(text: Column) -> Column:
    """Remove trailing U+0020 spaces only."""
    return F.rtrim(text)
