"""Text expressions: first names, role strings, white-space stripping."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Finds a character with a meaning of its own in regular expressions.
PATTERN_CHARACTERS = r"[\\^$.|?*+()\[\]{}]"
#: Separator between roles inside one role string.
ROLE_SEPARATOR = ", "


def first_name(given_names: Column) -> Column:
    """Text before the first space or hyphen, neither trimmed nor case-folded.

    A leading space gives the empty string; a null stays null.
    """
    return F.regexp_extract(given_names, r"^[^ \-]*", 0)


def strip_space(c: Column) -> Column:
    """Strip surrounding white space (spaces, tabs, line breaks, Unicode spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def split_roles(roles: Column, separator: str = ROLE_SEPARATOR) -> Column:
    """Split a role string on the exact separator text; empty pieces are kept."""
    return F.split(roles, re.escape(separator), -1)


def regex_contains(text: Column, pattern: Column) -> Column:
    """Case-sensitive regular-expression search; a null text gives false."""
    return F.coalesce(F.regexp_like(text, pattern), F.lit(False))
