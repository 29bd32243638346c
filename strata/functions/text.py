"""Text rules shared by the cleansing, matching and checking code.

Source systems compare business keys without regard to letter case or
trailing blanks, while Spark compares strings byte by byte.  ``fold`` turns a
key into the form used for joins, grouping and lookups; the original value is
what gets stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.util import as_col


def fold(c: Column | str) -> Column:
    """Matching form of a key: trailing spaces removed, then upper-cased."""
    return F.upper(F.rtrim(as_col(c)))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters; tabs and line ends stay."""
    return F.trim(as_col(c))


def has_surrounding_spaces(c: Column | str) -> Column:
    """True when a value differs from itself with outer spaces removed.

    NULL stays NULL, so a filter on it never reports missing values.
    """
    c = as_col(c)
    return c != F.trim(c)


def text_length(c: Column | str) -> Column:
    """Length in characters (code points), spaces included."""
    return F.length(as_col(c))


def strip_prefix_ci(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` matched in any letter case."""
    c = as_col(c)
    return F.when(F.upper(F.substring(c, 1, len(prefix))) == prefix.upper(),
                  F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def remove_all(c: Column | str, text: str) -> Column:
    """Remove every occurrence of a literal."""
    return F.replace(as_col(c), F.lit(text), F.lit(""))


def split_key_head(c: Column | str, n: int, sep: str = "-", new_sep: str = "_") -> Column:
    """First ``n`` characters of a compound key, with ``sep`` replaced."""
    return F.replace(F.substring(as_col(c), 1, n), F.lit(sep), F.lit(new_sep))


def split_key_tail(c: Column | str, start: int) -> Column:
    """The key from 1-based character ``start`` on; empty when shorter."""
    return F.substr(as_col(c), F.lit(start))
