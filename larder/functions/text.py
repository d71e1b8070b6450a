"""Text helpers: splitting full names and normalising email keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_full_name(full_name) -> tuple[Column, Column]:
    """First and second piece of a name split on every single space, empty pieces kept.

    ``'A B C'`` gives ``A``/``B``; ``'A'`` gives ``A``/NULL; ``'A  B'`` gives ``A``/``''``.
    """
    parts = F.split(_col(full_name), " ", -1)
    return F.get(parts, 0), F.get(parts, 1)


def email_key(email) -> Column:
    """Email with outer white space removed and lower-cased; NULL when that leaves nothing."""
    key = F.lower(F.regexp_replace(_col(email), r"^\s+|\s+$", ""))
    return F.when(key != "", key)
