"""Date parsing for the hand-typed dates of the sales, customer and profile feeds.

Accepted spelling: optional outer white space, a four-digit year, a hyphen, the month as one or
two digits or an English three-letter abbreviation in any case, a hyphen, a one- or two-digit
day.  The day must exist in the calendar.  Everything else (slashes, dotted European dates,
times, full month names, empty text, impossible days) parses to NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

YMD_PATTERN = r"^\s*(\d{4})-(\d{1,2}|[A-Za-z]{3})-(\d{1,2})\s*$"
_TRIMMED_YMD = r"^\d{4}-(\d{1,2}|[A-Za-z]{3})-\d{1,2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd_timestamp(text) -> Column:
    """Midnight (``timestamp_ntz``) of a year-month-day text, NULL when it is not a real day.

    Per value: one trim, one validating match and one split -- the parts are then numbers
    handed to ``try_make_timestamp_ntz``, which rejects impossible days.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    parts = F.split(trimmed, "-", 3)
    month_text = F.get(parts, 1)
    month = F.coalesce(
        month_text.try_cast("int"),
        F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(month_text)).cast("int"),
    )
    stamp = F.try_make_timestamp_ntz(
        F.get(parts, 0).try_cast("int"), month, F.get(parts, 2).try_cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return F.when(trimmed.rlike(_TRIMMED_YMD), stamp)


def parse_ymd_date(text) -> Column:
    """``DateType`` value of :func:`parse_ymd_timestamp`."""
    return parse_ymd_timestamp(text).cast("date")


def file_day(file_name) -> Column:
    """The ``yyyy-MM-dd`` folder of a landed file name such as ``sales/2022-08-01/x.csv``."""
    day = F.regexp_extract(_col(file_name), r"(?:^|/)(\d{4}-\d{2}-\d{2})/", 1)
    return F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")


def date_partition_columns(day) -> list[Column]:
    """Zero-padded ``year``, ``month``, ``day`` strings of a date, for ``year=/month=/day=`` folders."""
    day = _col(day)
    return [
        F.date_format(day, "yyyy").alias("year"),
        F.date_format(day, "MM").alias("month"),
        F.date_format(day, "dd").alias("day"),
    ]


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
