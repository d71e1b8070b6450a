"""Price validation and conversion for the till-typed ``Price`` text of bronze sales.

A price is valid when, ignoring case and outer white space, it is an optional sign followed by
digits with an optional fraction (or a bare fraction) and an optional exponent, or ``inf``,
``infinity`` or ``nan``.  Currency marks, thousands separators and words make it invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID_PRICE_PATTERN = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_price(text) -> Column:
    """True for a valid price text; NULL text is not valid (the expression yields false)."""
    text = _col(text)
    return F.coalesce(text.rlike(VALID_PRICE_PATTERN), F.lit(False))


def parse_price(text, validated: bool = False) -> Column:
    """Double value of a valid price text (NaN and infinities included), NULL otherwise.

    With ``validated`` the caller has already kept only valid texts, and the check is skipped.
    """
    text = _col(text)
    core = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    value = (
        F.when(core.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(core.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(core.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .otherwise(core.try_cast("double"))
    )
    return value if validated else F.when(is_valid_price(text), value)


def price_problem(text) -> Column:
    """Why a price text is rejected: ``missing`` (NULL or blank), ``unreadable``, or NULL when valid."""
    text = _col(text)
    blank = text.isNull() | (F.regexp_replace(text, r"\s", "") == "")
    return F.when(blank, F.lit("missing")).when(~is_valid_price(text), F.lit("unreadable"))


def finite_or_null(value) -> Column:
    """The value when it is a finite double, else NULL (so sums leave out NaN and infinities)."""
    value = _col(value)
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
