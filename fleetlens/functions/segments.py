"""Customer names: placeholder for unassigned vehicles and segment rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.rules import (
    INTERNAL_KEYWORDS,
    PLACEHOLDER_COMPANY,
    SEGMENT_EXTERNAL,
    SEGMENT_INTERNAL,
    SEGMENT_TEMPORARY,
    TEMPORARY_KEYWORDS,
    TEMPORARY_NAMES,
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def default_company(company: Column | str, placeholder: str = PLACEHOLDER_COMPANY) -> Column:
    """Replace a null or ``-`` company with ``placeholder``."""
    c = _c(company)
    return F.when(c.isNull() | (c == F.lit("-")), F.lit(placeholder)).otherwise(c)


def _contains_any(c: Column, words: Sequence[str]) -> Column:
    return reduce(or_, [c.contains(F.lit(w)) for w in words]) if words else F.lit(False)


def customer_segment(
    company: Column | str,
    internal_keywords: Sequence[str] = INTERNAL_KEYWORDS,
    temporary_keywords: Sequence[str] = TEMPORARY_KEYWORDS,
    temporary_names: Sequence[str] = TEMPORARY_NAMES,
) -> Column:
    """Classify a customer name as internal, temporary or external.

    Rules are tried in order and the first match wins: a name containing an
    internal keyword is internal; one containing a temporary keyword, or equal
    to a temporary name, is temporary; anything else, null included, is
    external.  Tests are case-sensitive and count spaces.
    """
    c = _c(company)
    temporary = _contains_any(c, temporary_keywords)
    if temporary_names:
        temporary = temporary | c.isin(*temporary_names)
    return (
        F.when(_contains_any(c, internal_keywords), F.lit(SEGMENT_INTERNAL))
        .when(temporary, F.lit(SEGMENT_TEMPORARY))
        .otherwise(F.lit(SEGMENT_EXTERNAL))
    )
