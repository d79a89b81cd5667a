"""Date helpers: mixed-format contract dates, month keys and cutoffs.

Timestamps are zone-less (``timestamp_ntz``) throughout, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes after trimming, each with the rewrite that turns it into
# ``yyyy-M-d[ time]`` for a single cast: eight digits yyyyMMdd; year first
# with '-', '.' or '/' and an optional time of day; month first M/d/yyyy.
_COMPACT = r"^(\d{4})(\d{2})(\d{2})$"
_YEAR_FIRST = r"^(\d{4})[-./](\d{1,2})[-./](\d{1,2})((?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d{1,6})?)?)?)$"
_MONTH_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_REWRITES = (
    (_COMPACT, "$1-$2-$3"),
    (_YEAR_FIRST, "$1-$2-$3$4"),
    (_MONTH_FIRST, "$3-$1-$2"),
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz(value: str | dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal (a date means its midnight)."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def parse_contract_date(raw: Column | str) -> Column:
    """Parse a contract date typed in one of the export's mixed formats.

    After trimming spaces: ``yyyyMMdd``; ``yyyy-M-d``, ``yyyy.M.d`` or
    ``yyyy/M/d`` with an optional time of day; or ``M/d/yyyy``.  Dates without
    a time are midnight.  Anything else (six digits, ``nan``, blanks, words,
    impossible dates, null) becomes null instead of failing the job.

    The text is matched against the accepted shapes, rewritten to
    ``yyyy-M-d[ time]`` and cast once; the cast rejects impossible dates.
    """
    s = F.trim(_c(raw))
    normalized = None
    for pattern, replacement in _REWRITES:
        rewritten = F.regexp_replace(s, pattern, replacement)
        normalized = (
            F.when(s.rlike(pattern), rewritten) if normalized is None else normalized.when(s.rlike(pattern), rewritten)
        )
    return normalized.try_cast("timestamp_ntz")


def month_key(ts: Column | str) -> Column:
    """``yyyyMM`` text of a timestamp; null stays null."""
    return F.date_format(_c(ts), "yyyyMM")


def grace_cutoff(start: dt.date, days: int) -> Column:
    """Midnight ``days`` days after ``start``, as a zone-less timestamp."""
    return ntz(start + dt.timedelta(days=days))
