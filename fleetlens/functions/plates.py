"""Licence plate cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.rules import PLATE_TOKENS_SHORT


def clean_plate(plate: Column | str, tokens: Sequence[str] = PLATE_TOKENS_SHORT) -> Column:
    """Remove one status note from a plate.

    The first token of ``tokens`` that occurs in the plate is removed
    everywhere in it; nothing else changes, so a second, different note stays.
    A plate without any token is returned as is and null stays null.  Tokens
    match as exact substrings (no regular expressions).
    """
    if not tokens:
        raise ValueError("clean_plate needs at least one token")
    p = F.col(plate) if isinstance(plate, str) else plate
    expr = None
    for token in tokens:
        found = p.contains(F.lit(token))
        stripped = F.replace(p, F.lit(token), F.lit(""))
        expr = F.when(found, stripped) if expr is None else expr.when(found, stripped)
    return expr.otherwise(p)
