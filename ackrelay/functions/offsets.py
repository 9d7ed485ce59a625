"""Parsing device offset strings such as ``UTC+05:30`` into signed seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest absolute offset accepted, in seconds (18 hours).
MAX_OFFSET_S = 18 * 3600
_DIGITS = r"^[0-9]+\z"


def offset_seconds(text: Column, iso_sign: bool = False) -> Column:
    """Signed offset seconds of an offset string, or null when unusable.

    The text is split at every '+', '-' and ':'; the second and third pieces must be
    ASCII digit strings (hours and minutes) and later pieces are ignored. With the
    device rule (default) the sign is positive only when the text starts with
    exactly 'UTC+', so '+05:30' and 'GMT+05:30' are west of UTC. With
    ``iso_sign=True`` the first '+' or '-' gives the sign. Offsets beyond 18 hours
    are null.
    """
    parts = F.split(text, "[+\\-:]", -1)
    hours = F.try_element_at(parts, F.lit(2))
    minutes = F.try_element_at(parts, F.lit(3))
    well_formed = hours.rlike(_DIGITS) & minutes.rlike(_DIGITS)
    total = F.try_add(F.try_multiply(hours.try_cast("long"), F.lit(3600)),
                      F.try_multiply(minutes.try_cast("long"), F.lit(60)))
    if iso_sign:
        positive = F.regexp_extract(text, "[+-]", 0) == "+"
    else:
        positive = text.startswith("UTC+")
    signed = F.when(positive, total).otherwise(-total)
    return F.when(well_formed & (total <= MAX_OFFSET_S), signed.cast("int"))
