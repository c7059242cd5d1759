"""State and region values: canonical forms and the report's LIKE test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.measures import strip_space

# The five geographic regions of Brazil, as the reports spell them.
REGIONS = ("Norte", "Nordeste", "Centro-Oeste", "Sudeste", "Sul")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only; other characters stay as they are."""
    return F.translate(_col(c), _UPPER, _LOWER)


def ascii_equals_ignore_case(c: str | Column, value: str) -> Column:
    """A wildcard-free SQL ``LIKE``: equal when ASCII letters ignore case, nothing trimmed."""
    return ascii_lower(c) == value.translate(str.maketrans(_UPPER, _LOWER))


def canonical_state(c: str | Column) -> Column:
    """State code trimmed and upper-cased."""
    return F.upper(strip_space(c))


def canonical_region(c: str | Column) -> Column:
    """The region name the trimmed value spells, ignoring case; null otherwise."""
    key = F.lower(strip_space(c))
    out = F.when(key == REGIONS[0].lower(), F.lit(REGIONS[0]))
    for name in REGIONS[1:]:
        out = out.when(key == name.lower(), F.lit(name))
    return out
