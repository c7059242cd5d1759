"""Month text to month number, so months sort by calendar, not alphabetically."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.measures import strip_space

# Portuguese month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("jan", "fev", "mar", "abr", "mai", "jun",
                       "jul", "ago", "set", "out", "nov", "dez")


def month_number(c: str | Column) -> Column:
    """``'7'``, ``'07'``, ``' 7 '`` and ``'JUL'`` give 7; anything else gives null."""
    text = strip_space(F.col(c) if isinstance(c, str) else c)
    digits = F.regexp_extract(text, r"^0*([0-9]{1,2})$", 1)
    numeric = F.when(digits != "", digits.cast("int"))
    named = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(text))
    return (F.when(numeric.between(1, 12), numeric)
             .when(named > 0, named.cast("int"))
             .cast("int"))


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0, for calendar arithmetic across year ends."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + (m - 1)
