"""Decimal-comma measures as delivered: ``1,5``, ``1,250E+01``, ``NA`` ...

The rule: trim white space; empty text or a missing-value token is missing
(null); otherwise commas become points and the text must be a plain number
(optional sign, at least one digit, at most one point, optional exponent).
Values are exact ``decimal(24,6)``, rounded half-up; more than 18 integer
digits gives null. Anything else is unparseable: strict mode fails the job,
lenient mode gives null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(24,6)"

# Texts that mean "no value" in the delivered files.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# A plain number once commas are points: sign, digits with at most one point, exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space trimmed from both ends: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Trim spaces, tabs and line breaks at both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def measure_state(c: str | Column, missing_tokens=MISSING_TOKENS) -> Column:
    """Classify a measure text as 'null', 'missing', 'unparseable' or 'parsed'."""
    text = strip_space(c)
    number = F.translate(text, ",", ".")
    return (F.when(_col(c).isNull(), F.lit("null"))
             .when((text == "") | text.isin(*missing_tokens), F.lit("missing"))
             .when(number.rlike(NUMBER_PATTERN), F.lit("parsed"))
             .otherwise(F.lit("unparseable")))


def parse_decimal_comma(c: str | Column, strict: bool = False,
                        missing_tokens=MISSING_TOKENS) -> Column:
    """Parse decimal-comma text to ``decimal(24,6)``.

    Lenient (default): missing tokens and unparseable text give null.
    Strict: unparseable text raises an error that fails the job, while
    empty text and ``missing_tokens`` give null.
    """
    text = strip_space(c)
    number = F.translate(text, ",", ".")
    readable = number.rlike(NUMBER_PATTERN)
    # The default tokens and empty text never match the number pattern; a token
    # that does (a sentinel such as -999) must be ruled out explicitly.
    numeric_tokens = [t for t in missing_tokens
                      if re.fullmatch(NUMBER_PATTERN, t.strip(WHITE_SPACE).replace(",", "."))]
    if numeric_tokens:
        readable = readable & ~text.isin(*numeric_tokens)
    value = F.when(readable, number.try_cast(MEASURE_TYPE))
    if strict:
        missing = (text == "") | text.isin(*missing_tokens)
        return (F.when(text.isNull() | missing, F.lit(None).cast(MEASURE_TYPE))
                 .when(number.rlike(NUMBER_PATTERN), number.try_cast(MEASURE_TYPE))
                 .otherwise(F.raise_error(F.concat(F.lit("unparseable decimal-comma value: "),
                                                   text)).cast(MEASURE_TYPE)))
    return value.cast(MEASURE_TYPE)


def is_unparseable(c: str | Column, missing_tokens=MISSING_TOKENS) -> Column:
    """True for present, non-missing text that is not a number (null input gives false)."""
    return F.coalesce(measure_state(c, missing_tokens) == "unparseable", F.lit(False))
