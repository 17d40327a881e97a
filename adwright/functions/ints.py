"""Strict text-to-integer parsing.

Spark's casts are lenient (``try_cast(' 12' AS INT)`` is 12), while the ad
and listing sources accept only plain decimal digits. These helpers check
the text with a regular expression first and the 32-bit range after.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1

_SIGNED = re.compile(r"[+-]?[0-9]+")


def digits_to_int(col: Column, allow_minus: bool = False) -> Column:
    """Integer value of ASCII decimal digits within 32-bit range, else null.

    Leading zeros are allowed; signs only with ``allow_minus`` (one leading
    minus). Blank, spaced, fractional or grouped text gives null.
    """
    pattern = r"^-?[0-9]+\z" if allow_minus else r"^[0-9]+\z"
    digits = F.regexp_replace(col, r"^(-?)0+(?=[0-9])", "$1")
    as_long = F.when(col.rlike(pattern) & (F.length(digits) <= 11), digits).try_cast("bigint")
    return F.when(as_long.between(INT32_MIN, INT32_MAX), as_long.cast("int"))


def parse_int_text(value) -> int | None:
    """Python-side parse of a bound given as text or a JSON integer.

    Returns None when the value is not a plain integer (``' 50'``, ``'5e1'``,
    a fraction or a boolean).
    """
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, str) and _SIGNED.fullmatch(value):
        number = int(value)
        if INT32_MIN <= number <= INT32_MAX:
            return number
    return None
