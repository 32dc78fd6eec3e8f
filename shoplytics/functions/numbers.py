"""Lenient reading of numbers exported as text.

Exports carry numbers in the spelling of Java's ``Double.parseDouble``: padding,
a trailing type letter (``2.5f``, ``1d``), hexadecimal literals (``0x1p3``),
``NaN`` and ``Infinity``.  Spark's own cast accepts more (``nan``, ``inf``), so
the text is first matched against the Java grammar and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import as_col

_DEC = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_HEX = r"0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
# Java floating-point literal: optional sign, then NaN, Infinity, or a decimal or
# hexadecimal number with an optional f/F/d/D suffix.
JAVA_DOUBLE = rf"[+-]?(?:NaN|Infinity|(?:{_DEC}|{_HEX})[fFdD]?)"
# Java trims every character up to U+0020 from both ends before parsing.
_PADDED = rf"^[\x00-\x20]*({JAVA_DOUBLE})[\x00-\x20]*\z"

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def parse_java_double(c: "str | Column") -> Column:
    """The double a text spells in Java syntax, or NULL when it is not a number."""
    core = F.regexp_extract(as_col(c), _PADDED, 1)
    # A trailing type letter is not part of the value Spark casts.
    core = F.regexp_replace(core, r"[fFdD]$", "")
    return F.when(core != "", core.try_cast("double"))


def coerce_double(c: "str | Column", default: float = 0.0) -> Column:
    """Text to double; text that is not a number, and NULL, give ``default``."""
    return F.coalesce(parse_java_double(c), F.lit(float(default)))


def coerce_int(c: "str | Column", default: int = 0) -> Column:
    """Text to a 32-bit integer: truncate toward zero, saturate, NaN gives 0.

    NULL is tested before clamping, because ``least``/``greatest`` skip NULLs.
    """
    d = parse_java_double(c)
    clamped = F.greatest(F.least(d, F.lit(float(INT32_MAX))), F.lit(float(INT32_MIN)))
    return (F.when(d.isNull(), F.lit(int(default)))
            .when(F.isnan(d), F.lit(0))
            .otherwise(clamped.cast("int")))


def is_finite_decimal_text(c: "str | Column") -> Column:
    """True for text that is a finite plain decimal number (sign, digits, point,
    exponent, surrounding white space); used by strict feature reading."""
    return as_col(c).rlike(r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z")
