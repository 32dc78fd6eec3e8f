"""Page-type ids exported as text, read as integers.

A type reads as an integer when, after trimming spaces, it is an optional sign
and ASCII digits, optionally followed by a point and digits that are dropped
(``16.0`` and ``0016`` read as 16, ``+221`` as 221).  Anything else, NULL, or a
value beyond 32 bits is NULL, like a lenient warehouse cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import as_col

INTEGER_TEXT = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *\z"


def page_type_int(c: "str | Column") -> Column:
    # Only a matched digit group is cast: a failed cast is far slower than the
    # regular expression, and blank types are the common case.
    digits = F.regexp_extract(as_col(c), INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("int"))
