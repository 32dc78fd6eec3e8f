"""Parsing ``key,value`` tokens out of message payloads.

A payload is split on runs of ASCII white space; tokens without a comma are
ignored.  The key is the text before the first comma (possibly empty), the
value the text between the first and second comma, accepted only as an
optional sign and ASCII digits within the 32-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import as_col

WHITESPACE_RUN = r"[ \t\n\r\x0B\f]+"
INT_TEXT = r"^[+-]?[0-9]+$"


def comma_tokens(value: "str | Column") -> Column:
    """Array of the comma-holding tokens of a payload, in order (empty for NULL)."""
    tokens = F.split(F.coalesce(as_col(value), F.lit("")), WHITESPACE_RUN)
    return F.filter(tokens, lambda t: F.instr(t, ",") > 0)


def token_key(token: "str | Column") -> Column:
    return F.substring_index(as_col(token), ",", 1)


def token_value_text(token: "str | Column") -> Column:
    return F.get(F.split(as_col(token), ",", -1), 1)


def token_value(token: "str | Column") -> Column:
    """The token's value as BIGINT, or NULL when it is not a 32-bit integer."""
    text = token_value_text(token)
    return F.when(text.rlike(INT_TEXT), text.try_cast("int")).cast("long")
