"""Text checks and decoding used before any parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_SPACE_CLASS = r"[ \t\n\r\f\x0B]"
NOT_ASCII_SPACE = r"[^ \t\n\r\f\x0B]"


def utf8_text(binary: Column) -> Column:
    """Decode UTF-8 bytes; each maximal invalid byte sequence becomes one U+FFFD.

    ``decode`` raises on malformed input in ANSI mode, so the bytes are reinterpreted as a string
    and repaired with ``make_valid_utf8``, which is a pure JVM expression.
    """
    return F.make_valid_utf8(binary.cast("string"))


def has_content(text: Column) -> Column:
    """True when the text holds a character other than ASCII white space (null stays false)."""
    return F.coalesce(text.rlike(NOT_ASCII_SPACE), F.lit(False))


def is_blank(text: Column) -> Column:
    """True for null, empty or ASCII-white-space-only text."""
    return ~has_content(text)


def materialize(df, **columns: Column):
    """Add columns computed exactly once per row.

    Catalyst copies an aliased expression into every filter pushed below its projection, so an
    expensive regex or JSON parse could run several times per row.  The values are computed in a
    projection (with common-subexpression elimination) and then passed through a one-row
    ``inline`` generator; filters on them stay above the generator.
    """
    hidden = {f"__m_{name}": expr for name, expr in columns.items()}
    computed = df.select("*", *[expr.alias(key) for key, expr in hidden.items()])
    struct = F.struct(*[F.col(key).alias(name) for key, name in zip(hidden, columns)])
    return computed.select(*[F.col(c) for c in df.columns], F.inline(F.array(struct)))
