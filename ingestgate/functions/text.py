"""Binary/text conversion of record keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FALLBACK_KEY = '"no bundle id"'


def utf8_text(col: Column | str) -> Column:
    """Bytes decoded as UTF-8, byte for byte; invalid sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space (U+2000-U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(text, F.lit(UNICODE_SPACE))


def is_unicode_blank(text: Column) -> Column:
    """Empty or only Unicode white space (tabs and line breaks included)."""
    return strip_unicode_space(text) == F.lit("")


def key_kind(key: Column, key_text: Column) -> Column:
    """Kind of partition key a record carries: null_key, fallback, null_literal, string or other."""
    return (
        F.when(key.isNull(), "null_key")
        .when(key_text == FALLBACK_KEY, "fallback")
        .when(key_text == "null", "null_literal")
        .when(key_text.startswith('"'), "string")
        .otherwise("other")
    )
