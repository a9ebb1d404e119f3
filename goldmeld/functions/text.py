"""Text cleansing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space collapsed by cleansing: space, tab, LF, CR, VT, FF.
_WHITESPACE_RUN = r"[ \t\n\r\x0B\f]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def cleanse_text(col: Column | str) -> Column:
    """Trim spaces (U+0020 only), collapse every ASCII white-space run to one space,
    and turn the empty string into NULL.

    Trimming comes first, so a leading tab survives as a leading space and a lone
    tab becomes a single space rather than NULL.  Case and Unicode are untouched.
    """
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.regexp_replace(F.trim(c), _WHITESPACE_RUN, " ")
    return F.nullif(collapsed, F.lit(""))


def ascii_lower(col: Column | str) -> Column:
    """Lower-case ASCII letters only, leaving every other code point as it is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, _UPPER, _LOWER)


# Separator used when several key components are shown as one text value.
KEY_SEPARATOR = "\u001f"


def key_text(*cols: Column) -> Column:
    """Join key components with U+001F; dates are rendered as yyyy-MM-dd."""
    return F.concat_ws(KEY_SEPARATOR, *[c.cast("string") for c in cols])
