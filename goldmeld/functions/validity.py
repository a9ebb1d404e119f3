"""Contact-data validity tests used by survivorship and data-quality reports."""

from __future__ import annotations

from pyspark.sql import Column

# E-mail shape accepted by the survivorship rule, matched ignoring case: local
# part, @, domain, a final dot and two or more letters.  The last class also
# admits a literal '|', as the rule always has.  Anchored with \z so that a
# trailing line feed does not pass.
EMAIL_PATTERN = r"(?i)^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\z"

# E.164 shape: optional '+', a first digit 1-9, 2 to 15 digits in all, nothing else.
PHONE_PATTERN = r"^\+?[1-9][0-9]{1,14}\z"


def email_is_valid(col: Column) -> Column:
    """True when the whole value has the accepted e-mail shape; NULL for NULL."""
    return col.rlike(EMAIL_PATTERN)


def phone_is_valid(col: Column) -> Column:
    """True when the whole value has the E.164 shape; NULL for NULL."""
    return col.rlike(PHONE_PATTERN)
