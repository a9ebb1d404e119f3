"""Column expressions shared by the operators (all built from Spark's own functions)."""

from goldmeld.functions.text import ascii_lower, cleanse_text, key_text
from goldmeld.functions.conform import parse_bool, parse_decimal, parse_int, parse_short_date
from goldmeld.functions.validity import EMAIL_PATTERN, PHONE_PATTERN, email_is_valid, phone_is_valid
from goldmeld.functions.trigrams import trigram_set

__all__ = [
    "ascii_lower",
    "cleanse_text",
    "key_text",
    "parse_bool",
    "parse_decimal",
    "parse_int",
    "parse_short_date",
    "EMAIL_PATTERN",
    "PHONE_PATTERN",
    "email_is_valid",
    "phone_is_valid",
    "trigram_set",
]
