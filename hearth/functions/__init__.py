"""Column expressions shared by operators."""

from hearth.functions.numbers import (
    MISSING_TOKENS,
    is_missing,
    is_number_text,
    nan_to_null,
    parse_number,
    to_number,
)
from hearth.functions.text import canonical_label, nfc

__all__ = [
    "MISSING_TOKENS",
    "canonical_label",
    "is_missing",
    "is_number_text",
    "nan_to_null",
    "nfc",
    "parse_number",
    "to_number",
]
