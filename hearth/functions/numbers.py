"""Lenient number parsing, as a CSV landing read with type inference does it.

All expressions are built-in Spark functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values a CSV landing read treats as missing (the default NA strings of
# the pandas CSV reader), compared exactly: case-sensitive and untrimmed.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A number: optional sign, then digits with an optional fraction and an
# optional exponent, or inf / infinity in any case.  Applied after trimming
# outer spaces.  Java's \d matches ASCII digits only, so '1_000', '1,000',
# '0x10', '12d' and '7f' do not parse.
NUMBER_PATTERN = (
    r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:inf(?:inity)?))\z"
)

# A whole number written plainly: optional sign and digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True for null or a missing token (exact text)."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_number_text(c: Column | str) -> Column:
    """True when the text, trimmed of outer spaces, is a number."""
    return F.coalesce(F.trim(_col(c)).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """Text to double; anything that is not a number (tokens included) is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """Double with NaN turned into null."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def to_number(c: Column | str, data_type: T.DataType) -> Column:
    """Any column as a number with NaN as null.

    Text is parsed to double; floating columns lose NaN; integer columns are
    returned as they are, so their type does not depend on the values.
    """
    if isinstance(data_type, T.StringType):
        return parse_number(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return nan_to_null(_col(c).cast("double"))
    if isinstance(data_type, T.DecimalType):
        return _col(c).cast("double")
    return _col(c)
