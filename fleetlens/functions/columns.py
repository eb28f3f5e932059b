"""Scalar column expressions: lenient numbers, white space, NaN and null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Anything else (thousands separators,
# 'NaN', 'inf', Java suffixes such as '1d', hex floats) is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters that count as white space when stripping text: the Unicode
# white space set, including no-break spaces and the ASCII separators.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002"
              "\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f"
              "\u205f\u3000")

# A plain decimal number, white space around it allowed; group 1 is the number. One
# match costs much less than stripping each text first.
PADDED_DECIMAL_PATTERN = f"^[{WHITESPACE}]*({DECIMAL_PATTERN[1:-1]})[{WHITESPACE}]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_decimal_text(c: str | Column) -> Column:
    """True when the text (already stripped) is a plain decimal number."""
    return _col(c).rlike(DECIMAL_PATTERN)


def decimal_number(c: str | Column, strip: bool = True) -> Column:
    """Lenient number: the double value of a plain decimal text, else null.

    White space around the number is ignored if ``strip`` is set. A text that is
    not a plain decimal number extracts as '' and casts to null; infinite results
    (overflowing exponents) also become null.
    """
    text = (F.regexp_extract(_col(c), PADDED_DECIMAL_PATTERN, 1) if strip
            else F.regexp_extract(_col(c), DECIMAL_PATTERN, 0))
    value = text.try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def decimal_numbers(texts: Column) -> Column:
    """``decimal_number`` of each text of an array; every text is parsed once."""
    parsed = F.transform(texts, lambda t: F.regexp_extract(
        t, PADDED_DECIMAL_PATTERN, 1).try_cast("double"))
    return F.transform(parsed, lambda v: F.when(F.abs(v) < F.lit(float("inf")), v))


def nan_to_null(c: str | Column) -> Column:
    """Replace floating NaN by null (Spark treats NaN as a large number)."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def text_nan_to_null(c: str | Column) -> Column:
    """The text 'nan' (a stored missing value) as null."""
    col = _col(c)
    return F.when(col != F.lit("nan"), col)


def positive(c: str | Column) -> Column:
    """``c > 0`` that is false for NaN and null for null."""
    col = _col(c)
    return (col > 0) & ~F.isnan(col)
