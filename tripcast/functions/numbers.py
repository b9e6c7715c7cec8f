"""Strict reading of numbers that arrive as JSON text.

A request field is taken as the text of its JSON value: a number token or the
contents of a string. Only plain decimal notation is accepted (optional sign,
digits, optional fraction, optional exponent, surrounding spaces); words,
booleans, ``null``, objects and spellings of infinity or NaN are not numbers.

Reading happens in two steps, :func:`number_from_text` and then
:func:`finite_double` or :func:`int32`, so a caller can compute the first step
once in its own projection and test the result several times without
repeating the pattern match.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def finite(value: Column) -> Column:
    """True when a double is neither null, NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def number_from_text(text: Column) -> Column:
    """The double written in plain decimal notation in ``text``, else null (may be infinite)."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def finite_double(value: Column) -> Column:
    """``value`` if finite, else null."""
    return F.when(finite(value), value)


def int32(value: Column) -> Column:
    """``value`` as an int if it is a whole number within the signed 32-bit range, else null."""
    return F.when(value.between(INT32_MIN, INT32_MAX) & (value == F.floor(value)), value.cast("int"))


def parse_double(text: Column) -> Column:
    """The finite double written in ``text``, else null."""
    return finite_double(number_from_text(text))


def parse_int(text: Column) -> Column:
    """The whole number written in ``text`` if it fits a signed 32-bit int (10, 10.0, 1e1), else null."""
    return int32(number_from_text(text))


def number_array(values: Iterable, element_type: str) -> Column:
    """An array of fixed numbers as one text literal; thousands of single literals would slow planning."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{element_type}>")
