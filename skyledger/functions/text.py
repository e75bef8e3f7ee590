"""Text validation and delimited-line splitting.

Landing data arrives as text.  These expressions decide whether a field fits
its declared type and split quoted, delimited lines into fields, all with
built-in regular expressions evaluated on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optionally signed integer, as year and month fields must be.
SIGNED_INT = r"^[+-]?[0-9]+\z"
# A plain decimal number with '.' as the point: no exponent, no spaces.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Numeric input a typed column accepts: surrounding spaces, sign, point, exponent.
NUMERIC_INPUT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
INTEGER_INPUT = r"^\s*[+-]?[0-9]+\s*\z"


def fits_type(text: Column, dtype: T.DataType) -> Column:
    """True where the text is NULL or is accepted by a column of ``dtype``.

    Decimals must fit their precision after rounding to their scale;
    integers must be whole and within range.
    """
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        ok = text.rlike(INTEGER_INPUT) & F.trim(text).try_cast(dtype).isNotNull()
    elif isinstance(dtype, (T.DecimalType, T.DoubleType)):
        ok = text.rlike(NUMERIC_INPUT) & F.trim(text).try_cast(dtype).isNotNull()
    else:
        ok = text.try_cast(dtype).isNotNull()
    return text.isNull() | ok


def typed(text: Column, dtype: T.DataType) -> Column:
    """Text cast to ``dtype``; NULL where :func:`fits_type` is false."""
    if isinstance(dtype, T.StringType):
        return text
    return F.trim(text).try_cast(dtype)


def _field_pattern(sep: str) -> str:
    s = re.escape(sep)
    # Possessive runs use no stack, however long a field or a line is.
    return f'"[^"]*+(?:""[^"]*+)*+"|[^{s}"]*+'


def well_formed(line: Column, sep: str = ";") -> Column:
    """True where every field is either plain or properly double-quoted."""
    f = _field_pattern(sep)
    return line.rlike(f"^(?:{f})(?:{re.escape(sep)}(?:{f}))*+$")


def split_quoted(line: Column, sep: str = ";") -> Column:
    """Split a delimited line into its raw fields, honouring double quotes.

    A separator inside quotes does not split.  Fields keep their quotes; use
    :func:`unquote` on each.  Only meaningful where :func:`well_formed` holds.
    """
    s = re.escape(sep)
    pattern = f"(?<=^|{s})(?:{_field_pattern(sep)})"
    return F.regexp_extract_all(line, F.lit(pattern), 0)


def unquote(field: Column) -> Column:
    """Value of one raw field: unquoted empty is NULL, ``""`` is empty text,
    and a doubled quote inside quotes stands for one quote."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"'))
        .when(field == "", F.lit(None).cast("string"))
        .otherwise(field)
    )
