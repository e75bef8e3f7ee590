"""Row text and row hashes.

The weather history keys each version by the MD5 of a composite-row text:
fields joined by commas inside parentheses, NULL written as nothing, and a
field quoted when it is empty or holds whitespace, a comma, a parenthesis, a
quote or a backslash (quotes and backslashes doubled inside the quotes).
Booleans are written ``t`` / ``f``; timestamps as ``yyyy-MM-dd HH:mm:ss`` with
a fraction only when nonzero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NEEDS_QUOTES = r'[\s,()"\\]'


def field_text(col: Column, dtype: T.DataType, suffix: str = "") -> Column:
    """Text of one value as it appears inside a composite row, NULL kept."""
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("t")).when(~col, F.lit("f"))
    text = col.cast("string")
    if suffix:
        text = F.concat(text, F.lit(suffix))
    return text


def quote_field(text: Column) -> Column:
    """Quote a field's text where a composite row would; NULL becomes ''."""
    escaped = F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), '"', '""')
    return (
        F.when(text.isNull(), F.lit(""))
        .when((text == "") | text.rlike(_NEEDS_QUOTES), F.concat(F.lit('"'), escaped, F.lit('"')))
        .otherwise(text)
    )


def row_text(fields: list[Column]) -> Column:
    """Composite-row text of already rendered field texts."""
    return F.concat(F.lit("("), F.concat_ws(",", *[quote_field(f) for f in fields]), F.lit(")"))


def row_md5(fields: list[Column]) -> Column:
    """Lowercase hex MD5 of the composite-row text (UTF-8)."""
    return F.md5(row_text(fields))
