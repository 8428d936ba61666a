"""Row keys that the audits write as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_text(col: Column, dtype: T.DataType) -> Column:
    """One key part as text: dates as yyyy-MM-dd, NULL as NULL."""
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def row_key(parts: list[tuple[str, T.DataType]], null_as_empty: bool = False) -> Column:
    """Key values joined with '|' in the listed order.

    With ``null_as_empty`` a NULL part is written as empty text, so the key of a
    row with a missing key column is still readable; otherwise the key is NULL.
    """
    cols = [key_text(F.col(name), dtype) for name, dtype in parts]
    if null_as_empty:
        cols = [F.coalesce(c, F.lit("")) for c in cols]
        return F.concat_ws("|", *cols)
    return F.concat(*_interleave(cols, F.lit("|")))


def _interleave(cols: list[Column], sep: Column) -> list[Column]:
    out: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            out.append(sep)
        out.append(c)
    return out
