"""Text normalisation for fixed-width and hand-typed text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rtrim(col: str | Column) -> Column:
    """Remove trailing blanks; the stored fixed-width text is padded with them."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col)


def rtrim_text_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Right-trim every string column of ``df`` (or only ``columns``), in place."""
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: F.rtrim(F.col(name)) for name in names})


def request_kind(col: str | Column = "kind") -> Column:
    """A request kind as the queue means it: blanks trimmed, upper case."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
