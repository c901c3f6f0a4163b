"""Wide-to-long reshaping with explicit (column_name, value) pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, columns, keep=(), value_type: str = "double",
         name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """One row per input row and listed column: ``keep`` columns, column name, value cast to ``value_type``."""
    columns = list(columns)
    # A map from names to values explodes into far smaller generated code than an
    # array of structs, which matters for tables with a hundred columns or more.
    pairs = F.map_from_arrays(F.array(*[F.lit(c) for c in columns]),
                              F.array(*[F.col(f"`{c}`").cast(value_type) for c in columns]))
    return df.select(*[F.col(f"`{k}`") for k in keep], F.explode(pairs).alias(name_col, value_col))
