"""What tells the rows of a document table apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(id_col: str, text_col: str) -> Column:
    """Id and a hash of the text, so that a decision on one text spares others with the same id."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("version"))
