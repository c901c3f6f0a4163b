"""Validated ingestion of the raw credit tables into clean Parquet copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskframe.functions.columns import col
from riskframe.sources.schemas import IDENTIFYING_KEY
from riskframe.sources.tables import csv_scan, declared_schema, load


def ingest_counts(df: DataFrame, name: str, key: str) -> DataFrame:
    """rows_read, null_key_rows, repeated_rows (rows minus distinct rows) and rows_written, in one shuffle."""
    grouped = df.groupBy(*[col(c) for c in df.columns]).count()
    agg = grouped.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows_read"),
                      F.coalesce(F.sum(F.when(col(key).isNull(), F.col("count"))), F.lit(0)).alias("null_key_rows"),
                      F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_rows"))
    return agg.select(F.lit(name).alias("table_name"), F.col("rows_read").cast("bigint"),
                      F.col("null_key_rows").cast("bigint"), F.col("repeated_rows").cast("bigint"),
                      (F.col("rows_read") - F.col("null_key_rows")).cast("bigint").alias("rows_written"))


def raw_ingest(spark: SparkSession, root: str, out: str, tables=None) -> DataFrame:
    """Validate each table against its declared schema and write clean copies under ``out``.

    Rows with a null identifying key go to ``out/quarantine/<table>``; the
    rest, NaN stored as null and repeats kept, to ``out/clean/<table>``. Each
    folder is replaced as a whole, so a rerun after a stop leaves exactly one
    copy. Returns the per-table counts, also written to ``out/report``.
    """
    tables = list(tables or IDENTIFYING_KEY)
    reports = []
    for name in tables:
        key = IDENTIFYING_KEY[name]
        df = load(spark, root, name, validate=True)
        df.where(col(key).isNotNull()).write.mode("overwrite").parquet(f"{out}/clean/{name}")
        df.where(col(key).isNull()).write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
        reports.append(ingest_counts(df, name, key))
    report = reduce(DataFrame.unionByName, reports)
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def csv_ingest(spark: SparkSession, roots: list[str], out: str, encodings: dict[str, str] | None = None) -> DataFrame:
    """Load the headed CSV extracts ``<table>.csv`` as typed tables in the new folder ``out``; profile every column.

    Each extract is looked for in ``roots`` in order. ``encodings`` names the
    tables that are not in UTF-8.
    """
    profiles = []
    for name in IDENTIFYING_KEY:
        typed = csv_scan(spark, roots, f"{name}.csv", declared_schema(name), (encodings or {}).get(name, "UTF-8"))
        typed.write.parquet(f"{out}/{name}")
        profiles.append(column_extent(spark.read.parquet(f"{out}/{name}"), name))
    return reduce(DataFrame.unionByName, profiles)


def column_extent(df: DataFrame, name: str, block: int = 40) -> DataFrame:
    """Per column of table ``name``: type, rows, values, the range of numbers and the total length of text.

    Columns are taken ``block`` at a time, which keeps the generated code small for wide tables.
    """
    def extent(field) -> Column:
        values, text = col(field.name), isinstance(field.dataType, StringType)
        low, high = (F.lit(None), F.lit(None)) if text else (F.min(values), F.max(values))
        length = F.coalesce(F.sum(F.char_length(values)), F.lit(0)) if text else F.lit(None)
        return F.struct(F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
                        F.count("*").alias("row_count"), F.count(values).alias("filled"), low.cast("double").alias("lowest"),
                        high.cast("double").alias("highest"), length.cast("long").alias("characters"))

    blocks = [df.agg(F.array(*map(extent, df.schema.fields[at:at + block])).alias("columns"))
              for at in range(0, len(df.columns), block)]
    return reduce(DataFrame.union, blocks).select(F.lit(name).alias("table_name"), F.inline("columns"))
