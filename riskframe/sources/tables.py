"""Reading the raw credit tables with their declared schemas.

Parquet is the interchange format between jobs; ``csv_scan`` and
``csv_sink`` cover the headed CSV files the source extracts arrive as.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from riskframe.functions.columns import col
from riskframe.sources.schemas import DECLARED


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(DECLARED[name])


def validate_schema(df: DataFrame, expected: StructType, name: str) -> None:
    """Fail when names, order or types differ from ``expected`` (nullability is ignored)."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(f"{name}: schema differs; missing {missing}, unexpected {extra}")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Store floating NaN as SQL null, so every aggregate treats it as missing."""
    fields = df.schema.fields
    if not any(isinstance(f.dataType, (DoubleType, FloatType)) for f in fields):
        return df
    # One SQL projection string per column keeps plan construction to a single call.
    exprs = [f"nanvl(`{f.name}`, CAST(NULL AS {f.dataType.simpleString()})) AS `{f.name}`"
             if isinstance(f.dataType, (DoubleType, FloatType)) else f"`{f.name}`" for f in fields]
    return df.selectExpr(*exprs)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read table ``name`` under ``root`` (a folder of ``<name>.parquet``).

    Tables with a declared schema are checked against it; NaN becomes null.
    Column pruning and filters still reach the Parquet scan, since the NaN
    rewrite is a plain projection.
    """
    df = spark.read.parquet(table_path(root, name))
    if name in DECLARED and validate:
        validate_schema(df, declared_schema(name), name)
    return nan_to_null(df)


def applicants(spark: SparkSession, root: str) -> DataFrame:
    """Training and test applicants stacked by name; TARGET is null for test rows."""
    train = load(spark, root, "application_train")
    test = load(spark, root, "application_test")
    return train.unionByName(test, allowMissingColumns=True)


def find_files(spark: SparkSession, roots: list[str], name: str) -> list[str]:
    """Where ``name``, a file or a folder of part files, lies in the first of ``roots`` that holds it.

    Subfolders are searched and missing roots skipped. Of several copies the
    first by path is taken; a name with ``*`` stands for every file it matches.
    """
    pattern = re.escape(name).replace(r"\*", "[^/]*")
    place = F.regexp_extract("path", rf"^(.*/{pattern})(/.*)?$", 1).alias("place")
    for root in roots:
        try:
            # Only paths are asked for, so no file is opened.
            files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        found = sorted(row["place"] for row in files.select(place).where("place != ''").distinct().collect())
        if found:
            return found if "*" in name else found[:1]
    raise FileNotFoundError(f"{name} not found under {roots}")


def csv_scan(spark: SparkSession, roots: list[str], name: str, schema: StructType | None = None,
             encoding: str = "UTF-8", columns: list[str] | None = None) -> DataFrame:
    """Read the headed CSV ``name`` from the first root that holds it, searching subfolders.

    Quoted text may hold line breaks. Empty fields are null. Types are inferred
    unless a schema is given; then reading fails where a header differs from it.
    A name found under no root is an error.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("encoding", encoding))
    reader = reader.schema(schema).option("enforceSchema", False) if schema else reader.option("inferSchema", True)
    df = nan_to_null(reader.csv(find_files(spark, roots, name)))
    df = df.select(*(F.nullif(col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType)
                     else col(f.name) for f in df.schema))
    return df.select(*columns) if columns else df


def csv_sink(df: DataFrame, path: str, encoding: str = "UTF-8") -> str:
    """Write ``df`` as headed CSV files under ``path`` (no index column); returns the path.

    Nulls and empty text become empty fields; other text is kept as it is.
    """
    (df.write.mode("errorifexists").option("header", True).option("escape", '"').option("encoding", encoding)
       .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
