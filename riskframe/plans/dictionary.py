"""Readable descriptions for engineered features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import explain, fuzzy, relational
from riskframe import presets
from riskframe.operators.features import RATIO_NAMES, PolynomialFeatures
from riskframe.plans import history
from riskframe.sources.tables import load


def engineered_feature_names(spark: SparkSession, root: str) -> DataFrame:
    """Output column names of the roll-ups, polynomial terms and ratios, key excluded."""
    # Roll-up layouts come from the lazily planned jobs; no data is read to name them.
    names = []
    for job in (history.bureau_rollup, history.previous_rollup):
        names += [c for c in job(spark, root).columns if c != "SK_ID_CURR"]
    names += PolynomialFeatures(list(presets.POLYNOMIAL_INPUTS)).names() + list(RATIO_NAMES)
    return spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "name string")


def feature_description_match(spark: SparkSession, root: str) -> DataFrame:
    """Closest data-dictionary column for each engineered feature name, or none below 0.6."""
    return fuzzy.best_match(engineered_feature_names(spark, root), "name",
                            load(spark, root, "column_descriptions"), "Row", cutoff=0.6)


def describe_features(features_df: DataFrame, feature_col: str, descriptions: DataFrame) -> DataFrame:
    """Attach a description: the dictionary's own entry for the exact name, else that of its best match."""
    dictionary = relational.column_dictionary(descriptions)
    names = features_df.select(F.col(feature_col).alias("name")).distinct()
    matches = fuzzy.best_match(names, "name", descriptions, "Row", cutoff=0.6)
    exact = dictionary.select(F.col("Row").alias("name"), F.col("Description").alias("__exact"))
    via = dictionary.select(F.col("Row").alias("match"), F.col("Description").alias("__fuzzy"))
    resolved = (matches.join(exact, "name", "left").join(via, "match", "left")
                       .select(F.col("name").alias(feature_col),
                               F.coalesce("__exact", "__fuzzy").alias("description")))
    return features_df.join(resolved, feature_col, "left")


def reason_descriptions(long: DataFrame, key: str, descriptions: DataFrame, k: int = 10) -> DataFrame:
    """Per row, the k largest absolute contributions with a description of each feature."""
    top = explain.top_absolute(long, key, k)
    return describe_features(top, "feature", descriptions).select(key, "rank", "feature", "contribution",
                                                                  "description")
