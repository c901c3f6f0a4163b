"""Table profiling: shape, missing values, cardinality, distributions and risk by category.

Each profile reads a table once where it can, aggregates partially on the
map side, and reshapes only the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StringType

from riskframe.functions.columns import col, double_columns, numeric_columns, string_columns
from riskframe.functions.reshape import melt
from riskframe.operators.ordered import exact_quantiles, running_totals


def table_summary(df: DataFrame, name: str) -> DataFrame:
    """Rows, columns, % null cells, % rows repeating an earlier row and column counts per type.

    Rows are told apart by a digest of 128 bits, so that a repeat is found
    without moving whole rows. Nulls are equal to each other.
    """
    cols = df.columns
    empty = [col(c).isNull() for c in cols]
    # A hash passes over nulls, so their places are hashed as well.
    digest = [F.xxhash64(F.lit(seed), *(col(c) for c in cols), *empty).alias(f"__d{seed}") for seed in (1, 2)]
    grouped = df.select(*digest, sum((e.cast("int") for e in empty), F.lit(0)).alias("__nulls")).groupBy("__d1", "__d2").agg(
        F.count("*").alias("count"), F.sum("__nulls").alias("nulls"))
    agg = grouped.agg(F.sum("count").alias("rows"), F.sum(F.col("count") - 1).alias("rep"), F.sum("nulls").alias("null_cells"))
    types = [f.dataType for f in df.schema.fields]
    n_int = sum(isinstance(t, (LongType, IntegerType)) for t in types)
    n_dbl = sum(isinstance(t, (DoubleType, FloatType)) for t in types)
    n_str = sum(isinstance(t, StringType) for t in types)
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return agg.select(
        F.lit(name).alias("table_name"), rows.alias("rows"), F.lit(len(cols)).alias("columns"),
        F.bround(F.try_divide(100.0 * F.col("null_cells"), rows * len(cols)), 2).alias("pct_null_cells"),
        F.bround(F.try_divide(100.0 * F.col("rep"), rows), 2).alias("pct_repeated_rows"),
        F.lit(n_int).alias("n_integer"), F.lit(n_dbl).alias("n_double"), F.lit(n_str).alias("n_string"))


def missing_profile(df: DataFrame, name: str, columns=None) -> DataFrame:
    """Null count and % (1 decimal, half to even) for each column having nulls, in one scan.

    Cells are counted in long form, grouped by column name, so a hundred
    columns cost a hundred small groups rather than one huge aggregate.
    """
    columns = list(columns or df.columns)
    flags = F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*[col(c).isNull() for c in columns]))
    long = df.select(F.explode(flags).alias("column_name", "is_null"))
    agg = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_if(F.col("is_null")).alias("null_count"))
    return (agg.where(F.col("null_count") > 0)
               .select(F.lit(name).alias("table_name"), "column_name",
                       F.col("null_count").cast("bigint").alias("null_count"),
                       F.bround(100.0 * F.col("null_count") / F.col("rows"), 1).alias("null_pct")))


def nonfinite_profile(df: DataFrame, name: str, columns=None) -> DataFrame:
    """Counts of +infinity and -infinity per double column having any; NaN and null are not infinite."""
    columns = list(columns if columns is not None else double_columns(df))
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, pos_inf bigint, neg_inf bigint")
    long = melt(df, columns)
    agg = long.groupBy("column_name").agg(
        F.count_if(F.col("value") == F.lit(float("inf"))).cast("bigint").alias("pos_inf"),
        F.count_if(F.col("value") == F.lit(float("-inf"))).cast("bigint").alias("neg_inf"))
    return (agg.where((F.col("pos_inf") + F.col("neg_inf")) > 0)
               .select(F.lit(name).alias("table_name"), "column_name", "pos_inf", "neg_inf"))


def nullity_matrix(df: DataFrame, key: str, blocks: int = 10) -> DataFrame:
    """Null share per column across ``blocks`` equal blocks of rows ranked by ``key``."""
    cols = df.columns
    place = F.struct(col(key).alias("key"), F.xxhash64(*[col(c) for c in cols]).alias("tie"))
    ranked = running_totals(df.select(place.alias("place")).select("place.*"), [], "key", {"__rank": F.lit(1)},
                            tiebreak=["tie"], with_total=True)
    block = F.floor(blocks * (F.col("__rank") - 1) / F.col("__rank_total"))
    ends = ranked.groupBy(block.alias("block")).agg(F.max(F.struct("key", "tie")).alias("end"))
    last = [F.struct(F.lit(r.end.key).alias("key"), F.lit(r.end.tie).alias("tie")) for r in ends.collect()]
    above = sum(((place > end).cast("int") for end in last), F.lit(0))
    blocked = df.select(above.alias("block"), *[col(c) for c in cols])
    agg = blocked.groupBy("block").agg(F.count(F.lit(1)).alias("__rows"),
                                       *[F.count_if(col(c).isNull()).alias(f"{c}__nulls") for c in cols])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}__nulls`").alias("nulls")) for c in cols]
    return agg.select("block", F.col("__rows").alias("rows"), F.explode(F.array(*structs)).alias("__p")) \
              .select("block", "__p.column_name", F.col("rows").cast("bigint"),
                      (F.col("__p.nulls") / F.col("rows")).alias("null_share"))


def cardinality_profile(df: DataFrame, name: str, columns=None) -> DataFrame:
    """Exact distinct non-null values per string column: pairs deduplicated map-side, then counted."""
    columns = list(columns if columns is not None else string_columns(df))
    pairs = melt(df, columns, value_type="string").where(F.col("value").isNotNull()).distinct()
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(counts, "column_name", "left")
                 .select(F.lit(name).alias("table_name"), "column_name",
                         F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def approx_cardinality_profile(tables: dict, rsd: float = 0.013) -> DataFrame:
    """HyperLogLog++ distinct estimates of the string and integer columns of several tables.

    All tables are stacked as (table, column, value) and grouped once, so
    one sketch per column is kept in an ordinary keyed aggregate. At
    rsd 0.013 the standard error is about 1.2%.
    """
    frames = []
    for name, df in tables.items():
        columns = [f.name for f in df.schema.fields
                   if isinstance(f.dataType, (StringType, LongType, IntegerType))]
        frames.append(melt(df, columns, value_type="string").withColumn("table_name", F.lit(name)))
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    return (stacked.groupBy("table_name", "column_name")
                   .agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct")))


def describe_numeric(df: DataFrame, columns=None) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    columns = list(columns if columns is not None else numeric_columns(df))
    long = melt(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    return (moments.join(quart.drop("n"), "column_name", "left")
                   .select("column_name", "count", "mean", "std", "min",
                           F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max"))


def approx_quartiles(df: DataFrame, name: str, columns=None, accuracy: int = 10000) -> DataFrame:
    """Non-null count and approximate quartiles (rank error about n / accuracy) per numeric column."""
    columns = list(columns if columns is not None else numeric_columns(df))
    long = melt(df, columns)
    agg = long.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return agg.select(F.lit(name).alias("table_name"), "column_name", "n",
                      F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def value_counts(df: DataFrame, columns, label: str | None = None) -> DataFrame:
    """Count and % per category, nulls kept in the denominator; the label's shares exclude nulls."""
    long = melt(df, columns, value_type="string")
    if label is not None:
        long = long.unionByName(melt(df, [label], value_type="string"))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    per_col = Window.partitionBy("column_name")
    denom = F.sum(F.when((F.col("column_name") != F.lit(label or "")) | F.col("value").isNotNull(),
                         F.col("count"))).over(per_col)
    return (counts.withColumn("__d", denom).where(F.col("value").isNotNull())
                  .select("column_name", "value", F.col("count").cast("bigint"),
                          (100.0 * F.col("count") / F.col("__d")).alias("pct")))


def target_rate_by_category(df: DataFrame, columns, label: str = "TARGET") -> DataFrame:
    """Rows and 100 x mean label per column and non-null value, in one scan."""
    long = melt(df, columns, keep=[label], value_type="string").where(F.col("value").isNotNull())
    return (long.groupBy("column_name", "value")
                .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                     (100.0 * F.avg(col(label))).alias("default_pct")))


def target_rate_by_history(history: DataFrame, labels: DataFrame, key: str, columns, name: str,
                           label: str = "TARGET") -> DataFrame:
    """Share and default rate of each category of a history table, weighted by history row.

    History rows are first collapsed to (key, category, rows), so an
    applicant with a very long history joins as a handful of rows; the
    collapsed rows are inner-joined to ``(key, label)`` and re-weighted.
    Shares are over all joined history rows.
    """
    long = melt(history.where(F.col(key).isNotNull()), columns, keep=[key], value_type="string")
    per_key = long.groupBy(key, "column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    joined = per_key.join(labels.select(key, label), key)
    counts = joined.groupBy("column_name", "value").agg(
        F.sum("__n").alias("history_rows"), F.sum(F.col("__n") * col(label)).alias("__pos"),
        F.sum(F.when(col(label).isNotNull(), F.col("__n"))).alias("__labelled"))
    total = F.sum("history_rows").over(Window.partitionBy("column_name"))
    return (counts.withColumn("__t", total).where(F.col("value").isNotNull())
                  .select(F.lit(name).alias("table_name"), "column_name", "value",
                          F.col("history_rows").cast("bigint"),
                          (100.0 * F.col("history_rows") / F.col("__t")).alias("share_pct"),
                          (100.0 * F.try_divide(F.col("__pos"), F.col("__labelled").cast("double")))
                          .alias("default_pct")))


def sentinel_target_rate(df: DataFrame, column: str, sentinel, label: str = "TARGET") -> DataFrame:
    """Rows and default % with and without the sentinel value (a null is not the sentinel)."""
    flag = F.coalesce(col(column) == F.lit(sentinel), F.lit(False))
    return (df.groupBy(flag.alias("is_sentinel"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                   (100.0 * F.avg(col(label))).alias("default_pct")))
