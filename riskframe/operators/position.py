"""Each applicant against the population, for all applicants in one job.

Population statistics are computed once per variable (a table of
variables x statistics, broadcast), and per-value ranks come from value
counts with distributed running totals, then joined back to applicants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StringType

from riskframe.functions.columns import col
from riskframe.functions.reshape import melt
from riskframe.functions.text import double_text
from riskframe.operators.ordered import exact_quantiles, running_totals


def peer_comparison(df: DataFrame, key: str, columns) -> DataFrame:
    """Value, population mean and exact median per variable, and the gaps to both."""
    long = melt(df, columns, keep=[key], name_col="variable")
    stats = long.groupBy("variable").agg(F.avg("value").alias("pop_mean"))
    med = exact_quantiles(long, ["variable"], "value", [0.5]).select("variable", F.col("q0").alias("pop_median"))
    stats = stats.join(med, "variable")
    return (long.join(F.broadcast(stats), "variable")
                .select(key, "variable", "value", "pop_mean", "pop_median",
                        (F.col("value") - F.col("pop_mean")).alias("diff_mean"),
                        (F.col("value") - F.col("pop_median")).alias("diff_median")))


def value_ranks(long: DataFrame) -> DataFrame:
    """Per (variable, value): L = values below, R = values at or below, n = non-null values."""
    counts = (long.where(F.col("value").isNotNull())
                  .groupBy("variable", "value").agg(F.count(F.lit(1)).alias("__c")))
    ranked = running_totals(counts, ["variable"], "value", {"R": F.col("__c")}, with_total=True)
    return ranked.select("variable", "value", (F.col("R") - F.col("__c")).alias("L"), "R",
                         F.col("R_total").alias("n"))


def percentile_of(L, R, n):
    """50 * (L + R + [R > L]) / n: the mean of the strict and weak percentile ranks."""
    return 50.0 * (L + R + F.when(R > L, 1).otherwise(0)) / n


def numeric_position(df: DataFrame, key: str, columns) -> DataFrame:
    """Percentile rank of each applicant's value with population min, max and sample std."""
    long = melt(df, columns, keep=[key], name_col="variable")
    stats = long.groupBy("variable").agg(F.min("value").alias("pop_min"), F.max("value").alias("pop_max"),
                                         F.stddev_samp("value").alias("pop_std"))
    ranks = value_ranks(long)
    return (long.join(ranks, ["variable", "value"], "left").join(F.broadcast(stats), "variable")
                .select(key, "variable", "value", "pop_min", "pop_max", "pop_std",
                        F.when(F.col("value").isNull(), F.lit(None).cast("double"))
                         .otherwise(percentile_of(F.col("L"), F.col("R"), F.col("n"))).alias("percentile")))


def category_position(df: DataFrame, key: str, columns) -> DataFrame:
    """Population count of each applicant's own category, and its share of non-null rows."""
    long = melt(df, columns, keep=[key], value_type="string", name_col="variable", value_col="category")
    counts = long.groupBy("variable", "category").agg(F.count(F.lit(1)).alias("category_count"))
    counts = counts.withColumn("__nn", F.sum(F.when(F.col("category").isNotNull(), F.col("category_count")))
                               .over(Window.partitionBy("variable"))).where(F.col("category").isNotNull())
    return (long.join(counts, ["variable", "category"], "left")
                .select(key, "variable", "category", F.col("category_count").cast("bigint"),
                        (F.col("category_count") / F.col("__nn")).alias("share")))


def variable_kinds(df: DataFrame, exclude=()) -> list[tuple[str, str]]:
    """(column, 'numeric' | 'categorical') for integer/double and string columns."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, (LongType, IntegerType, DoubleType, FloatType)):
            out.append((f.name, "numeric"))
        elif isinstance(f.dataType, StringType):
            out.append((f.name, "categorical"))
    return out


def available_variables(df: DataFrame, key: str) -> DataFrame:
    """The non-null columns of each row, tagged numeric or categorical."""
    kinds = variable_kinds(df, exclude=(key,))
    present = F.map_from_arrays(F.array(*[F.lit(c) for c, _ in kinds]),
                                F.array(*[col(c).isNotNull() for c, _ in kinds]))
    kind_of = F.map_from_arrays(F.array(*[F.lit(c) for c, _ in kinds]), F.array(*[F.lit(k) for _, k in kinds]))
    return (df.select(key, F.explode(present).alias("variable", "present")).where(F.col("present"))
              .select(key, "variable", F.element_at(kind_of, F.col("variable")).alias("kind")))


def bivariate_pairs(df: DataFrame, key: str, x: str, y: str, selected: DataFrame) -> DataFrame:
    """(x, y) of rows where both are present, flagged when the key is among ``selected`` ids."""
    flags = selected.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("__s", F.lit(True))
    return (df.where(col(x).isNotNull() & col(y).isNotNull())
              .select(key, col(x).cast("double").alias("x"), col(y).cast("double").alias("y"))
              .join(flags, key, "left")
              .select(key, "x", "y", F.coalesce("__s", F.lit(False)).alias("is_selected")))


def iqr_bands(df: DataFrame, key: str, column: str) -> DataFrame:
    """low (< Q1), moderate (< Q3), high (< Q3 + 1.5 IQR) or very high; null stays null."""
    q = exact_quantiles(df, [], column, [0.25, 0.75]).first()
    q1, q3 = q["q0"], q["q1"]
    x = col(column).cast("double")
    if q1 is None:
        band = F.lit(None).cast("string")
    else:
        band = (F.when(x.isNull(), F.lit(None)).when(x < q1, "low").when(x < q3, "moderate")
                 .when(x < q3 + 1.5 * (q3 - q1), "high").otherwise("very high"))
    return df.select(key, x.alias("value"), band.alias("band"))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Per group: n, quartiles, whiskers (furthest values within 1.5 IQR) and outlier count."""
    d = df.where(col(value).isNotNull() & col(by).isNotNull()).select(col(by).alias(by),
                                                                     col(value).cast("double").alias("__v"))
    q = exact_quantiles(d, [by], "__v", [0.25, 0.5, 0.75]).select(
        by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    fences = q.select(by, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("__lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("__hi"))
    whisk = (d.join(F.broadcast(fences), by)
              .groupBy(by).agg(F.min(F.when(F.col("__v") >= F.col("__lo"), F.col("__v"))).alias("lower_whisker"),
                               F.max(F.when(F.col("__v") <= F.col("__hi"), F.col("__v"))).alias("upper_whisker"),
                               F.count_if((F.col("__v") < F.col("__lo")) | (F.col("__v") > F.col("__hi")))
                                .alias("outliers")))
    return (q.join(whisk, by).select(by, F.col("n").cast("bigint"), "q1", "median", "q3", "lower_whisker",
                                     "upper_whisker", F.col("outliers").cast("bigint")))


def histogram_by_class(df: DataFrame, value, label: str | None, bins: int = 30) -> DataFrame:
    """Equal-width counts per class on shared edges from the overall min to max; empty bins kept.

    With ``label`` None the whole table is one class (labelled 0).
    """
    spark = df.sparkSession
    if label is None:
        df, label = df.withColumn("__all", F.lit(0)), "__all"
    d = df.select(value.cast("double").alias("__v"), col(label).cast("int").alias(label))
    lo, hi = d.agg(F.min("__v"), F.max("__v")).first()
    if lo is None:
        return spark.createDataFrame([], f"{label} int, bin int, lo double, hi double, count bigint")
    width = (hi - lo) / bins
    b = F.lit(0) if width == 0 else F.least(F.floor((F.col("__v") - lo) / width).cast("int"), F.lit(bins - 1))
    counts = d.where(F.col("__v").isNotNull()).groupBy(label, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    classes = d.select(label).distinct()
    grid = classes.select(label, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, [label, "bin"], "left")
                .select(label, "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
                        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
                        F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def kde_by_class(df: DataFrame, value: str, label: str, points: int = 200) -> DataFrame:
    """Gaussian density per class on a grid of ``points`` from min - 3h to max + 3h.

    h = sample std * n^(-1/5). Values are first reduced to (class, value,
    count); each distinct value then adds its weighted kernel to every grid
    point, and partial aggregation sums the grid per task.
    """
    d = df.where(col(value).isNotNull()).select(col(label).cast("int").alias(label),
                                                col(value).cast("double").alias("__v"))
    params = (d.groupBy(label).agg(F.count(F.lit(1)).alias("__n"), F.stddev_samp("__v").alias("__sd"),
                                   F.min("__v").alias("__min"), F.max("__v").alias("__max"))
               .withColumn("__h", F.col("__sd") * F.pow(F.col("__n"), F.lit(-0.2)))
               .withColumn("__start", F.col("__min") - 3 * F.col("__h"))
               .withColumn("__step", ((F.col("__max") + 3 * F.col("__h")) - F.col("__start")) / F.lit(points - 1)))
    counts = d.groupBy(label, "__v").agg(F.count(F.lit(1)).alias("__c"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = (counts.join(F.broadcast(params), label)
                     .select(label, "__c", "__v", "__h", "__n", "__start", "__step", F.explode(grid).alias("point"))
                     .withColumn("x", F.col("__start") + F.col("point") * F.col("__step"))
                     .withColumn("__k", F.col("__c") * F.exp(-F.pow(F.col("x") - F.col("__v"), 2)
                                                            / (2 * F.col("__h") * F.col("__h")))))
    import math
    return (contrib.groupBy(label, "point")
                   .agg(F.first("x").alias("x"), F.sum("__k").alias("__s"), F.first("__n").alias("__n"),
                        F.first("__h").alias("__h"))
                   .select(label, F.col("point").cast("int"), "x",
                           (F.col("__s") / (F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi))))
                           .alias("density")))


def pearson(a, b):
    """Pearson r on pairwise-complete rows; null when undefined (constant or under two rows)."""
    return F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))


def target_correlation(df: DataFrame, label: str, columns, k: int = 15) -> DataFrame:
    """The k highest and k lowest correlations with the label; undefined ones left out.

    Computed in long form: one small group of regression sums per column.
    """
    long = melt(df, columns, keep=[label]).withColumn("__y", col(label).cast("double"))
    rs = (long.groupBy("column_name").agg(pearson(F.col("value"), F.col("__y")).alias("r"))
              .where(F.col("r").isNotNull() & ~F.isnan("r")))
    sides = rs.select("column_name", "r", F.explode(F.array(F.lit("highest"), F.lit("lowest"))).alias("side"))
    order = Window.partitionBy("side").orderBy(
        F.when(F.col("side") == "highest", -F.col("r")).otherwise(F.col("r")), "column_name")
    return (sides.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("side", F.col("rank").cast("int"), "column_name", "r"))


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair, diagonal included, in one aggregate."""
    pairs = [(a, b) for a in columns for b in columns]
    agg = df.agg(*[pearson(col(a).cast("double"), col(b).cast("double")).alias(f"{a}__{b}") for a, b in pairs])
    structs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"`{a}__{b}`").alias("r"))
               for a, b in pairs]
    return agg.select(F.inline(F.array(*structs)))


def value_text(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return double_text(c)
    return c.cast("string")


def display_text(df: DataFrame, name: str):
    """Display form: Y/N flags as yes/no, money as whole amounts with thousands separators."""
    dtype = df.schema[name].dataType
    c = col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.format_number(F.bround(c, 0), 0)
    if isinstance(dtype, StringType):
        return F.when(c == "Y", "yes").when(c == "N", "no").otherwise(c)
    return c.cast("string")


def entity_card(df: DataFrame, key: str, sections, display: bool = False) -> DataFrame:
    """(key, section, field, value text) per row and field, N/A for missing values.

    ``display`` renders flags as yes/no and amounts as whole numbers with separators.
    """
    render = display_text if display else value_text
    structs = [F.struct(F.lit(s).alias("section"), F.lit(f).alias("field"),
                        F.coalesce(render(df, f), F.lit("N/A")).alias("value"))
               for s, fields in sections for f in fields]
    return df.select(key, F.inline(F.array(*structs)))
