"""Feature transforms with state fitted on training rows and applied unchanged at scoring time.

Every fitted transform keeps a small state (medians, levels, bounds: one
value per column or category) and applies it as one projection, so the
same applicant gets the same features alone, in a batch, or after reload.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import col, safe_ratio, sanitize_name, sql_double, sql_name, sql_string
from riskframe.functions.reshape import melt
from riskframe.operators.ordered import exact_median_map


# ---------------------------------------------------------------- scalar steps

def days_to_years(days: Column) -> Column:
    """Absolute days / 365, not rounded."""
    return F.abs(days) / F.lit(365.0)


def sentinel_flag(column: Column, sentinel) -> Column:
    """True where the value equals the sentinel; false otherwise, including for null."""
    return column.eqNullSafe(F.lit(sentinel))


def sentinel_to_null(column: Column, sentinel) -> Column:
    """The value, or null where it equals the sentinel."""
    return F.nullif(column, F.lit(sentinel))


def band_label(value: Column, edges, closed: str) -> Column:
    """Text of the band holding ``value``: '(lo, hi]' when closed='right', '[lo, hi)' when 'left'.

    Null outside the edges under that closure.
    """
    out = F.lit(None).cast("string")
    for lo, hi in reversed(list(zip(edges[:-1], edges[1:]))):
        if closed == "right":
            cond, text = (value > lo) & (value <= hi), f"({lo}, {hi}]"
        else:
            cond, text = (value >= lo) & (value < hi), f"[{lo}, {hi})"
        out = F.when(cond, F.lit(text)).otherwise(out)
    return out


def band_index(value: Column, edges) -> Column:
    """0-based index of the left-closed band [edges[i], edges[i+1]) holding value, else null."""
    out = F.lit(None).cast("int")
    for i, (lo, hi) in reversed(list(enumerate(zip(edges[:-1], edges[1:])))):
        out = F.when((value >= lo) & (value < hi), F.lit(i)).otherwise(out)
    return out


def target_rate_by_bin(df: DataFrame, value: Column, edges, label: str = "TARGET") -> DataFrame:
    """Rows and mean label per left-closed bin; every bin appears, empty ones with null rate."""
    spark = df.sparkSession
    per_bin = (df.select(band_index(value, edges).alias("__i"), col(label).alias("__y"))
                 .where(F.col("__i").isNotNull())
                 .groupBy("__i").agg(F.count(F.lit(1)).alias("rows"), F.avg("__y").alias("default_rate")))
    bins = spark.createDataFrame([(i, int(lo), int(hi)) for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]))],
                                 "__i int, band_lo int, band_hi int")
    return (bins.join(per_bin, "__i", "left")
                .select("band_lo", "band_hi", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                        "default_rate"))


def polynomial_terms(inputs: list[str], degree: int = 3) -> list[tuple[str, list[int]]]:
    """(name, factor indices) of every monomial of degree 2..degree, in generation order.

    Names join the factors in input order with '_'; a power k > 1 is written '_k'.
    """
    terms = []
    for d in range(2, degree + 1):
        for combo in combinations_with_replacement(range(len(inputs)), d):
            parts = []
            for i in sorted(set(combo)):
                k = combo.count(i)
                parts.append(inputs[i] if k == 1 else f"{inputs[i]}_{k}")
            terms.append(("_".join(parts), list(combo)))
    return terms


def product(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out * c
    return out


# ---------------------------------------------------------------- fitted steps

@dataclass
class MedianImputer:
    """Exact medians of the training rows; nulls are filled, output is double. No median: 0."""

    medians: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame, columns) -> "MedianImputer":
        medians = exact_median_map(train, columns)
        return cls({c: (0.0 if m is None else float(m)) for c, m in medians.items()})

    def expr(self, name: str, source: Column | None = None) -> Column:
        source = col(name) if source is None else source
        return F.coalesce(source.cast("double"), F.lit(self.medians[name])).alias(name)

    def sql(self, name: str) -> str:
        """The fill as SQL expression text (one string per column keeps wide plans cheap to build)."""
        q = sql_name(name)
        return f"coalesce(CAST({q} AS DOUBLE), {sql_double(self.medians[name])}) AS {q}"

    def transform(self, df: DataFrame, keep=()) -> DataFrame:
        return df.selectExpr(*[sql_name(k) for k in keep], *[self.sql(c) for c in self.medians])


@dataclass
class BinaryEncoder:
    """Two-level string columns as 0/1 in code-point order of the training levels.

    A value not seen in training fails the job; null stays null.
    """

    levels: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame, columns) -> "BinaryEncoder":
        columns = list(columns)
        pairs = (melt(train, columns, value_type="string", name_col="c", value_col="v")
                      .where(F.col("v").isNotNull()).distinct())
        found = {c: [] for c in columns}
        for r in pairs.groupBy("c").agg(F.slice(F.sort_array(F.collect_set("v")), 1, 3).alias("vs")).collect():
            found[r["c"]] = list(r["vs"])
        for c, vs in found.items():
            if len(vs) > 2:
                raise ValueError(f"{c} has more than two levels")
        return cls(found)

    def expr(self, name: str) -> Column:
        vs = self.levels[name]
        out = F.raise_error(F.concat(F.lit(f"unseen level in {name}: "), col(name))).cast("int")
        for i, v in reversed(list(enumerate(vs))):
            out = F.when(col(name) == F.lit(v), F.lit(i)).otherwise(out)
        return F.when(col(name).isNull(), F.lit(None).cast("int")).otherwise(out).alias(name)


@dataclass
class OneHotDropFirst:
    """0/1 indicators '<column>_<level>' for every training level but the first (code-point order).

    Null and unseen values give 0 everywhere.
    """

    levels: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame, columns, max_levels: int = 10000) -> "OneHotDropFirst":
        columns = list(columns)
        pairs = (melt(train, columns, value_type="string", name_col="c", value_col="v")
                      .where(F.col("v").isNotNull()).distinct())
        widest = pairs.groupBy("c").count().agg(F.max("count")).first()[0] or 0
        if widest > max_levels:
            raise ValueError(f"a column has {widest} levels, above the indicator limit {max_levels}")
        found = {c: [] for c in columns}
        for r in pairs.groupBy("c").agg(F.sort_array(F.collect_list("v")).alias("vs")).collect():
            found[r["c"]] = list(r["vs"])
        return cls(found)

    def indicators(self) -> list[tuple[str, str, str]]:
        """(source column, level, indicator name) in output order."""
        return [(c, v, f"{c}_{v}") for c, vs in self.levels.items() for v in vs[1:]]

    def exprs(self) -> list[Column]:
        return [F.coalesce((col(c) == F.lit(v)).cast("double"), F.lit(0.0)).alias(name)
                for c, v, name in self.indicators()]

    def sql(self) -> list[str]:
        return [f"coalesce(CAST({sql_name(c)} = {sql_string(v)} AS DOUBLE), 0.0D) AS {sql_name(name)}"
                for c, v, name in self.indicators()]

    def long(self, df: DataFrame, key: str) -> DataFrame:
        """One row per row and indicator: key, source_column, indicator, value."""
        places = {c: i for i, c in enumerate(self.levels)}
        # One constant list for all rows: an output row costs one comparison, however many indicators there are.
        known = F.array(*[F.struct(*map(F.lit, (places[c], c, name, v))) for c, v, name in self.indicators()]).cast(
            "array<struct<place:int,source_column:string,indicator:string,level:string>>")
        rows = df.select(col(key), F.array(*[col(c) for c in self.levels]).alias("__values"), F.inline(known))
        return rows.select(key, "source_column", "indicator", F.coalesce(
            (F.col("__values")[F.col("place")] == F.col("level")).cast("double"), F.lit(0.0)).alias("value"))


@dataclass
class MinMaxScaler:
    """(x - min) / (max - min) with training bounds; 0 when max = min; not clipped; null stays null."""

    bounds: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame, columns) -> "MinMaxScaler":
        columns = list(columns)
        if not columns:
            return cls({})
        row = train.agg(*[e for c in columns for e in (F.min(col(c)).cast("double").alias(f"{c}__lo"),
                                                        F.max(col(c)).cast("double").alias(f"{c}__hi"))]).first()
        return cls({c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in columns})

    def expr(self, name: str) -> Column:
        lo, hi = self.bounds[name]
        x = col(name).cast("double")
        if lo is None or hi is None:
            return F.lit(None).cast("double").alias(name)
        if hi == lo:
            return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0)).alias(name)
        return ((x - F.lit(lo)) / F.lit(hi - lo)).alias(name)

    def transform(self, df: DataFrame, keep=()) -> DataFrame:
        return df.select(*[col(k) for k in keep], *[self.expr(c) for c in self.bounds])


def align_schema(df: DataFrame, columns, fill: float = 0.0, keep=(), strict: bool = False) -> DataFrame:
    """Reorder to ``columns``, add absent ones as ``fill`` and drop the rest.

    ``strict`` enforces the layout instead: a missing column is an error.
    """
    have = set(df.columns)
    if strict:
        missing = [c for c in columns if c not in have]
        if missing:
            raise ValueError(f"missing model inputs: {missing}")
    return df.select(*[col(k) for k in keep],
                     *[col(c) if c in have else F.lit(fill).cast("double").alias(c) for c in columns])


def sanitized_names(names: list[str]) -> list[tuple[str, str, bool]]:
    """(name, sanitized, collision) for each distinct name."""
    distinct = list(dict.fromkeys(names))
    clean = {n: sanitize_name(n) for n in distinct}
    seen: dict = {}
    for n, s in clean.items():
        seen.setdefault(s, set()).add(n)
    return [(n, clean[n], len(seen[clean[n]]) > 1) for n in distinct]


# ---------------------------------------------------------------- credit features

RATIO_NAMES = ("CREDIT_INCOME_PERCENT", "ANNUITY_INCOME_PERCENT", "CREDIT_TERM", "DAYS_EMPLOYED_PERCENT")


@dataclass
class RatioFeatures:
    """Business ratios, with annuity and days employed median-filled from training rows."""

    annuity_median: float | None = None
    employed_median: float | None = None
    sentinel: int = 365243

    @classmethod
    def fit(cls, train: DataFrame, sentinel: int = 365243) -> "RatioFeatures":
        prepared = train.select(col("AMT_ANNUITY"),
                                F.nullif(col("DAYS_EMPLOYED"), F.lit(sentinel)).alias("DAYS_EMPLOYED"))
        m = exact_median_map(prepared, ["AMT_ANNUITY", "DAYS_EMPLOYED"])
        return cls(m["AMT_ANNUITY"], m["DAYS_EMPLOYED"], sentinel)

    def exprs(self, days_birth: Column | None = None) -> list[Column]:
        annuity = F.coalesce(col("AMT_ANNUITY").cast("double"), F.lit(self.annuity_median).cast("double"))
        employed = F.coalesce(F.nullif(col("DAYS_EMPLOYED"), F.lit(self.sentinel)).cast("double"),
                              F.lit(self.employed_median).cast("double"))
        birth = col("DAYS_BIRTH") if days_birth is None else days_birth
        return [safe_ratio(col("AMT_CREDIT"), col("AMT_INCOME_TOTAL")).alias("CREDIT_INCOME_PERCENT"),
                safe_ratio(annuity, col("AMT_INCOME_TOTAL")).alias("ANNUITY_INCOME_PERCENT"),
                safe_ratio(annuity, col("AMT_CREDIT")).alias("CREDIT_TERM"),
                safe_ratio(employed, birth).alias("DAYS_EMPLOYED_PERCENT")]


@dataclass
class PolynomialFeatures:
    """Constant 1 and all degree-2 and degree-3 products of median-filled inputs."""

    inputs: list = field(default_factory=list)
    medians: dict = field(default_factory=dict)
    degree: int = 3

    @staticmethod
    def source(name: str) -> Column:
        # Age enters as positive days, whatever the sign it is stored with.
        return F.abs(col(name)) if name == "DAYS_BIRTH" else col(name)

    @classmethod
    def fit(cls, train: DataFrame, inputs, degree: int = 3) -> "PolynomialFeatures":
        inputs = list(inputs)
        prepared = train.select(*[cls.source(c).cast("double").alias(c) for c in inputs])
        return cls(inputs, exact_median_map(prepared, inputs), degree)

    def names(self) -> list[str]:
        return ["1"] + [n for n, _ in polynomial_terms(self.inputs, self.degree)]

    def exprs(self) -> list[Column]:
        filled = [F.coalesce(self.source(c).cast("double"), F.lit(self.medians[c]).cast("double"))
                  for c in self.inputs]
        out = [F.lit(1.0).alias("1")]
        for name, combo in polynomial_terms(self.inputs, self.degree):
            out.append(product([filled[i] for i in combo]).alias(name))
        return out


def save_state(spark: SparkSession, state: dict, path: str) -> None:
    """Write a small JSON state document as one text file under ``path``."""
    spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.mode("errorifexists").text(path)


def load_state(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])
