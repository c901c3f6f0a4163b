"""The full feature matrix: one row per applicant, all double, in a layout frozen at fit time.

Cleaning (positive age in days, age in years, sentinel flag), both history
roll-ups, polynomial terms, business ratios, 0/1 encoding, indicators and
median imputation. Every statistic is fitted on training rows only and
applied to any applicant as projections, so training and scoring see the
same features.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import presets
from riskframe.functions.columns import col, numeric_columns, sql_double, sql_name
from riskframe.operators import rollup
from riskframe.operators.features import (BinaryEncoder, MedianImputer, OneHotDropFirst,
                                          PolynomialFeatures, RatioFeatures, load_state, save_state)

KEY = "SK_ID_CURR"
LABEL = "TARGET"


def clean_applicants(apps: DataFrame, sentinel: int = presets.DAYS_SENTINEL) -> DataFrame:
    """Positive DAYS_BIRTH, AGE in years, DAYS_EMPLOYED_ANOM flag and the sentinel as null."""
    out = []
    for name in apps.columns:
        if name == "DAYS_BIRTH":
            out += [F.abs(col(name)).alias(name), col(name).alias("__DAYS_BIRTH_STORED")]
        elif name == "DAYS_EMPLOYED":
            out += [F.nullif(col(name), F.lit(sentinel)).alias(name)]
        else:
            out.append(col(name))
    out += [(F.abs(col("DAYS_BIRTH")) / F.lit(365.0)).alias("AGE"),
            col("DAYS_EMPLOYED").eqNullSafe(F.lit(sentinel)).cast("double").alias("DAYS_EMPLOYED_ANOM")]
    return apps.select(*out)


def widen(apps: DataFrame, bureau: DataFrame, balance: DataFrame, previous: DataFrame,
          card: DataFrame, instalments: DataFrame, pos: DataFrame) -> DataFrame:
    """Cleaned applicants with both history roll-ups attached by applicant id."""
    owners = apps.select(KEY)
    bur = rollup.bureau_rollup(owners, bureau, balance)
    prev = rollup.previous_rollup(owners, previous, card=card, instalments=instalments, pos=pos)
    return clean_applicants(apps).join(bur, KEY, "left").join(prev, KEY, "left")


@dataclass
class FeatureBuild:
    """Fitted state of the feature build and the frozen output layout."""

    ratio: RatioFeatures = field(default_factory=RatioFeatures)
    poly: PolynomialFeatures = field(default_factory=PolynomialFeatures)
    binary: BinaryEncoder = field(default_factory=BinaryEncoder)
    onehot: OneHotDropFirst = field(default_factory=OneHotDropFirst)
    imputer: MedianImputer = field(default_factory=MedianImputer)
    columns: list = field(default_factory=list)

    @classmethod
    def fit(cls, widened_train: DataFrame) -> "FeatureBuild":
        ratio = RatioFeatures.fit(widened_train.select(
            "AMT_ANNUITY", "DAYS_EMPLOYED"))
        poly = PolynomialFeatures.fit(widened_train, presets.POLYNOMIAL_INPUTS)
        binary = BinaryEncoder.fit(widened_train, presets.BINARY_ENCODED)
        onehot = OneHotDropFirst.fit(widened_train, presets.ONE_HOT)
        build = cls(ratio, poly, binary, onehot)
        raw = build._raw_features(widened_train)
        feats = [c for c in raw.columns if c not in (KEY, LABEL)]
        # Indicators are never null, so only the other columns need a median.
        indicators = {name for _, _, name in onehot.indicators()}
        medians = MedianImputer.fit(raw.drop(*indicators), [c for c in feats if c not in indicators]).medians
        build.imputer = MedianImputer({c: medians.get(c, 0.0) for c in feats})
        build.columns = feats
        return build

    def _raw_features(self, widened: DataFrame) -> DataFrame:
        skip = {KEY, LABEL, "__DAYS_BIRTH_STORED", "AGE", "DAYS_EMPLOYED_ANOM"}
        app_cols = [c for c in widened.columns if c in set(numeric_columns(widened)) | set(presets.BINARY_ENCODED)]
        history = [c for c in widened.columns if c.startswith(("PREV_", "PREVIOUS_"))]
        base = []
        for c in app_cols:
            if c in skip or c in history:
                continue
            base.append(self.binary.expr(c).cast("double").alias(c) if c in presets.BINARY_ENCODED
                        else col(c).cast("double").alias(c))
        label = [col(LABEL)] if LABEL in widened.columns else []
        narrow = widened.select(
            col(KEY), *label, *base, col("AGE"), col("DAYS_EMPLOYED_ANOM"),
            *[col(c).cast("double").alias(c) for c in history],
            *self.poly.exprs(), *self.ratio.exprs(days_birth=col("__DAYS_BIRTH_STORED")),
            *[col(c) for c in self.onehot.levels])
        # The indicators are the widest block: build them as SQL text in one call.
        keep = [sql_name(c) for c in narrow.columns if c not in self.onehot.levels]
        return narrow.selectExpr(*keep, *self.onehot.sql())

    def transform(self, widened: DataFrame) -> DataFrame:
        """Key, label when present, then every feature in the frozen layout, nulls imputed."""
        raw = self._raw_features(widened)
        label = [f"CAST({LABEL} AS DOUBLE) AS {LABEL}"] if LABEL in raw.columns else []
        have = set(raw.columns)
        feats = [self.imputer.sql(c) if c in have
                 else f"{sql_double(self.imputer.medians.get(c, 0.0))} AS {sql_name(c)}" for c in self.columns]
        return raw.selectExpr(sql_name(KEY), *label, *feats)

    def state(self) -> dict:
        return {"ratio": [self.ratio.annuity_median, self.ratio.employed_median, self.ratio.sentinel],
                "poly": [self.poly.inputs, self.poly.medians, self.poly.degree],
                "binary": self.binary.levels, "onehot": self.onehot.levels,
                "medians": self.imputer.medians, "columns": self.columns}

    @classmethod
    def from_state(cls, s: dict) -> "FeatureBuild":
        return cls(RatioFeatures(*s["ratio"]), PolynomialFeatures(*s["poly"]), BinaryEncoder(s["binary"]),
                   OneHotDropFirst(s["onehot"]), MedianImputer(s["medians"]), list(s["columns"]))

    def save(self, spark: SparkSession, path: str) -> None:
        save_state(spark, self.state(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureBuild":
        return cls.from_state(load_state(spark, path))
