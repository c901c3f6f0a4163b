"""Profiling jobs over the raw credit tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import presets
from riskframe.functions.columns import string_columns
from riskframe.operators import profile
from riskframe.sources.schemas import CREDIT_TABLES
from riskframe.sources.tables import load


def _stack(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns, % null cells, % repeated rows and columns per type, for each raw table."""
    return _stack([profile.table_summary(load(spark, root, t), t) for t in CREDIT_TABLES])


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every column holding nulls in the raw tables, with count and share of nulls."""
    return _stack([profile.missing_profile(load(spark, root, t), t) for t in CREDIT_TABLES])


def nullity_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Null share of each training column across ten blocks of applicants ordered by id."""
    return profile.nullity_matrix(load(spark, root, "application_train"), "SK_ID_CURR", 10)


def cardinality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of every string column of the two application tables."""
    return _stack([profile.cardinality_profile(load(spark, root, t), t)
                   for t in ("application_train", "application_test")])


def approx_cardinality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts of string and integer columns of every raw table."""
    return profile.approx_cardinality_profile({t: load(spark, root, t) for t in CREDIT_TABLES})


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, range and exact quartiles of every numeric training column."""
    return profile.describe_numeric(load(spark, root, "application_train"))


def approx_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of the numeric non-key columns of the large history tables."""
    frames = []
    for t in presets.LARGE_HISTORY:
        df = load(spark, root, t)
        cols = [c for c in profile.numeric_columns(df) if not c.startswith("SK_ID")]
        frames.append(profile.approx_quartiles(df, t, cols))
    return _stack(frames)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each category of the training applicants, and the class balance."""
    train = load(spark, root, "application_train")
    return profile.value_counts(train, string_columns(train), label="TARGET")


def target_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Default rate in percent per category of the main applicant attributes."""
    return profile.target_rate_by_category(load(spark, root, "application_train"),
                                           presets.RISK_CATEGORIES)


def target_rate_by_history(spark: SparkSession, root: str) -> DataFrame:
    """Share and default rate per category of past credits and applications, per history row."""
    labels = load(spark, root, "application_train").select("SK_ID_CURR", "TARGET")
    return _stack([profile.target_rate_by_history(load(spark, root, t), labels, "SK_ID_CURR", cols, t)
                   for t, cols in presets.HISTORY_CATEGORIES.items()])


def target_rate_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Default rate per left-closed five-year age band, empty bands included."""
    from riskframe.operators import features
    train = load(spark, root, "application_train")
    return features.target_rate_by_bin(train, F.abs(F.col("DAYS_BIRTH")) / 365.0, presets.AGE_EDGES)


def sentinel_target_rate(spark: SparkSession, root: str) -> DataFrame:
    """Default rates of applicants with and without the not-employed sentinel."""
    return profile.sentinel_target_rate(load(spark, root, "application_train"), "DAYS_EMPLOYED",
                                        presets.DAYS_SENTINEL)


def nonfinite_profile(spark: SparkSession, root: str) -> DataFrame:
    """Double columns holding +/- infinity in the raw tables and in the ratio features."""
    from riskframe.plans.features import ratio_features
    frames = [profile.nonfinite_profile(load(spark, root, t), t) for t in CREDIT_TABLES]
    frames.append(profile.nonfinite_profile(ratio_features(spark, root).drop("SK_ID_CURR"), "ratio_features"))
    return _stack(frames)


# Equivalent SQL (DuckDB dialect, tables registered as views under their names).

TARGET_RATE_BY_CATEGORY_SQL = """
WITH long AS (
  UNPIVOT (SELECT TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, NAME_EDUCATION_TYPE, NAME_HOUSING_TYPE,
                  NAME_INCOME_TYPE, NAME_FAMILY_STATUS, FLAG_OWN_CAR FROM application_train)
  ON NAME_CONTRACT_TYPE, CODE_GENDER, NAME_EDUCATION_TYPE, NAME_HOUSING_TYPE, NAME_INCOME_TYPE,
     NAME_FAMILY_STATUS, FLAG_OWN_CAR
  INTO NAME column_name VALUE value)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows, 100.0 * avg(TARGET) AS default_pct
FROM long WHERE value IS NOT NULL GROUP BY column_name, value
"""

SENTINEL_TARGET_RATE_SQL = """
SELECT coalesce(DAYS_EMPLOYED = 365243, false) AS is_sentinel, CAST(count(*) AS BIGINT) AS rows,
       100.0 * avg(TARGET) AS default_pct
FROM application_train GROUP BY 1
"""

TARGET_RATE_BY_AGE_BAND_SQL = """
WITH bands AS (SELECT 20 + 5 * i AS band_lo, 25 + 5 * i AS band_hi FROM range(10) t(i)),
aged AS (SELECT abs(DAYS_BIRTH) / 365.0 AS age, TARGET FROM application_train)
SELECT CAST(b.band_lo AS INTEGER) band_lo, CAST(b.band_hi AS INTEGER) band_hi,
       CAST(count(a.age) AS BIGINT) AS rows, avg(a.TARGET) AS default_rate
FROM bands b LEFT JOIN aged a ON a.age >= b.band_lo AND a.age < b.band_hi
GROUP BY b.band_lo, b.band_hi
"""

TARGET_RATE_BY_HISTORY_SQL = """
WITH j AS (
  SELECT 'bureau' AS table_name, b.CREDIT_ACTIVE, b.CREDIT_CURRENCY, t.TARGET
  FROM bureau b JOIN application_train t ON b.SK_ID_CURR = t.SK_ID_CURR),
p AS (
  SELECT 'previous_application' AS table_name, p.NAME_CONTRACT_TYPE, p.NAME_CONTRACT_STATUS,
         p.NAME_PAYMENT_TYPE, t.TARGET
  FROM previous_application p JOIN application_train t ON p.SK_ID_CURR = t.SK_ID_CURR),
long AS (
  SELECT table_name, column_name, value, TARGET FROM (UNPIVOT j ON CREDIT_ACTIVE, CREDIT_CURRENCY
         INTO NAME column_name VALUE value)
  UNION ALL
  SELECT table_name, column_name, value, TARGET FROM (UNPIVOT p ON NAME_CONTRACT_TYPE, NAME_CONTRACT_STATUS,
         NAME_PAYMENT_TYPE INTO NAME column_name VALUE value)),
totals AS (SELECT 'bureau' AS table_name, count(*) AS n FROM j UNION ALL SELECT 'previous_application', count(*) FROM p)
SELECT l.table_name, column_name, value, CAST(count(*) AS BIGINT) AS history_rows,
       100.0 * count(*) / any_value(t.n) AS share_pct, 100.0 * avg(TARGET) AS default_pct
FROM long l JOIN totals t ON l.table_name = t.table_name
WHERE value IS NOT NULL GROUP BY l.table_name, column_name, value
"""

# String columns of the application tables, in file order.
_APPLICATION_STRINGS = ("NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, "
                        "NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, "
                        "OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, FONDKAPREMONT_MODE, "
                        "HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE")

VALUE_COUNTS_SQL = f"""
WITH s AS (SELECT * FROM (SELECT {_APPLICATION_STRINGS} FROM application_train)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_APPLICATION_STRINGS}))),
n AS (SELECT count(*) AS rows, count(TARGET) AS labelled FROM application_train),
strings AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS count, 100.0 * count(*) / any_value(n.rows) AS pct
            FROM s, n WHERE value IS NOT NULL GROUP BY column_name, value),
label AS (SELECT 'TARGET' AS column_name, CAST(TARGET AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count,
                 100.0 * count(*) / any_value(n.labelled) AS pct
          FROM application_train, n WHERE TARGET IS NOT NULL GROUP BY TARGET)
SELECT * FROM strings UNION ALL SELECT * FROM label
"""

CARDINALITY_PROFILE_SQL = f"""
SELECT 'application_train' AS table_name, column_name, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values
FROM (SELECT * FROM (SELECT {_APPLICATION_STRINGS} FROM application_train)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_APPLICATION_STRINGS})))
GROUP BY column_name
UNION ALL
SELECT 'application_test', column_name, CAST(count(DISTINCT value) AS BIGINT)
FROM (SELECT * FROM (SELECT {_APPLICATION_STRINGS} FROM application_test)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_APPLICATION_STRINGS})))
GROUP BY column_name
"""


def _per_table(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(t=t) for t in CREDIT_TABLES)


MISSING_PROFILE_SQL = _per_table("""
SELECT '{t}' AS table_name, column_name, CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_count,
       round_even(100.0 * count(*) FILTER (WHERE value IS NULL) / count(*), 1) AS null_pct
FROM (SELECT COLUMNS(*)::VARCHAR FROM {t}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name HAVING count(*) FILTER (WHERE value IS NULL) > 0""")

TABLE_SUMMARY_SQL = _per_table("""
SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) AS columns,
  round_even(100.0 * (SELECT count(*) FROM (SELECT COLUMNS(*)::VARCHAR FROM {t})
                      UNPIVOT INCLUDE NULLS (value FOR c IN (COLUMNS(*))) WHERE value IS NULL)
             / ((SELECT count(*) FROM {t}) * (SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}')), 2)
    AS pct_null_cells,
  round_even(100.0 * ((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))
             / (SELECT count(*) FROM {t}), 2) AS pct_repeated_rows,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}' AND data_type IN ('BIGINT', 'INTEGER')) AS INTEGER) AS n_integer,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}' AND data_type IN ('DOUBLE', 'FLOAT')) AS INTEGER) AS n_double,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}' AND data_type = 'VARCHAR') AS INTEGER) AS n_string""")

NULLITY_MATRIX_SQL = """
WITH r AS (SELECT *, CAST(floor(10 * (row_number() OVER (ORDER BY SK_ID_CURR) - 1) / count(*) OVER ()) AS INTEGER) AS block
           FROM application_train),
long AS (SELECT block, column_name, value FROM (SELECT block, COLUMNS(* EXCLUDE (block))::VARCHAR FROM r)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (block)))))
SELECT block, column_name, CAST(count(*) AS BIGINT) AS rows, count(*) FILTER (WHERE value IS NULL) / count(*) AS null_share
FROM long GROUP BY block, column_name
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH long AS (SELECT column_name, value FROM (SELECT COLUMNS(* EXCLUDE ({_APPLICATION_STRINGS}))::DOUBLE
                                              FROM application_train)
              UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY column_name
"""


def _double_columns(table: str) -> list[str]:
    """Double columns of a declared schema, read from its DDL text."""
    import re

    from riskframe.sources.schemas import DECLARED
    return [name for name, kind in re.findall(r"`([^`]+)` (\w+)", DECLARED[table]) if kind == "DOUBLE"]


def _nonfinite_sql() -> str:
    from riskframe.plans.features import RATIO_FEATURES_SQL
    parts = []
    sources = [(t, t) for t in CREDIT_TABLES] + [("ratio_features", "ratios")]
    for name, source in sources:
        cols = (_double_columns(name) if name != "ratio_features" else
                ["CREDIT_INCOME_PERCENT", "ANNUITY_INCOME_PERCENT", "CREDIT_TERM", "DAYS_EMPLOYED_PERCENT"])
        for c in cols:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {c} = 'inf'::DOUBLE) AS BIGINT) AS pos_inf, "
                         f"CAST(count(*) FILTER (WHERE {c} = '-inf'::DOUBLE) AS BIGINT) AS neg_inf FROM {source}")
    return (f"WITH ratios AS ({RATIO_FEATURES_SQL}),\nall_cols AS (\n" + "\nUNION ALL\n".join(parts)
            + ")\nSELECT * FROM all_cols WHERE pos_inf + neg_inf > 0\n")


NONFINITE_PROFILE_SQL = _nonfinite_sql()
