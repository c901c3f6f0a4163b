"""Feature jobs: cleaning, bands, ratios, polynomial terms, encodings, scaling and the full matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import presets
from riskframe.functions.columns import col
from riskframe.operators import features as fx
from riskframe.operators.matrix import KEY, FeatureBuild, widen
from riskframe.session import run_dir, stored
from riskframe.sources.tables import applicants, load


def applicant_age_years(spark: SparkSession, root: str) -> DataFrame:
    """Positive days since birth and age in years for every applicant."""
    apps = applicants(spark, root)
    return apps.select(KEY, F.abs(col("DAYS_BIRTH")).alias("DAYS_BIRTH"),
                       fx.days_to_years(col("DAYS_BIRTH")).alias("AGE"))


def age_band_assign(spark: SparkSession, root: str) -> DataFrame:
    """Right-closed and left-closed five-year age band of every applicant."""
    age = fx.days_to_years(col("DAYS_BIRTH"))
    return applicants(spark, root).select(
        KEY, age.alias("age"), fx.band_label(age, presets.AGE_EDGES, "right").alias("band_right"),
        fx.band_label(age, presets.AGE_EDGES, "left").alias("band_left"))


def employment_sentinel_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flag the not-employed sentinel in DAYS_EMPLOYED and replace it by null."""
    days = col("DAYS_EMPLOYED")
    return applicants(spark, root).select(
        KEY, fx.sentinel_to_null(days, presets.DAYS_SENTINEL).alias("DAYS_EMPLOYED"),
        fx.sentinel_flag(days, presets.DAYS_SENTINEL).alias("DAYS_EMPLOYED_ANOM"))


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Credit, annuity, income and employment ratios, with fills fitted on training applicants."""
    fitted = fx.RatioFeatures.fit(load(spark, root, "application_train"), presets.DAYS_SENTINEL)
    return applicants(spark, root).select(KEY, *fitted.exprs())


def polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    """Degree-3 terms of the external scores and age in days, medians fitted on training applicants."""
    fitted = fx.PolynomialFeatures.fit(load(spark, root, "application_train"), presets.POLYNOMIAL_INPUTS)
    return applicants(spark, root).select(KEY, *fitted.exprs())


def median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Numeric applicant columns with nulls replaced by training medians."""
    fitted = fx.MedianImputer.fit(load(spark, root, "application_train"), presets.IMPUTED_COLUMNS)
    return fitted.transform(applicants(spark, root), keep=[KEY])


def label_encode_binary(spark: SparkSession, root: str) -> DataFrame:
    """Two-valued attributes as 0/1 with training levels; an unseen value fails the job."""
    fitted = fx.BinaryEncoder.fit(load(spark, root, "application_train"), presets.BINARY_ENCODED)
    return applicants(spark, root).select(KEY, *[fitted.expr(c) for c in presets.BINARY_ENCODED])


def one_hot_drop_first(spark: SparkSession, root: str) -> DataFrame:
    """Indicator rows for the multi-valued attributes, levels frozen from training applicants."""
    fitted = fx.OneHotDropFirst.fit(load(spark, root, "application_train"), presets.ONE_HOT)
    return fitted.long(applicants(spark, root), KEY)


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Numeric applicant columns rescaled to the training range, not clipped."""
    fitted = fx.MinMaxScaler.fit(load(spark, root, "application_train"), presets.SCALED_COLUMNS)
    return fitted.transform(applicants(spark, root), keep=[KEY])


def sanitized_feature_names(spark: SparkSession, root: str) -> DataFrame:
    """Training column names and indicator names made safe for model training, with collisions."""
    train = load(spark, root, "application_train")
    onehot = fx.OneHotDropFirst.fit(train, presets.ONE_HOT)
    names = train.columns + [name for _, _, name in onehot.indicators()]
    return spark.createDataFrame(fx.sanitized_names(names), "name string, sanitized string, collision boolean")


def widened_applicants(spark: SparkSession, root: str, apps: DataFrame) -> DataFrame:
    """``apps`` cleaned, with both history roll-ups attached: the input of the feature build."""
    return widen(apps, load(spark, root, "bureau"), load(spark, root, "bureau_balance"),
                 load(spark, root, "previous_application"), load(spark, root, "credit_card_balance"),
                 load(spark, root, "installments_payments"), load(spark, root, "pos_cash_balance"))


def fit_feature_build(spark: SparkSession, root: str, fit_rows: DataFrame | None = None) -> tuple[FeatureBuild, DataFrame]:
    """Fit the feature build on training applicants; returns it and the widened table of all applicants.

    ``fit_rows`` narrows the fit to its keys. The widened table is written to
    the shared folder, so the several fitting passes and the later model fits
    do not recompute the roll-ups and read only the columns they need.
    """
    widened = stored(widened_applicants(spark, root, applicants(spark, root)), "widened")
    fit_on = widened.where(F.col("TARGET").isNotNull())
    if fit_rows is not None:
        fit_on = fit_on.join(fit_rows.select(KEY), KEY, "left_semi")
    return FeatureBuild.fit(fit_on), widened


def training_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The full feature matrix of training and test applicants; state and matrix are written."""
    build, widened = fit_feature_build(spark, root)
    out = run_dir(spark, "training_matrix")
    build.save(spark, f"{out}/state")
    build.transform(widened).write.parquet(f"{out}/matrix")
    return spark.read.parquet(f"{out}/matrix")


def scoring_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Test applicants through the frozen training build, reloaded from disk, in the training layout."""
    build, _ = fit_feature_build(spark, root)
    out = run_dir(spark, "scoring_matrix")
    build.save(spark, f"{out}/state")
    frozen = FeatureBuild.load(spark, f"{out}/state")
    test = load(spark, root, "application_test")
    return frozen.transform(widened_applicants(spark, root, test))


# Equivalent SQL (DuckDB dialect, tables registered as views under their names).

APPLICANT_AGE_YEARS_SQL = """
SELECT SK_ID_CURR, abs(DAYS_BIRTH) AS DAYS_BIRTH, abs(DAYS_BIRTH) / 365.0 AS AGE
FROM (SELECT SK_ID_CURR, DAYS_BIRTH FROM application_train UNION ALL SELECT SK_ID_CURR, DAYS_BIRTH FROM application_test)
"""

EMPLOYMENT_SENTINEL_FLAGS_SQL = """
SELECT SK_ID_CURR, nullif(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED,
       coalesce(DAYS_EMPLOYED = 365243, false) AS DAYS_EMPLOYED_ANOM
FROM (SELECT SK_ID_CURR, DAYS_EMPLOYED FROM application_train UNION ALL
      SELECT SK_ID_CURR, DAYS_EMPLOYED FROM application_test)
"""

MINMAX_SCALE_SQL = """
WITH b AS (SELECT min(AMT_INCOME_TOTAL) a0, max(AMT_INCOME_TOTAL) a1, min(AMT_CREDIT) c0, max(AMT_CREDIT) c1,
                  min(DAYS_BIRTH) d0, max(DAYS_BIRTH) d1, min(EXT_SOURCE_2) e0, max(EXT_SOURCE_2) e1,
                  min(CNT_CHILDREN) n0, max(CNT_CHILDREN) n1 FROM application_train),
apps AS (SELECT SK_ID_CURR, AMT_INCOME_TOTAL, AMT_CREDIT, DAYS_BIRTH, EXT_SOURCE_2, CNT_CHILDREN FROM application_train
         UNION ALL SELECT SK_ID_CURR, AMT_INCOME_TOTAL, AMT_CREDIT, DAYS_BIRTH, EXT_SOURCE_2, CNT_CHILDREN FROM application_test)
SELECT SK_ID_CURR,
  CASE WHEN a1 = a0 THEN CASE WHEN AMT_INCOME_TOTAL IS NOT NULL THEN 0.0 END ELSE (AMT_INCOME_TOTAL - a0) / (a1 - a0) END AS AMT_INCOME_TOTAL,
  CASE WHEN c1 = c0 THEN CASE WHEN AMT_CREDIT IS NOT NULL THEN 0.0 END ELSE (AMT_CREDIT - c0) / (c1 - c0) END AS AMT_CREDIT,
  CASE WHEN d1 = d0 THEN CASE WHEN DAYS_BIRTH IS NOT NULL THEN 0.0 END ELSE (DAYS_BIRTH - d0) / (d1 - d0) END AS DAYS_BIRTH,
  CASE WHEN e1 = e0 THEN CASE WHEN EXT_SOURCE_2 IS NOT NULL THEN 0.0 END ELSE (EXT_SOURCE_2 - e0) / (e1 - e0) END AS EXT_SOURCE_2,
  CASE WHEN n1 = n0 THEN CASE WHEN CNT_CHILDREN IS NOT NULL THEN 0.0 END ELSE (CNT_CHILDREN - n0) / (n1 - n0) END AS CNT_CHILDREN
FROM apps, b
"""

RATIO_FEATURES_SQL = """
WITH m AS (SELECT quantile_cont(AMT_ANNUITY, 0.5) AS ann,
                  quantile_cont(nullif(DAYS_EMPLOYED, 365243), 0.5) AS emp FROM application_train),
apps AS (SELECT SK_ID_CURR, AMT_CREDIT, AMT_INCOME_TOTAL, AMT_ANNUITY, DAYS_EMPLOYED, DAYS_BIRTH FROM application_train
         UNION ALL SELECT SK_ID_CURR, AMT_CREDIT, AMT_INCOME_TOTAL, AMT_ANNUITY, DAYS_EMPLOYED, DAYS_BIRTH FROM application_test),
f AS (SELECT SK_ID_CURR, AMT_CREDIT, AMT_INCOME_TOTAL, coalesce(AMT_ANNUITY, m.ann) AS ann,
             coalesce(nullif(DAYS_EMPLOYED, 365243), m.emp) AS emp, DAYS_BIRTH FROM apps, m)
SELECT SK_ID_CURR,
  CAST(AMT_CREDIT AS DOUBLE) / nullif(AMT_INCOME_TOTAL, 0) AS CREDIT_INCOME_PERCENT,
  CAST(ann AS DOUBLE) / nullif(AMT_INCOME_TOTAL, 0) AS ANNUITY_INCOME_PERCENT,
  CAST(ann AS DOUBLE) / nullif(AMT_CREDIT, 0) AS CREDIT_TERM,
  CAST(emp AS DOUBLE) / nullif(DAYS_BIRTH, 0) AS DAYS_EMPLOYED_PERCENT
FROM f
"""

MEDIAN_IMPUTE_SQL = """
WITH m AS (SELECT quantile_cont(AMT_ANNUITY, 0.5) a, quantile_cont(AMT_GOODS_PRICE, 0.5) b,
                  quantile_cont(EXT_SOURCE_1, 0.5) c, quantile_cont(EXT_SOURCE_2, 0.5) d,
                  quantile_cont(EXT_SOURCE_3, 0.5) e, quantile_cont(OWN_CAR_AGE, 0.5) f,
                  quantile_cont(CNT_FAM_MEMBERS, 0.5) g, quantile_cont(DAYS_LAST_PHONE_CHANGE, 0.5) h,
                  quantile_cont(AMT_REQ_CREDIT_BUREAU_YEAR, 0.5) i, quantile_cont(APARTMENTS_AVG, 0.5) j
           FROM application_train),
apps AS (SELECT SK_ID_CURR, AMT_ANNUITY, AMT_GOODS_PRICE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, OWN_CAR_AGE,
                CNT_FAM_MEMBERS, DAYS_LAST_PHONE_CHANGE, AMT_REQ_CREDIT_BUREAU_YEAR, APARTMENTS_AVG FROM application_train
         UNION ALL
         SELECT SK_ID_CURR, AMT_ANNUITY, AMT_GOODS_PRICE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, OWN_CAR_AGE,
                CNT_FAM_MEMBERS, DAYS_LAST_PHONE_CHANGE, AMT_REQ_CREDIT_BUREAU_YEAR, APARTMENTS_AVG FROM application_test)
SELECT SK_ID_CURR,
  CAST(coalesce(AMT_ANNUITY, m.a, 0) AS DOUBLE) AMT_ANNUITY, CAST(coalesce(AMT_GOODS_PRICE, m.b, 0) AS DOUBLE) AMT_GOODS_PRICE,
  CAST(coalesce(EXT_SOURCE_1, m.c, 0) AS DOUBLE) EXT_SOURCE_1, CAST(coalesce(EXT_SOURCE_2, m.d, 0) AS DOUBLE) EXT_SOURCE_2,
  CAST(coalesce(EXT_SOURCE_3, m.e, 0) AS DOUBLE) EXT_SOURCE_3, CAST(coalesce(OWN_CAR_AGE, m.f, 0) AS DOUBLE) OWN_CAR_AGE,
  CAST(coalesce(CNT_FAM_MEMBERS, m.g, 0) AS DOUBLE) CNT_FAM_MEMBERS,
  CAST(coalesce(DAYS_LAST_PHONE_CHANGE, m.h, 0) AS DOUBLE) DAYS_LAST_PHONE_CHANGE,
  CAST(coalesce(AMT_REQ_CREDIT_BUREAU_YEAR, m.i, 0) AS DOUBLE) AMT_REQ_CREDIT_BUREAU_YEAR,
  CAST(coalesce(APARTMENTS_AVG, m.j, 0) AS DOUBLE) APARTMENTS_AVG
FROM apps, m
"""

LABEL_ENCODE_BINARY_SQL = """
WITH apps AS (SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, FLAG_OWN_CAR, FLAG_OWN_REALTY FROM application_train
              UNION ALL SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, FLAG_OWN_CAR, FLAG_OWN_REALTY FROM application_test),
lv AS (SELECT min(NAME_CONTRACT_TYPE) a, min(FLAG_OWN_CAR) b, min(FLAG_OWN_REALTY) c FROM application_train)
SELECT SK_ID_CURR, CAST(NAME_CONTRACT_TYPE <> a AS INTEGER) AS NAME_CONTRACT_TYPE,
       CAST(FLAG_OWN_CAR <> b AS INTEGER) AS FLAG_OWN_CAR, CAST(FLAG_OWN_REALTY <> c AS INTEGER) AS FLAG_OWN_REALTY
FROM apps, lv
"""

AGE_BAND_ASSIGN_SQL = """
WITH a AS (SELECT SK_ID_CURR, abs(DAYS_BIRTH) / 365.0 AS age FROM
           (SELECT SK_ID_CURR, DAYS_BIRTH FROM application_train UNION ALL SELECT SK_ID_CURR, DAYS_BIRTH FROM application_test)),
r AS (SELECT SK_ID_CURR, age, CAST(ceil(age / 5) * 5 AS INTEGER) AS rh, CAST(floor(age / 5) * 5 AS INTEGER) AS ll FROM a)
SELECT SK_ID_CURR, age,
       CASE WHEN age > 20 AND age <= 70 THEN '(' || (rh - 5) || ', ' || rh || ']' END AS band_right,
       CASE WHEN age >= 20 AND age < 70 THEN '[' || ll || ', ' || (ll + 5) || ')' END AS band_left
FROM r
"""


def _polynomial_sql() -> str:
    inputs = list(presets.POLYNOMIAL_INPUTS)
    src = {c: (f"abs({c})" if c == "DAYS_BIRTH" else c) for c in inputs}
    medians = ", ".join(f"quantile_cont(CAST({src[c]} AS DOUBLE), 0.5) AS m_{c}" for c in inputs)
    filled = ", ".join(f"coalesce(CAST({src[c]} AS DOUBLE), m.m_{c}) AS f_{c}" for c in inputs)
    terms = ", ".join(" * ".join(f"f_{inputs[i]}" for i in combo) + f' AS "{name}"'
                      for name, combo in fx.polynomial_terms(inputs, 3))
    return f"""
WITH m AS (SELECT {medians} FROM application_train),
apps AS (SELECT SK_ID_CURR, {', '.join(inputs)} FROM application_train
         UNION ALL SELECT SK_ID_CURR, {', '.join(inputs)} FROM application_test),
f AS (SELECT SK_ID_CURR, {filled} FROM apps, m)
SELECT SK_ID_CURR, 1.0 AS "1", {terms} FROM f
"""


POLYNOMIAL_FEATURES_SQL = _polynomial_sql()

_ONE_HOT = ", ".join(presets.ONE_HOT)

ONE_HOT_DROP_FIRST_SQL = f"""
WITH lv AS (SELECT DISTINCT column_name, value FROM (SELECT {_ONE_HOT} FROM application_train)
            UNPIVOT (value FOR column_name IN ({_ONE_HOT}))),
keep AS (SELECT column_name, value FROM lv QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY value) > 1),
apps AS (SELECT SK_ID_CURR, {_ONE_HOT} FROM application_train UNION ALL SELECT SK_ID_CURR, {_ONE_HOT} FROM application_test),
along AS (SELECT SK_ID_CURR, column_name, v FROM apps UNPIVOT INCLUDE NULLS (v FOR column_name IN ({_ONE_HOT})))
SELECT a.SK_ID_CURR, k.column_name AS source_column, k.column_name || '_' || k.value AS indicator,
       CASE WHEN a.v = k.value THEN 1.0 ELSE 0.0 END AS value
FROM along a JOIN keep k ON a.column_name = k.column_name
"""
