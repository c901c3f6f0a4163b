"""Jobs placing applicants against the population, and distribution views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import presets
from riskframe.functions.columns import col, numeric_columns
from riskframe.operators import position, sampling
from riskframe.operators.features import days_to_years
from riskframe.session import run_dir
from riskframe.sources.tables import csv_sink, load

KEY = "SK_ID_CURR"


def peer_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each test applicant's value against the population mean and median."""
    return position.peer_comparison(load(spark, root, "application_test"), KEY, presets.POSITION_NUMERIC)


def numeric_position(spark: SparkSession, root: str) -> DataFrame:
    """Percentile rank of each test applicant's value, with population range and spread."""
    return position.numeric_position(load(spark, root, "application_test"), KEY, presets.POSITION_NUMERIC)


def category_position(spark: SparkSession, root: str) -> DataFrame:
    """How many test applicants share each applicant's category."""
    return position.category_position(load(spark, root, "application_test"), KEY, presets.POSITION_CATEGORICAL)


def available_variables(spark: SparkSession, root: str) -> DataFrame:
    """The variables each test applicant has a value for, tagged numeric or categorical."""
    return position.available_variables(load(spark, root, "application_test"), KEY)


def bivariate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Income against credit of the test population, flagging applicants of distribution requests."""
    requests = load(spark, root, "score_requests")
    asked = requests.where(F.col("route") == "/client_distribution").select(F.col("client_id").alias(KEY))
    return position.bivariate_pairs(load(spark, root, "application_test"), KEY, "AMT_INCOME_TOTAL",
                                    "AMT_CREDIT", asked)


def iqr_bands(spark: SparkSession, root: str) -> DataFrame:
    """Annuity of each training applicant banded by its quartiles."""
    return position.iqr_bands(load(spark, root, "application_train"), KEY, "AMT_ANNUITY")


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of income per income type."""
    return position.box_stats(load(spark, root, "application_train"), "AMT_INCOME_TOTAL", "NAME_INCOME_TYPE")


def histogram_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-bin age histogram per class on shared edges."""
    train = load(spark, root, "application_train")
    return position.histogram_by_class(train, days_to_years(col("DAYS_BIRTH")), "TARGET", 30)


def kde_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian density of the third external score per class."""
    return position.kde_by_class(load(spark, root, "application_train"), "EXT_SOURCE_3", "TARGET", 200)


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Columns most positively and most negatively correlated with default."""
    train = load(spark, root, "application_train")
    return position.target_correlation(train, "TARGET", numeric_columns(train, exclude=(KEY, "TARGET")), 15)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise correlations of the label, the three external scores and age."""
    return position.correlation_matrix(load(spark, root, "application_train"),
                                       ["TARGET", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH"])


def applicant_card(spark: SparkSession, root: str) -> DataFrame:
    """Personal and credit details of each test applicant as field-value rows."""
    return position.entity_card(load(spark, root, "application_test"), KEY, presets.CARD_FIELDS)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """70/30 split of the labelled applicants by key draw."""
    return sampling.holdout_split(load(spark, root, "application_train"), KEY, 0.3)


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five folds preserving the default rate."""
    return sampling.stratified_folds(load(spark, root, "application_train"), KEY, "TARGET", 5)


def position_request_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answer each client-position request: where the applicant stands on each requested variable."""
    test = load(spark, root, "application_test")
    requests = (load(spark, root, "score_requests").where(F.col("route") == "/client_position")
                .groupBy("request_id").agg(F.min_by(F.struct("client_id", "variables"), F.col("received_at")).alias("r"))
                .select("request_id", "r.client_id", F.explode(F.array_distinct("r.variables")).alias("variable")))
    kinds = position.variable_kinds(test, exclude=(KEY,))
    kind_df = spark.createDataFrame(kinds, "variable string, kind string")
    known = test.select(F.col(KEY).alias("client_id")).distinct().withColumn("__known", F.lit(True))
    asked = requests.join(known, "client_id", "left").join(F.broadcast(kind_df), "variable", "left")
    numeric = [c for c, k in kinds if k == "numeric"]
    categorical = [c for c, k in kinds if k == "categorical"]
    num = position.numeric_position(test, KEY, numeric).select(
        F.col(KEY).alias("client_id"), "variable", "percentile")
    cat = position.category_position(test, KEY, categorical).select(
        F.col(KEY).alias("client_id"), "variable", "share")
    status = (F.when(F.col("client_id").isNull() | F.col("__known").isNull(), "unknown_client")
               .when(F.col("kind").isNull(), "unknown_variable").otherwise("ok"))
    out = (asked.withColumn("status", status)
                .join(num, ["client_id", "variable"], "left").join(cat, ["client_id", "variable"], "left"))
    ok = F.col("status") == "ok"
    return out.select("request_id", "variable", "status",
                      F.when(ok, F.col("kind")).alias("kind"),
                      F.when(ok & (F.col("kind") == "numeric"), F.col("percentile")).alias("percentile"),
                      F.when(ok & (F.col("kind") == "categorical"), F.col("share")).alias("share"))


def dashboard_extract(spark: SparkSession, root: str) -> DataFrame:
    """The fixed-size applicant sample of the dashboard; its features and raw rows are written as CSV."""
    from riskframe.plans.features import fit_feature_build, widened_applicants
    test = load(spark, root, "application_test")
    sample = sampling.fixed_size_sample(test, KEY, 5000, "sample")
    out = run_dir(spark, "dashboard_extract")
    sample.write.parquet(f"{out}/sample")
    sample = spark.read.parquet(f"{out}/sample")
    build, _ = fit_feature_build(spark, root)
    chosen = test.join(sample.select(KEY), KEY, "left_semi")
    csv_sink(build.transform(widened_applicants(spark, root, chosen)), f"{out}/features_csv")
    csv_sink(chosen, f"{out}/raw_csv")
    return sample


# Equivalent SQL (DuckDB dialect, tables registered as views under their names).

def _draw_sql(salt: str) -> str:
    return (f"CAST(CAST('0x' || substr(md5(concat('{salt}', ':', CAST(SK_ID_CURR AS VARCHAR))), 1, 8) AS BIGINT)"
            " AS DOUBLE) / 4294967296")


HOLDOUT_SPLIT_SQL = f"""
WITH r AS (SELECT SK_ID_CURR, row_number() OVER (ORDER BY {_draw_sql('holdout')}, SK_ID_CURR) AS rk,
                  count(*) OVER () AS n FROM application_train)
SELECT SK_ID_CURR, CASE WHEN rk <= ceil(0.3 * n) THEN 'valid' ELSE 'train' END AS part FROM r
"""

STRATIFIED_FOLDS_SQL = f"""
SELECT SK_ID_CURR, CAST(TARGET AS INTEGER) AS TARGET,
       CAST((row_number() OVER (PARTITION BY TARGET ORDER BY {_draw_sql('fold')}, SK_ID_CURR) - 1) % 5 AS INTEGER) AS fold
FROM application_train
"""

NUMERIC_POSITION_SQL = """
WITH long AS (SELECT * FROM (SELECT SK_ID_CURR, CAST(AMT_INCOME_TOTAL AS DOUBLE) AMT_INCOME_TOTAL,
                               CAST(AMT_CREDIT AS DOUBLE) AMT_CREDIT, CAST(AMT_ANNUITY AS DOUBLE) AMT_ANNUITY,
                               CAST(DAYS_BIRTH AS DOUBLE) DAYS_BIRTH, CAST(EXT_SOURCE_2 AS DOUBLE) EXT_SOURCE_2
                        FROM application_test) UNPIVOT INCLUDE NULLS (value FOR variable IN (AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, EXT_SOURCE_2))),
stats AS (SELECT variable, min(value) pop_min, max(value) pop_max, stddev_samp(value) pop_std,
                 count(value) n FROM long GROUP BY variable)
SELECT l.SK_ID_CURR, l.variable, l.value, s.pop_min, s.pop_max, s.pop_std,
  CASE WHEN l.value IS NULL THEN NULL ELSE
    50.0 * ((SELECT count(*) FROM long x WHERE x.variable = l.variable AND x.value < l.value)
          + (SELECT count(*) FROM long x WHERE x.variable = l.variable AND x.value <= l.value)
          + CASE WHEN (SELECT count(*) FROM long x WHERE x.variable = l.variable AND x.value = l.value) > 0
                 THEN 1 ELSE 0 END) / s.n END AS percentile
FROM long l JOIN stats s ON l.variable = s.variable
"""

CATEGORY_POSITION_SQL = """
WITH long AS (SELECT * FROM (SELECT SK_ID_CURR, CODE_GENDER, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, OCCUPATION_TYPE,
                              NAME_INCOME_TYPE FROM application_test) UNPIVOT INCLUDE NULLS (category FOR variable IN (CODE_GENDER, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, OCCUPATION_TYPE, NAME_INCOME_TYPE))),
counts AS (SELECT variable, category, count(*) c FROM long WHERE category IS NOT NULL GROUP BY ALL),
nn AS (SELECT variable, count(category) n FROM long GROUP BY variable)
SELECT l.SK_ID_CURR, l.variable, l.category, CAST(c.c AS BIGINT) AS category_count, c.c / nn.n AS share
FROM long l LEFT JOIN counts c ON l.variable = c.variable AND l.category = c.category
JOIN nn ON l.variable = nn.variable
"""

PEER_COMPARISON_SQL = """
WITH long AS (SELECT * FROM (SELECT SK_ID_CURR, CAST(AMT_INCOME_TOTAL AS DOUBLE) AMT_INCOME_TOTAL,
                               CAST(AMT_CREDIT AS DOUBLE) AMT_CREDIT, CAST(AMT_ANNUITY AS DOUBLE) AMT_ANNUITY,
                               CAST(DAYS_BIRTH AS DOUBLE) DAYS_BIRTH, CAST(EXT_SOURCE_2 AS DOUBLE) EXT_SOURCE_2
                        FROM application_test) UNPIVOT INCLUDE NULLS (value FOR variable IN (AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, EXT_SOURCE_2))),
s AS (SELECT variable, avg(value) pop_mean, quantile_cont(value, 0.5) pop_median FROM long GROUP BY variable)
SELECT l.SK_ID_CURR, l.variable, l.value, s.pop_mean, s.pop_median, l.value - s.pop_mean AS diff_mean,
       l.value - s.pop_median AS diff_median
FROM long l JOIN s ON l.variable = s.variable
"""

CORRELATION_MATRIX_SQL = """
WITH t AS (SELECT CAST(TARGET AS DOUBLE) TARGET, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3,
                  CAST(DAYS_BIRTH AS DOUBLE) DAYS_BIRTH FROM application_train),
names AS (SELECT unnest(['TARGET', 'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3', 'DAYS_BIRTH']) AS n),
long AS (SELECT * FROM (SELECT row_number() OVER () AS rid, * FROM t) UNPIVOT INCLUDE NULLS (v FOR n IN (TARGET, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, DAYS_BIRTH)))
SELECT a.n AS a, b.n AS b,
       CASE WHEN regr_sxx(y.v, x.v) > 0 AND regr_syy(y.v, x.v) > 0
            THEN regr_sxy(y.v, x.v) / sqrt(regr_sxx(y.v, x.v) * regr_syy(y.v, x.v)) END AS r
FROM names a, names b JOIN long x ON true JOIN long y ON x.rid = y.rid
WHERE x.n = a.n AND y.n = b.n
GROUP BY a.n, b.n
"""

BOX_STATS_SQL = """
WITH v AS (SELECT NAME_INCOME_TYPE, CAST(AMT_INCOME_TOTAL AS DOUBLE) x FROM application_train
           WHERE AMT_INCOME_TOTAL IS NOT NULL AND NAME_INCOME_TYPE IS NOT NULL),
q AS (SELECT NAME_INCOME_TYPE, count(*) n, quantile_cont(x, 0.25) q1, quantile_cont(x, 0.5) median,
             quantile_cont(x, 0.75) q3 FROM v GROUP BY NAME_INCOME_TYPE)
SELECT q.NAME_INCOME_TYPE, CAST(n AS BIGINT) n, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM q JOIN v ON q.NAME_INCOME_TYPE = v.NAME_INCOME_TYPE
GROUP BY q.NAME_INCOME_TYPE, n, q1, median, q3
"""

IQR_BANDS_SQL = """
WITH q AS (SELECT quantile_cont(AMT_ANNUITY, 0.25) q1, quantile_cont(AMT_ANNUITY, 0.75) q3 FROM application_train)
SELECT SK_ID_CURR, CAST(AMT_ANNUITY AS DOUBLE) AS value,
       CASE WHEN AMT_ANNUITY IS NULL THEN NULL WHEN AMT_ANNUITY < q1 THEN 'low' WHEN AMT_ANNUITY < q3 THEN 'moderate'
            WHEN AMT_ANNUITY < q3 + 1.5 * (q3 - q1) THEN 'high' ELSE 'very high' END AS band
FROM application_train, q
"""

BIVARIATE_PAIRS_SQL = """
SELECT SK_ID_CURR, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS x, CAST(AMT_CREDIT AS DOUBLE) AS y,
       SK_ID_CURR IN (SELECT client_id FROM score_requests
                      WHERE route = '/client_distribution' AND client_id IS NOT NULL) AS is_selected
FROM application_test WHERE AMT_INCOME_TOTAL IS NOT NULL AND AMT_CREDIT IS NOT NULL
"""

HISTOGRAM_BY_CLASS_SQL = """
WITH a AS (SELECT CAST(TARGET AS INTEGER) AS TARGET, abs(DAYS_BIRTH) / 365.0 AS age FROM application_train),
e AS (SELECT min(age) lo, max(age) hi, (max(age) - min(age)) / 30.0 AS w FROM a),
b AS (SELECT TARGET, CASE WHEN w = 0 THEN 0 ELSE least(CAST(floor((age - lo) / w) AS INTEGER), 29) END AS bin
      FROM a, e WHERE age IS NOT NULL),
grid AS (SELECT DISTINCT a.TARGET, CAST(g.bin AS INTEGER) AS bin FROM a, range(30) g(bin))
SELECT grid.TARGET, grid.bin, e.lo + grid.bin * e.w AS lo, e.lo + (grid.bin + 1) * e.w AS hi,
       CAST(count(b.bin) AS BIGINT) AS count
FROM grid CROSS JOIN e LEFT JOIN b ON b.TARGET = grid.TARGET AND b.bin = grid.bin
GROUP BY grid.TARGET, grid.bin, e.lo, e.w
"""

KDE_BY_CLASS_SQL = """
WITH v AS (SELECT CAST(TARGET AS INTEGER) AS TARGET, EXT_SOURCE_3 AS x FROM application_train WHERE EXT_SOURCE_3 IS NOT NULL),
p AS (SELECT TARGET, count(*) n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) mn, max(x) mx FROM v GROUP BY TARGET),
g AS (SELECT TARGET, CAST(i AS INTEGER) AS point, n, h,
             (mn - 3 * h) + i * ((mx + 3 * h) - (mn - 3 * h)) / 199.0 AS gx FROM p, range(200) r(i))
SELECT g.TARGET, g.point, g.gx AS x,
       sum(exp(-pow(g.gx - v.x, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON g.TARGET = v.TARGET
GROUP BY g.TARGET, g.point, g.gx, g.n, g.h
"""

TARGET_CORRELATION_SQL = """
WITH long AS (SELECT y, column_name, value FROM
                (SELECT CAST(TARGET AS DOUBLE) AS y,
                        COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR,
                                           FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE,
                                           NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE,
                                           WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, FONDKAPREMONT_MODE,
                                           HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE))::DOUBLE
                 FROM application_train)
              UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (y))))),
r AS (SELECT column_name,
             CASE WHEN regr_sxx(y, value) > 0 AND regr_syy(y, value) > 0
                  THEN regr_sxy(y, value) / sqrt(regr_sxx(y, value) * regr_syy(y, value)) END AS r
      FROM long GROUP BY column_name),
ranked AS (SELECT 'highest' AS side, CAST(row_number() OVER (ORDER BY r DESC, column_name) AS INTEGER) AS rank,
                  column_name, r FROM r WHERE r IS NOT NULL
           UNION ALL
           SELECT 'lowest', CAST(row_number() OVER (ORDER BY r ASC, column_name) AS INTEGER), column_name, r
           FROM r WHERE r IS NOT NULL)
SELECT side, rank, column_name, r FROM ranked WHERE rank <= 15
"""

_TEST_STRINGS = ("NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, "
                 "NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, "
                 "WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, FONDKAPREMONT_MODE, HOUSETYPE_MODE, "
                 "WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE")

AVAILABLE_VARIABLES_SQL = f"""
SELECT SK_ID_CURR, variable, CASE WHEN variable IN ({', '.join(repr(c) for c in _TEST_STRINGS.split(', '))})
                                  THEN 'categorical' ELSE 'numeric' END AS kind
FROM (SELECT SK_ID_CURR, COLUMNS(* EXCLUDE (SK_ID_CURR))::VARCHAR FROM application_test)
UNPIVOT (value FOR variable IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
"""

APPLICANT_CARD_SQL = """
WITH t AS (SELECT SK_ID_CURR, CODE_GENDER, CAST(CNT_CHILDREN AS VARCHAR) CNT_CHILDREN, FLAG_OWN_CAR, FLAG_OWN_REALTY,
                  NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, NAME_EDUCATION_TYPE, NAME_INCOME_TYPE, OCCUPATION_TYPE,
                  CAST(AMT_INCOME_TOTAL AS VARCHAR) AMT_INCOME_TOTAL, NAME_CONTRACT_TYPE,
                  CAST(AMT_CREDIT AS VARCHAR) AMT_CREDIT, CAST(AMT_ANNUITY AS VARCHAR) AMT_ANNUITY,
                  CAST(AMT_GOODS_PRICE AS VARCHAR) AMT_GOODS_PRICE FROM application_test)
SELECT SK_ID_CURR,
       CASE WHEN field IN ('NAME_CONTRACT_TYPE', 'AMT_CREDIT', 'AMT_ANNUITY', 'AMT_GOODS_PRICE') THEN 'credit'
            ELSE 'personal' END AS section,
       field, coalesce(value, 'N/A') AS value
FROM t UNPIVOT INCLUDE NULLS (value FOR field IN (CODE_GENDER, CNT_CHILDREN, FLAG_OWN_CAR, FLAG_OWN_REALTY,
     NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, NAME_EDUCATION_TYPE, NAME_INCOME_TYPE, OCCUPATION_TYPE, AMT_INCOME_TOTAL,
     NAME_CONTRACT_TYPE, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE))
"""

POSITION_REQUEST_ANSWERS_SQL = f"""
WITH req AS (SELECT request_id, arg_min(client_id, received_at) AS client_id, arg_min(variables, received_at) AS variables
             FROM score_requests WHERE route = '/client_position' GROUP BY request_id),
asked AS (SELECT DISTINCT request_id, client_id, unnest(variables) AS variable FROM req),
cols AS (SELECT column_name AS variable,
                CASE WHEN data_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS kind
         FROM information_schema.columns WHERE table_name = 'application_test' AND column_name <> 'SK_ID_CURR'),
num AS (SELECT SK_ID_CURR, variable, value FROM (SELECT SK_ID_CURR, COLUMNS(* EXCLUDE (SK_ID_CURR, {_TEST_STRINGS}))::DOUBLE
                                                 FROM application_test)
        UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
vc AS (SELECT variable, value, count(*) AS c FROM num WHERE value IS NOT NULL GROUP BY ALL),
cum AS (SELECT variable, value, c, sum(c) OVER (PARTITION BY variable ORDER BY value) AS r,
               sum(c) OVER (PARTITION BY variable) AS n FROM vc),
pct AS (SELECT num.SK_ID_CURR, num.variable,
               CASE WHEN num.value IS NOT NULL THEN 50.0 * ((cum.r - cum.c) + cum.r + 1) / cum.n END AS percentile
        FROM num LEFT JOIN cum ON num.variable = cum.variable AND num.value = cum.value),
cat AS (SELECT SK_ID_CURR, variable, value FROM (SELECT SK_ID_CURR, {_TEST_STRINGS} FROM application_test)
        UNPIVOT INCLUDE NULLS (value FOR variable IN ({_TEST_STRINGS}))),
shr AS (SELECT SK_ID_CURR, variable,
               CASE WHEN value IS NULL THEN NULL ELSE
                 count(*) OVER (PARTITION BY variable, value) / count(value) OVER (PARTITION BY variable) END AS share
        FROM cat),
known AS (SELECT DISTINCT SK_ID_CURR FROM application_test),
a AS (SELECT asked.*, cols.kind,
             CASE WHEN asked.client_id IS NULL OR asked.client_id NOT IN (SELECT SK_ID_CURR FROM known) THEN 'unknown_client'
                  WHEN cols.kind IS NULL THEN 'unknown_variable' ELSE 'ok' END AS status
      FROM asked LEFT JOIN cols ON asked.variable = cols.variable)
SELECT a.request_id, a.variable, a.status, CASE WHEN a.status = 'ok' THEN a.kind END AS kind,
       CASE WHEN a.status = 'ok' AND a.kind = 'numeric' THEN pct.percentile END AS percentile,
       CASE WHEN a.status = 'ok' AND a.kind = 'categorical' THEN shr.share END AS share
FROM a LEFT JOIN pct ON pct.SK_ID_CURR = a.client_id AND pct.variable = a.variable
       LEFT JOIN shr ON shr.SK_ID_CURR = a.client_id AND shr.variable = a.variable
"""

DASHBOARD_EXTRACT_SQL = f"""
SELECT SK_ID_CURR, CAST(rk AS INTEGER) AS sample_rank
FROM (SELECT SK_ID_CURR, row_number() OVER (ORDER BY {_draw_sql('sample')}, SK_ID_CURR) AS rk FROM application_test)
WHERE rk <= 5000
"""
