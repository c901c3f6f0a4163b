"""Drift jobs between training applicants (baseline) and test applicants (current)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import numeric_columns, string_columns
from riskframe.operators import drift
from riskframe.session import run_dir
from riskframe.sources.tables import load

KEY = "SK_ID_CURR"


def drift_wasserstein(spark: SparkSession, root: str) -> DataFrame:
    """Normed Wasserstein score of every numeric test column against training applicants."""
    train, test = load(spark, root, "application_train"), load(spark, root, "application_test")
    return drift.drift_wasserstein(train, test, numeric_columns(test, exclude=(KEY,)))


def drift_jensen_shannon(spark: SparkSession, root: str) -> DataFrame:
    """Jensen-Shannon score of every string test column against training applicants."""
    train, test = load(spark, root, "application_train"), load(spark, root, "application_test")
    return drift.drift_jensen_shannon(train, test, string_columns(test))


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-column drift with method, score and verdict; the report is written as a table."""
    train, test = load(spark, root, "application_train"), load(spark, root, "application_test")
    report = drift.drift_report(train, test, [c for c in test.columns if c != KEY])
    path = run_dir(spark, "drift_report")
    report.write.parquet(path)
    return spark.read.parquet(path)


# Equivalent SQL (DuckDB dialect, tables registered as views under their names).

_STRINGS = ("NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, "
            "NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, "
            "ORGANIZATION_TYPE, FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE")

DRIFT_JENSEN_SHANNON_SQL = f"""
WITH b AS (SELECT column_name, value FROM (SELECT {_STRINGS} FROM application_train)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_STRINGS}))),
c AS (SELECT column_name, value FROM (SELECT {_STRINGS} FROM application_test)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_STRINGS}))),
cols AS (SELECT DISTINCT column_name FROM c),
cb AS (SELECT column_name, value, count(*) n FROM b WHERE value IS NOT NULL GROUP BY ALL),
cc AS (SELECT column_name, value, count(*) n FROM c WHERE value IS NOT NULL GROUP BY ALL),
u AS (SELECT coalesce(cb.column_name, cc.column_name) AS column_name, coalesce(cb.n, 0) nb, coalesce(cc.n, 0) nc
      FROM cb FULL JOIN cc ON cb.column_name = cc.column_name AND cb.value = cc.value),
t AS (SELECT column_name, sum(nb) tb, sum(nc) tc FROM u GROUP BY column_name),
s AS (SELECT u.column_name, nb / tb AS p, nc / tc AS q FROM u JOIN t USING (column_name) WHERE tb > 0 AND tc > 0),
js AS (SELECT column_name,
              sqrt(greatest(0.5 * sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
                          + 0.5 * sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END), 0)) AS score
       FROM s GROUP BY column_name)
SELECT cols.column_name, js.score FROM cols LEFT JOIN js USING (column_name)
"""

DRIFT_WASSERSTEIN_SQL = f"""
WITH b AS (SELECT column_name, value FROM (SELECT COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET, {_STRINGS}))::DOUBLE
                                           FROM application_train)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
c AS (SELECT column_name, value FROM (SELECT COLUMNS(* EXCLUDE (SK_ID_CURR, {_STRINGS}))::DOUBLE FROM application_test)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
cols AS (SELECT DISTINCT column_name FROM c),
sd AS (SELECT column_name, stddev_pop(value) AS sd FROM b GROUP BY column_name),
cb AS (SELECT column_name, value, count(*) n FROM b WHERE value IS NOT NULL GROUP BY ALL),
cc AS (SELECT column_name, value, count(*) n FROM c WHERE value IS NOT NULL GROUP BY ALL),
u AS (SELECT coalesce(cb.column_name, cc.column_name) AS column_name, coalesce(cb.value, cc.value) AS value,
             coalesce(cb.n, 0) nb, coalesce(cc.n, 0) nc
      FROM cb FULL JOIN cc ON cb.column_name = cc.column_name AND cb.value = cc.value),
r AS (SELECT column_name, value,
             sum(nb) OVER (PARTITION BY column_name ORDER BY value) AS fb,
             sum(nc) OVER (PARTITION BY column_name ORDER BY value) AS fc,
             sum(nb) OVER (PARTITION BY column_name) AS tb, sum(nc) OVER (PARTITION BY column_name) AS tc,
             lead(value) OVER (PARTITION BY column_name ORDER BY value) AS nxt FROM u),
a AS (SELECT column_name, sum(coalesce(abs(fb / tb - fc / tc) * (nxt - value), 0)) AS area, max(tb) tb, max(tc) tc
      FROM r GROUP BY column_name)
SELECT cols.column_name, CASE WHEN a.tb > 0 AND a.tc > 0 THEN a.area / greatest(coalesce(sd.sd, 0), 0.001) END AS score
FROM cols LEFT JOIN a USING (column_name) LEFT JOIN sd USING (column_name)
"""

DRIFT_REPORT_SQL = f"""
WITH b AS (SELECT column_name, value FROM (SELECT COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET))::VARCHAR FROM application_train)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
c AS (SELECT column_name, value FROM (SELECT COLUMNS(* EXCLUDE (SK_ID_CURR))::VARCHAR FROM application_test)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
cols AS (SELECT DISTINCT column_name FROM c),
k AS (SELECT cols.column_name, count(DISTINCT b.value) AS k FROM cols LEFT JOIN b USING (column_name) GROUP BY ALL),
method AS (SELECT column_name,
                  CASE WHEN column_name IN ({', '.join(repr(x) for x in _STRINGS.split(', '))}) OR k <= 5
                       THEN 'jensen_shannon' ELSE 'wasserstein' END AS method FROM k),
cb AS (SELECT column_name, value, count(*) n FROM b WHERE value IS NOT NULL GROUP BY ALL),
cc AS (SELECT column_name, value, count(*) n FROM c WHERE value IS NOT NULL GROUP BY ALL),
u AS (SELECT coalesce(cb.column_name, cc.column_name) AS column_name, coalesce(cb.n, 0) nb, coalesce(cc.n, 0) nc
      FROM cb FULL JOIN cc ON cb.column_name = cc.column_name AND cb.value = cc.value),
t AS (SELECT column_name, sum(nb) tb, sum(nc) tc FROM u GROUP BY column_name),
s AS (SELECT u.column_name, nb / tb AS p, nc / tc AS q FROM u JOIN t USING (column_name) WHERE tb > 0 AND tc > 0),
js AS (SELECT column_name,
              sqrt(greatest(0.5 * sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
                          + 0.5 * sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END), 0)) AS score
       FROM s GROUP BY column_name),
ws AS ({DRIFT_WASSERSTEIN_SQL}),
rows AS (SELECT m.column_name, m.method,
                CASE WHEN m.method = 'wasserstein' THEN ws.score ELSE js.score END AS score
         FROM method m LEFT JOIN js USING (column_name) LEFT JOIN ws USING (column_name)),
flag AS (SELECT *, coalesce(score >= 0.1, false) AS drifted FROM rows)
SELECT column_name, method, score, drifted,
       CAST(count(*) FILTER (WHERE drifted) OVER () AS BIGINT) AS n_drifted,
       count(*) FILTER (WHERE drifted) OVER () / count(*) OVER () AS share_drifted,
       count(*) FILTER (WHERE drifted) OVER () / count(*) OVER () >= 0.5 AS dataset_drift
FROM flag
"""
