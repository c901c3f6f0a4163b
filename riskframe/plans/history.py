"""History roll-up jobs over the raw credit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import rollup
from riskframe.sources.tables import applicants, load


def bureau_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Bureau credits and monthly balances rolled up to one row per applicant."""
    return rollup.bureau_rollup(applicants(spark, root),
                                load(spark, root, "bureau"),
                                load(spark, root, "bureau_balance"))


def previous_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Earlier applications with card, instalment and POS histories, one row per applicant."""
    return rollup.previous_rollup(applicants(spark, root),
                                  load(spark, root, "previous_application"),
                                  card=load(spark, root, "credit_card_balance"),
                                  instalments=load(spark, root, "installments_payments"),
                                  pos=load(spark, root, "pos_cash_balance"))


def applicant_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: number of earlier applications and mean instalment paid across them."""
    previous = load(spark, root, "previous_application").select("SK_ID_PREV", "SK_ID_CURR")
    instalments = load(spark, root, "installments_payments").select("SK_ID_PREV", "AMT_PAYMENT")
    out = rollup.previous_rollup(applicants(spark, root), previous, instalments=instalments)
    return out.select("SK_ID_CURR", "PREVIOUS_APPLICATION_COUNT",
                      "PREV_APPL_MEAN_INSTALL_MEAN_AMT_PAYMENT")


# Equivalent SQL (DuckDB dialect, tables registered as views) for the instalment slice.
APPLICANT_HISTORY_FEATURES_SQL = """
WITH applicants AS (
  SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test),
per_loan AS (
  SELECT SK_ID_PREV, avg(AMT_PAYMENT) AS m FROM installments_payments
  WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV),
per_applicant AS (
  SELECT p.SK_ID_CURR, count(*) AS n, avg(l.m) AS mm
  FROM previous_application p LEFT JOIN per_loan l ON p.SK_ID_PREV = l.SK_ID_PREV
  WHERE p.SK_ID_CURR IS NOT NULL GROUP BY p.SK_ID_CURR)
SELECT a.SK_ID_CURR, CAST(pa.n AS BIGINT) AS PREVIOUS_APPLICATION_COUNT,
       pa.mm AS PREV_APPL_MEAN_INSTALL_MEAN_AMT_PAYMENT
FROM applicants a LEFT JOIN per_applicant pa ON a.SK_ID_CURR = pa.SK_ID_CURR
"""

# Equivalent SQL for the bureau roll-up.
BUREAU_ROLLUP_SQL = """
WITH applicants AS (
  SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test),
bal AS (
  SELECT SK_ID_BUREAU, avg(MONTHS_BALANCE) AS BUR_BAL_MEAN_MONTHS_BALANCE
  FROM bureau_balance GROUP BY SK_ID_BUREAU),
per_applicant AS (
  SELECT b.SK_ID_CURR, count(*) AS PREVIOUS_LOANS_COUNT,
    avg(DAYS_CREDIT) AS PREV_BUR_MEAN_DAYS_CREDIT,
    avg(CREDIT_DAY_OVERDUE) AS PREV_BUR_MEAN_CREDIT_DAY_OVERDUE,
    avg(DAYS_CREDIT_ENDDATE) AS PREV_BUR_MEAN_DAYS_CREDIT_ENDDATE,
    avg(DAYS_ENDDATE_FACT) AS PREV_BUR_MEAN_DAYS_ENDDATE_FACT,
    avg(AMT_CREDIT_MAX_OVERDUE) AS PREV_BUR_MEAN_AMT_CREDIT_MAX_OVERDUE,
    avg(CNT_CREDIT_PROLONG) AS PREV_BUR_MEAN_CNT_CREDIT_PROLONG,
    avg(AMT_CREDIT_SUM) AS PREV_BUR_MEAN_AMT_CREDIT_SUM,
    avg(AMT_CREDIT_SUM_DEBT) AS PREV_BUR_MEAN_AMT_CREDIT_SUM_DEBT,
    avg(AMT_CREDIT_SUM_LIMIT) AS PREV_BUR_MEAN_AMT_CREDIT_SUM_LIMIT,
    avg(AMT_CREDIT_SUM_OVERDUE) AS PREV_BUR_MEAN_AMT_CREDIT_SUM_OVERDUE,
    avg(DAYS_CREDIT_UPDATE) AS PREV_BUR_MEAN_DAYS_CREDIT_UPDATE,
    avg(AMT_ANNUITY) AS PREV_BUR_MEAN_AMT_ANNUITY,
    avg(bal.BUR_BAL_MEAN_MONTHS_BALANCE) AS PREV_BUR_MEAN_BUR_BAL_MEAN_MONTHS_BALANCE
  FROM bureau b LEFT JOIN bal ON b.SK_ID_BUREAU = bal.SK_ID_BUREAU
  GROUP BY b.SK_ID_CURR)
SELECT a.SK_ID_CURR, CAST(p.PREVIOUS_LOANS_COUNT AS BIGINT) AS PREVIOUS_LOANS_COUNT,
  p.* EXCLUDE (SK_ID_CURR, PREVIOUS_LOANS_COUNT)
FROM applicants a LEFT JOIN per_applicant p ON a.SK_ID_CURR = p.SK_ID_CURR
"""


def _numeric_columns(table: str, exclude=()) -> list[str]:
    """Numeric columns of a declared schema, read from its DDL text (no session needed)."""
    import re

    from riskframe.sources.schemas import DECLARED
    return [name for name, kind in re.findall(r"`([^`]+)` (\w+)", DECLARED[table])
            if kind in ("BIGINT", "INT", "DOUBLE") and name not in exclude]


def _previous_rollup_sql() -> str:
    children = [("credit_card_balance", "CARD_MEAN_"), ("installments_payments", "INSTALL_MEAN_"),
                ("pos_cash_balance", "POS_MEAN_")]
    ctes, joins, widened = [], [], []
    for i, (t, prefix) in enumerate(children):
        cols = _numeric_columns(t, exclude=("SK_ID_PREV", "SK_ID_CURR"))
        aggs = ", ".join(f"avg({c}) AS {prefix}{c}" for c in cols)
        ctes.append(f"c{i} AS (SELECT SK_ID_PREV, {aggs} FROM {t} WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV)")
        joins.append(f"LEFT JOIN c{i} ON p.SK_ID_PREV = c{i}.SK_ID_PREV")
        widened += [f"{prefix}{c}" for c in cols]
    own = _numeric_columns("previous_application", exclude=("SK_ID_CURR",))
    own_sel = ", ".join(f"p.{c}" for c in own)
    means = ", ".join(f"avg({c}) AS PREV_APPL_MEAN_{c}" for c in own + widened)
    return f"""
WITH applicants AS (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test),
{', '.join(ctes)},
w AS (SELECT p.SK_ID_CURR, {own_sel}, {', '.join(widened)} FROM previous_application p {' '.join(joins)}
      WHERE p.SK_ID_PREV IS NOT NULL),
g AS (SELECT SK_ID_CURR, count(*) AS n, {means} FROM w WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, CAST(g.n AS BIGINT) AS PREVIOUS_APPLICATION_COUNT, g.* EXCLUDE (SK_ID_CURR, n)
FROM applicants a LEFT JOIN g ON a.SK_ID_CURR = g.SK_ID_CURR
"""


# Equivalent SQL for the full earlier-application roll-up, generated from the declared schemas.
PREVIOUS_ROLLUP_SQL = _previous_rollup_sql()
