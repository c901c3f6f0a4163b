"""How applicants and credits behaved over time: delinquency statuses and instalment payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.sources.tables import applicants, load

KEY = "SK_ID_CURR"
STATUSES = ["C", "X", "0", "1", "2", "3", "4", "5"]


def bureau_status_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant, the number of monthly balance rows of all credits and the share of each status.

    Months are counted per credit before credits are joined to applicants.
    Applicants without balance rows have nulls.
    """
    per_credit = load(spark, root, "bureau_balance").groupBy("SK_ID_BUREAU").agg(
        F.count("*").alias("months"), *(F.count_if(F.col("STATUS") == s).alias(f"n_{s}") for s in STATUSES))
    owners = load(spark, root, "bureau").select("SK_ID_BUREAU", KEY).distinct()
    per_applicant = owners.join(per_credit, "SK_ID_BUREAU").groupBy(KEY).agg(
        F.sum("months").alias("BUR_BAL_MONTHS"),
        *((F.sum(f"n_{s}") / F.sum("months")).alias(f"BUR_BAL_SHARE_{s}") for s in STATUSES))
    return applicants(spark, root).select(KEY).join(per_applicant, KEY, "left")


def delinquency_migration(spark: SparkSession, root: str) -> DataFrame:
    """How often credits move from one status to another within a month, staying included.

    A month with two or more different statuses counts as missing, and a
    missing month breaks the chain.
    """
    months = (load(spark, root, "bureau_balance").groupBy("SK_ID_BUREAU", "MONTHS_BALANCE")
              .agg(F.min("STATUS").alias("from_status"), F.max("STATUS").alias("last"))
              .where("from_status = last"))
    credit = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    moves = (months.select("from_status", F.lead("from_status").over(credit).alias("to_status"),
                           (F.lead("MONTHS_BALANCE").over(credit) - F.col("MONTHS_BALANCE")).alias("gap"))
             .where("gap = 1").groupBy("from_status", "to_status").agg(F.count("*").alias("moves")))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status")))


def repayment_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant, how late and how fully the instalments of earlier loans were paid.

    Payments that agree in loan, version, number, due day and amount belong to
    one instalment, which is as late as its last payment. Applicants without
    instalments have nulls.
    """
    payments = load(spark, root, "installments_payments").distinct()
    instalments = (payments.groupBy("SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
                                    "AMT_INSTALMENT")
                   .agg(F.max("DAYS_ENTRY_PAYMENT").alias("paid_on"), F.sum("AMT_PAYMENT").alias("paid")))
    # greatest() skips nulls, so an instalment without a payment day needs its own case.
    late = F.col("paid_on") - F.col("DAYS_INSTALMENT")
    per_loan = (instalments.withColumn("delay", F.when(late.isNotNull(), F.greatest(late, F.lit(0.0))))
                .groupBy("SK_ID_PREV").agg(
                    F.count("*").alias("n"), F.count("delay").alias("dated"), F.count_if(F.col("delay") > 0).alias("late"),
                    F.sum("delay").alias("days"), F.sum("paid").alias("paid"), F.sum("AMT_INSTALMENT").alias("due")))
    owners = load(spark, root, "previous_application").select("SK_ID_PREV", KEY).distinct()
    per_applicant = owners.join(per_loan, "SK_ID_PREV").groupBy(KEY).agg(
        F.sum("n").alias("instalments"), F.try_divide(F.sum("late"), F.sum("dated")).alias("late_share"),
        F.try_divide(F.sum("days"), F.sum("dated")).alias("mean_days_late"),
        F.try_divide(F.coalesce(F.sum("paid"), F.lit(0.0)), F.sum("due")).alias("paid_ratio"))
    return applicants(spark, root).select(KEY).join(per_applicant, KEY, "left")


# Equivalent SQL (DuckDB dialect, tables registered as views under their names).

BUREAU_STATUS_ROLLUP_SQL = f"""
WITH apps AS (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test),
pooled AS (
  SELECT o.SK_ID_CURR, b.STATUS
  FROM (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM bureau) o JOIN bureau_balance b USING (SK_ID_BUREAU)),
shares AS (
  SELECT SK_ID_CURR, count(*) AS BUR_BAL_MONTHS,
    {", ".join(f"count(*) FILTER (WHERE STATUS = '{s}') / count(*) AS BUR_BAL_SHARE_{s}" for s in STATUSES)}
  FROM pooled GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, s.* EXCLUDE (SK_ID_CURR) FROM apps a LEFT JOIN shares s ON a.SK_ID_CURR = s.SK_ID_CURR
"""

DELINQUENCY_MIGRATION_SQL = """
WITH months AS (
  SELECT SK_ID_BUREAU, MONTHS_BALANCE AS m, min(STATUS) AS s FROM bureau_balance
  GROUP BY SK_ID_BUREAU, MONTHS_BALANCE HAVING count(DISTINCT STATUS) = 1),
moves AS (
  SELECT a.s AS from_status, b.s AS to_status, count(*) AS moves
  FROM months a JOIN months b ON a.SK_ID_BUREAU IS NOT DISTINCT FROM b.SK_ID_BUREAU AND b.m = a.m + 1
  GROUP BY a.s, b.s)
SELECT from_status, to_status, moves, moves / sum(moves) OVER (PARTITION BY from_status) AS share FROM moves
"""

REPAYMENT_BEHAVIOUR_SQL = """
WITH apps AS (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test),
payments AS (
  SELECT DISTINCT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION AS v, NUM_INSTALMENT_NUMBER AS k, DAYS_INSTALMENT AS due_on,
    nullif(DAYS_ENTRY_PAYMENT, 'nan') AS paid_on, AMT_INSTALMENT AS due, nullif(AMT_PAYMENT, 'nan') AS paid
  FROM installments_payments),
instalments AS (
  SELECT SK_ID_PREV, due, sum(paid) AS paid,
    CASE WHEN max(paid_on) - due_on > 0 THEN max(paid_on) - due_on WHEN max(paid_on) - due_on <= 0 THEN 0 END AS delay
  FROM payments GROUP BY SK_ID_PREV, v, k, due_on, due),
per_applicant AS (
  SELECT o.SK_ID_CURR, count(*) AS instalments, count(*) FILTER (WHERE delay > 0) / nullif(count(delay), 0) AS late_share,
    avg(delay) AS mean_days_late, coalesce(sum(paid), 0) / nullif(sum(due), 0) AS paid_ratio
  FROM (SELECT DISTINCT SK_ID_PREV, SK_ID_CURR FROM previous_application) o JOIN instalments i USING (SK_ID_PREV)
  GROUP BY o.SK_ID_CURR)
SELECT a.SK_ID_CURR, p.* EXCLUDE (SK_ID_CURR) FROM apps a LEFT JOIN per_applicant p ON a.SK_ID_CURR = p.SK_ID_CURR
"""
