"""Integrity checks and id lookups over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import relational
from riskframe.sources.tables import applicants, load


def union_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stack training and test applicants and check the unlabelled rows are the test rows."""
    return relational.union_audit(load(spark, root, "application_train"),
                                  load(spark, root, "application_test"))


# Parent-child links of the credit tables: (child, key, parent).
LINKS = [
    ("bureau", "SK_ID_CURR", "applicants"),
    ("previous_application", "SK_ID_CURR", "applicants"),
    ("bureau_balance", "SK_ID_BUREAU", "bureau"),
    ("pos_cash_balance", "SK_ID_PREV", "previous_application"),
    ("installments_payments", "SK_ID_PREV", "previous_application"),
    ("credit_card_balance", "SK_ID_PREV", "previous_application"),
]


def history_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose parent key has no parent row, for every link of the credit tables."""
    frames = []
    for child, key, parent in LINKS:
        parent_df = applicants(spark, root) if parent == "applicants" else load(spark, root, parent)
        out = relational.orphan_check(load(spark, root, child).select(key), parent_df.select(key), key)
        frames.append(out.select(F.lit(child).alias("child_table"), F.lit(key).alias("key_column"),
                                 F.lit(parent).alias("parent_table"), "*"))
    return reduce(DataFrame.unionByName, frames)


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys and surplus rows of the identifying keys checked before joins."""
    checks = [
        ("application_train", "SK_ID_CURR", load(spark, root, "application_train")),
        ("application_test", "SK_ID_CURR", load(spark, root, "application_test")),
        ("applicants", "SK_ID_CURR", applicants(spark, root)),
        ("bureau", "SK_ID_BUREAU", load(spark, root, "bureau")),
        ("previous_application", "SK_ID_PREV", load(spark, root, "previous_application")),
    ]
    frames = [relational.key_uniqueness(df.select(key), key)
              .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "*")
              for name, key, df in checks]
    return reduce(DataFrame.unionByName, frames)


def column_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """One description per column name of the data dictionary, the latest entry winning."""
    return relational.column_dictionary(load(spark, root, "column_descriptions"))


def scorable_applicant_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the applicants the scoring service can answer for."""
    return relational.entity_ids(load(spark, root, "application_test"), "SK_ID_CURR")


def applicant_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each applicant id named in the request log, its request count and which table knows it."""
    requests = (load(spark, root, "score_requests").where(F.col("client_id").isNotNull())
                .groupBy("client_id").agg(F.count(F.lit(1)).alias("requests")))
    out = relational.membership(requests, "client_id",
                                {"in_test": load(spark, root, "application_test"),
                                 "in_train": load(spark, root, "application_train")}, "SK_ID_CURR")
    return out.select("client_id", "in_test", "in_train", F.col("requests").cast("bigint"))


def raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate the raw credit tables and the dictionary, write clean copies, report counts."""
    from riskframe.session import run_dir
    from riskframe.sources.ingest import raw_ingest as ingest
    return ingest(spark, root, run_dir(spark, "raw_ingest"))


# Equivalent SQL (DuckDB dialect, tables registered as views under their names).

UNION_AUDIT_SQL = """
WITH stacked AS (
  SELECT SK_ID_CURR, TARGET, false AS is_test FROM application_train
  UNION ALL SELECT SK_ID_CURR, NULL, true FROM application_test),
test_keys AS (SELECT DISTINCT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL),
agg AS (
  SELECT count(*) AS combined_rows,
         count(*) FILTER (WHERE TARGET IS NOT NULL) AS labelled_rows,
         count(*) FILTER (WHERE TARGET IS NULL) AS unlabelled_rows,
         count(*) FILTER (WHERE is_test) AS test_rows,
         count(*) FILTER (WHERE TARGET IS NULL AND s.SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM test_keys)
                          OR TARGET IS NULL AND s.SK_ID_CURR IS NULL) AS unmatched_unlabelled
  FROM stacked s)
SELECT CAST(combined_rows AS BIGINT) combined_rows, CAST(labelled_rows AS BIGINT) labelled_rows,
       CAST(unlabelled_rows AS BIGINT) unlabelled_rows, CAST(test_rows AS BIGINT) test_rows,
       CAST(unmatched_unlabelled AS BIGINT) unmatched_unlabelled,
       unlabelled_rows = test_rows AND unmatched_unlabelled = 0 AS consistent
FROM agg
"""

COLUMN_DICTIONARY_SQL = """
SELECT "Row", arg_max(Description, entry_id) AS Description
FROM column_descriptions WHERE "Row" IS NOT NULL GROUP BY "Row"
"""

SCORABLE_APPLICANT_IDS_SQL = """
SELECT DISTINCT CAST(SK_ID_CURR AS BIGINT) AS SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL
"""

APPLICANT_LOOKUP_SQL = """
SELECT client_id,
       client_id IN (SELECT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL) AS in_test,
       client_id IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL) AS in_train,
       CAST(count(*) AS BIGINT) AS requests
FROM score_requests WHERE client_id IS NOT NULL GROUP BY client_id
"""

HISTORY_ORPHANS_SQL = """
WITH applicants AS (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test),
links AS (
  SELECT 'bureau' AS child_table, 'SK_ID_CURR' AS key_column, 'applicants' AS parent_table,
         c.SK_ID_CURR AS k, c.SK_ID_CURR IN (SELECT SK_ID_CURR FROM applicants WHERE SK_ID_CURR IS NOT NULL) AS hit
  FROM bureau c
  UNION ALL SELECT 'previous_application', 'SK_ID_CURR', 'applicants', c.SK_ID_CURR,
         c.SK_ID_CURR IN (SELECT SK_ID_CURR FROM applicants WHERE SK_ID_CURR IS NOT NULL) FROM previous_application c
  UNION ALL SELECT 'bureau_balance', 'SK_ID_BUREAU', 'bureau', c.SK_ID_BUREAU,
         c.SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau WHERE SK_ID_BUREAU IS NOT NULL) FROM bureau_balance c
  UNION ALL SELECT 'pos_cash_balance', 'SK_ID_PREV', 'previous_application', c.SK_ID_PREV,
         c.SK_ID_PREV IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL) FROM pos_cash_balance c
  UNION ALL SELECT 'installments_payments', 'SK_ID_PREV', 'previous_application', c.SK_ID_PREV,
         c.SK_ID_PREV IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL) FROM installments_payments c
  UNION ALL SELECT 'credit_card_balance', 'SK_ID_PREV', 'previous_application', c.SK_ID_PREV,
         c.SK_ID_PREV IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL) FROM credit_card_balance c)
SELECT child_table, key_column, parent_table, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND NOT hit) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND NOT hit) AS BIGINT) AS orphan_keys
FROM links GROUP BY child_table, key_column, parent_table
"""

KEY_UNIQUENESS_SQL = """
WITH checks AS (
  SELECT 'application_train' AS table_name, 'SK_ID_CURR' AS key_column, SK_ID_CURR AS k FROM application_train
  UNION ALL SELECT 'application_test', 'SK_ID_CURR', SK_ID_CURR FROM application_test
  UNION ALL SELECT 'applicants', 'SK_ID_CURR', SK_ID_CURR FROM application_train
  UNION ALL SELECT 'applicants', 'SK_ID_CURR', SK_ID_CURR FROM application_test
  UNION ALL SELECT 'bureau', 'SK_ID_BUREAU', SK_ID_BUREAU FROM bureau
  UNION ALL SELECT 'previous_application', 'SK_ID_PREV', SK_ID_PREV FROM previous_application)
SELECT table_name, key_column, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(k) AS BIGINT) AS null_keys, CAST(count(DISTINCT k) AS BIGINT) AS distinct_keys,
       CAST(count(k) - count(DISTINCT k) AS BIGINT) AS surplus_rows,
       count(k) = count(DISTINCT k) AND count(*) = count(k) AS is_unique
FROM checks GROUP BY table_name, key_column
"""

RAW_INGEST_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE {k} IS NOT NULL) AS BIGINT) AS rows_written
FROM {t}""" for t, k in [("application_train", "SK_ID_CURR"), ("application_test", "SK_ID_CURR"),
                          ("bureau", "SK_ID_BUREAU"), ("bureau_balance", "SK_ID_BUREAU"),
                          ("previous_application", "SK_ID_PREV"), ("pos_cash_balance", "SK_ID_PREV"),
                          ("installments_payments", "SK_ID_PREV"), ("credit_card_balance", "SK_ID_PREV"),
                          ("column_descriptions", "entry_id")])
