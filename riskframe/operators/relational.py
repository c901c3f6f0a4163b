"""Joins and key checks: stacking, orphans, key uniqueness, id lookups and the column dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(train: DataFrame, test: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns absent on one side become null."""
    return train.unionByName(test, allowMissingColumns=True)


def union_audit(train: DataFrame, test: DataFrame, key: str = "SK_ID_CURR",
                label: str = "TARGET") -> DataFrame:
    """Check that the unlabelled rows of the stacked table are exactly the test rows, in one aggregate."""
    stacked = union_by_name(train.select(key, label).withColumn("__test", F.lit(False)),
                            test.select(key).withColumn("__test", F.lit(True)))
    test_keys = test.select(key).where(F.col(key).isNotNull()).distinct().withColumn("__known", F.lit(True))
    marked = stacked.join(test_keys, key, "left")
    agg = marked.agg(
        F.count(F.lit(1)).alias("combined_rows"),
        F.count_if(F.col(label).isNotNull()).alias("labelled_rows"),
        F.count_if(F.col(label).isNull()).alias("unlabelled_rows"),
        F.count_if(F.col("__test")).alias("test_rows"),
        F.count_if(F.col(label).isNull() & F.col("__known").isNull()).alias("unmatched_unlabelled"))
    return agg.select(*[F.col(c).cast("bigint") for c in agg.columns],
                      ((F.col("unlabelled_rows") == F.col("test_rows"))
                       & (F.col("unmatched_unlabelled") == 0)).alias("consistent"))


def orphan_check(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows, orphan rows (non-null key absent from the parent) and distinct orphan keys.

    The child is first reduced to one row per key with its row count, so a
    key holding many rows costs one partial aggregate, not a hot join.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    parents = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn("__hit", F.lit(True))
    marked = per_key.join(parents, key, "left")
    orphan = F.col(key).isNotNull() & F.col("__hit").isNull()
    return marked.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("child_rows"),
                      F.coalesce(F.sum(F.when(orphan, F.col("__rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                      F.count_if(orphan).cast("bigint").alias("orphan_keys"))


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Rows, null keys, distinct keys and surplus rows that would fan out a join on ``key``."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    agg = per_key.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"),
                      F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n"))), F.lit(0)).alias("null_keys"),
                      F.count_if(F.col(key).isNotNull()).alias("distinct_keys"))
    surplus = F.col("rows") - F.col("null_keys") - F.col("distinct_keys")
    return agg.select(F.col("rows").cast("bigint"), F.col("null_keys").cast("bigint"),
                      F.col("distinct_keys").cast("bigint"), surplus.cast("bigint").alias("surplus_rows"),
                      ((surplus == 0) & (F.col("null_keys") == 0)).alias("is_unique"))


def semi_join_split(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``members``."""
    return df.join(members.select(key), key, "left_semi")


def entity_ids(df: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """Distinct applicant ids as 64-bit integers."""
    return df.select(F.col(key).cast("bigint").alias(key)).where(F.col(key).isNotNull()).distinct()


def entity_lookup(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows of the given ids, as a semi-join against a table of ids."""
    return df.join(ids.select(key), key, "left_semi")


def membership(ids: DataFrame, id_col: str, tables: dict, key: str) -> DataFrame:
    """For each id, one boolean per named table telling whether the id is one of its keys."""
    out = ids
    for name, table in tables.items():
        keys = (table.select(F.col(key).alias(id_col)).where(F.col(id_col).isNotNull()).distinct()
                     .withColumn(name, F.lit(True)))
        out = out.join(keys, id_col, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
    return out


def column_dictionary(descriptions: DataFrame, name_col: str = "Row", text_col: str = "Description",
                      order_col: str = "entry_id") -> DataFrame:
    """One description per exact column name: that of the entry with the greatest ``order_col``."""
    return (descriptions.where(F.col(name_col).isNotNull())
                        .groupBy(name_col)
                        .agg(F.max_by(F.col(text_col), F.col(order_col)).alias(text_col)))


def inner_join_suffixed(left: DataFrame, right: DataFrame, on: str,
                        suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """1:N inner equi-join on ``on``; other column names present on both sides get the suffixes."""
    clash = (set(left.columns) & set(right.columns)) - {on}
    lrename = {c: c + suffixes[0] for c in clash}
    rrename = {c: c + suffixes[1] for c in clash}
    return left.withColumnsRenamed(lrename).join(right.withColumnsRenamed(rrename), on, "inner")


def strict_lookup(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows of the given ids; an id with no row fails the job when the result is computed."""
    wanted = ids.select(key).where(F.col(key).isNotNull()).distinct()
    missing = wanted.join(df.select(key), key, "left_anti").limit(1).collect()
    if missing:
        raise KeyError(f"unknown id {missing[0][key]}")
    return entity_lookup(df, key, wanted)
