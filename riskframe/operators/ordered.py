"""Order statistics that stay distributed: running totals and exact quantiles.

A bare ``Window.orderBy`` puts a whole column in one task. ``running_totals``
sorts rows into value ranges instead, sums inside each range and adds the
totals of the ranges below it. ``exact_quantiles`` first reduces the values to
counts, so a value that most rows share is one row, and reads the quantiles
off the running counts. Both work the same way at every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import sql_name
from riskframe.session import checkpointed

#: Rows that are drawn to find a range around each median, and half the share of rows that this range is meant to
#: hold. Six times as wide as the draw's standard error, it misses a median about once in a hundred million columns.
DRAWN_ROWS, MEDIAN_RANGE = 20_000, 0.021

_G = "__grp"


def _group_cols(df: DataFrame, by):
    by = list(by)
    if by:
        return df, by
    return df.withColumn(_G, F.lit(0)), [_G]


def running_totals(df: DataFrame, by, order: str, sums: dict, tiebreak=(), with_next: bool = False,
                   with_total: bool = False) -> DataFrame:
    """Add inclusive running sums within each ``by`` group, in ascending (order, *tiebreak).

    ``sums`` maps output name -> Column to accumulate. Rows of a group must be
    unique in (order, *tiebreak). With ``with_next``, ``__next`` holds the
    ``order`` value of the group's next row (null for the last); with
    ``with_total``, ``<name>_total`` holds each sum over the whole group.
    Pass only the columns needed: the ranges are written once to the shared
    folder, so that their totals and their rows agree.
    """
    columns = df.columns
    df, keys = _group_cols(df, by)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = df.select("*", *[expr.alias(f"__v_{n}") for n, expr in sums.items()]) \
            .repartitionByRange(parts, *keys, order, *tiebreak).withColumn("__part", F.spark_partition_id())
    cut = checkpointed(cut)
    totals = cut.groupBy(*keys, "__part").agg(
        *[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in sums], F.min(order).alias("__least"))
    group = Window.partitionBy(*keys)
    below = group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys], F.col("__part").alias("__of"),
        *[F.coalesce(F.sum(f"__t_{n}").over(below), F.lit(0)).alias(f"__o_{n}") for n in sums],
        *[F.sum(f"__t_{n}").over(group).alias(f"{n}_total") for n in sums],
        F.lead("__least").over(group.orderBy("__part")).alias("__next_least"))
    match = F.col("__part") == F.col("__of")
    for k in keys:
        match &= F.col(k).eqNullSafe(F.col(f"__k_{k}"))
    inside = Window.partitionBy(*keys, "__part").orderBy(order, *tiebreak)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = [F.col(c) for c in columns]
    out += [(F.sum(f"__v_{n}").over(running) + F.col(f"__o_{n}")).alias(n) for n in sums]
    if with_total:
        out += [F.col(f"{n}_total") for n in sums]
    if with_next:
        out.append(F.coalesce(F.lead(order).over(inside), F.col("__next_least")).alias("__next"))
    return cut.join(offsets, match).select(*out)


def exact_quantiles(df: DataFrame, by, value: str, probs) -> DataFrame:
    """Exact quantiles by linear interpolation at position p * (n - 1) of the non-null values.

    One row per ``by`` group: ``n`` and ``q0, q1, ...`` for ``probs`` (null when
    n = 0 for a group that has only nulls).
    """
    df, keys = _group_cols(df, by)
    tally = df.groupBy(*keys, F.col(value).cast("double").alias("__v")).agg(F.count("*").alias("__c"))
    # Nulls stay as rows that count nothing, so that groups of nulls keep their place.
    tally = tally.withColumn("__c", F.when(F.col("__v").isNull(), 0).otherwise(F.col("__c")))
    return _quantiles_of_counts(tally, keys, probs)


def _quantiles_of_counts(tally: DataFrame, keys: list[str], probs) -> DataFrame:
    """`exact_quantiles` from one row per group and value ``__v`` with its count ``__c``."""
    run = running_totals(tally, keys, "__v", {"__upto": F.col("__c")}, with_total=True)
    n, found = F.max("__upto_total"), []
    for i, p in enumerate(probs):
        at = F.lit(p) * (F.col("__upto_total") - 1)
        for name, rank in (("a", F.floor(at)), ("b", F.ceil(at))):
            here = (F.col("__upto") > rank) & (F.col("__upto") - F.col("__c") <= rank)
            found.append(F.max(F.when(here, F.col("__v"))).alias(f"__{name}{i}"))
        found.append(F.max(at - F.floor(at)).alias(f"__f{i}"))
    picked = run.groupBy(*keys).agg(n.alias("n"), *found)
    return picked.select(*[k for k in keys if k != _G], "n", *[
        (F.col(f"__a{i}") + (F.col(f"__b{i}") - F.col(f"__a{i}")) * F.col(f"__f{i}")).alias(f"q{i}")
        for i in range(len(probs))])


def exact_median_map(df: DataFrame, columns) -> dict:
    """Exact median of each column over its non-null values, as {column: median or None}.

    A bounded draw of rows gives a narrow range around each median. One scan
    then counts the values in that range one by one and those on either side of
    it as a whole, so that few cells are ever shuffled, and the exact median is
    read off the counts. A column whose median lies outside is counted whole.
    """
    columns = list(columns)
    if not columns:
        return {}
    wide = df.select(*(F.col(sql_name(c)).cast("double").alias(f"c{i}") for i, c in enumerate(columns)))
    drawn = wide.sample(min(1.0, DRAWN_ROWS / max(1, wide.count())), seed=42).toArrow()
    known = [column.drop_null().to_numpy() for column in drawn.columns]
    ranges = [[float(np.quantile(x, 0.5 - MEDIAN_RANGE, method="lower")), float(np.quantile(x, 0.5 + MEDIAN_RANGE, method="higher"))]
              if len(x) else [-np.inf, np.inf] for x in known]
    return {c: None for c in columns} | {columns[i]: median for i, median in _medians_within(wide, ranges).items()}


def _medians_within(wide: DataFrame, ranges: list[list[float]]) -> dict[int, float]:
    """Median of each column that has one, by its place; ``ranges`` are the values to count one by one."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (cells, found) in enumerate(zip(batch.columns, ranges)):
                x = cells.drop_null().to_numpy()
                if len(x):
                    low, high = x < found[0], ~(x <= found[1])
                    values, times = np.unique(x[~(low | high)], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(values) + 2, i, np.int32)), pa.array(np.concatenate([[-np.inf], values, [np.inf]])),
                         pa.array(np.concatenate([[low.sum()], times, [high.sum()]]).astype(np.int64))], ["column", "value", "times"])

    tally = wide.mapInArrow(counted, "column int, value double, times long").groupBy("column", F.col("value").alias("__v")).agg(
        F.sum("times").alias("__c"))
    medians = {r["column"]: r["q0"] for r in _quantiles_of_counts(tally, ["column"], [0.5]).collect()}
    missed = [i for i, m in medians.items() if not np.isfinite(m) and np.isfinite(ranges[i]).any()]
    if missed:
        again = _medians_within(wide.select(*(f"c{i}" for i in missed)), [[-np.inf, np.inf]] * len(missed))
        medians |= {missed[i]: m for i, m in again.items()}
    return medians
