"""Roll 1:N credit histories up to one row per applicant.

Every level is aggregated before it is joined, so a join never fans out:
children are averaged per parent key, attached to their parents, and the
widened parents are averaged per owner. Averages are algebraic, so Spark
combines them map-side and a key holding a large share of the rows (one
bureau credit carries a tenth of all balance rows) costs one partial
aggregate per task instead of a hot reducer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import numeric_columns


def prefixed_mean(df: DataFrame, prefix: str, group_by: str, exclude=()) -> DataFrame:
    """Mean of every numeric column per ``group_by`` key, renamed ``prefix + column``.

    Nulls are skipped, strings dropped, rows with a null key left out.
    """
    cols = numeric_columns(df, exclude=(group_by, *exclude))
    return (df.where(F.col(group_by).isNotNull())
              .groupBy(group_by)
              .agg(*[F.avg(F.col(c)).alias(prefix + c) for c in cols]))


def child_count(child: DataFrame, key: str, id_col: str, name: str) -> DataFrame:
    """Non-null ``id_col`` values per ``key``; parents without children get null once joined."""
    return (child.where(F.col(key).isNotNull())
                 .groupBy(key).agg(F.count(F.col(id_col)).alias(name)))


def left_enrich(base: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Left equi-join of a one-row-per-key table; unmatched rows get nulls."""
    return base.join(other, on=on, how="left")


@dataclass
class Child:
    """A history table under a parent, averaged per parent key with ``prefix``."""

    table: DataFrame
    prefix: str
    exclude: tuple = field(default_factory=tuple)


def hierarchy_rollup(owners: DataFrame, owner_key: str, parents: DataFrame, parent_key: str,
                     children: list[Child], prefix: str, count_name: str,
                     parent_exclude=()) -> DataFrame:
    """Two-level unweighted mean of means, one row per owner.

    Each child is averaged per ``parent_key`` and left-joined to ``parents``;
    the widened parents are then averaged per ``owner_key`` with ``prefix``
    (excluding ``owner_key`` and ``parent_exclude``), and ``count_name``
    counts parents per owner. ``owners`` supplies the output rows: owners
    without parents get nulls everywhere, parents of unknown owners drop out.
    """
    widened = parents.where(F.col(parent_key).isNotNull())
    for child in children:
        means = prefixed_mean(child.table, child.prefix, parent_key,
                              exclude=(owner_key, *child.exclude))
        widened = widened.join(means, on=parent_key, how="left")
    cols = numeric_columns(widened, exclude=(owner_key, *parent_exclude))
    per_owner = (widened.where(F.col(owner_key).isNotNull())
                 .groupBy(owner_key)
                 .agg(F.count(F.lit(1)).alias(count_name),
                      *[F.avg(F.col(c)).alias(prefix + c) for c in cols]))
    return owners.select(owner_key).join(per_owner, on=owner_key, how="left")


def bureau_rollup(owners: DataFrame, bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Bureau credits and their monthly balances, one row per applicant.

    ``BUR_BAL_MEAN_*`` per credit, then ``PREV_BUR_MEAN_*`` per applicant over
    the bureau columns other than the two ids, plus ``PREVIOUS_LOANS_COUNT``.
    """
    return hierarchy_rollup(
        owners, "SK_ID_CURR", bureau, "SK_ID_BUREAU",
        [Child(balance, "BUR_BAL_MEAN_")],
        prefix="PREV_BUR_MEAN_", count_name="PREVIOUS_LOANS_COUNT",
        parent_exclude=("SK_ID_BUREAU",))


def previous_rollup(owners: DataFrame, previous: DataFrame, card: DataFrame | None = None,
                    instalments: DataFrame | None = None, pos: DataFrame | None = None,
                    keep_id_means: bool = True) -> DataFrame:
    """Earlier applications and their card, instalment and point-of-sale histories.

    Children link to loans by ``SK_ID_PREV`` only (their own applicant id is
    ignored). ``PREV_APPL_MEAN_*`` per applicant, plus
    ``PREVIOUS_APPLICATION_COUNT``. ``keep_id_means`` keeps the mean of
    ``SK_ID_PREV`` among the features, as the source layout has it.
    """
    children = []
    if card is not None:
        children.append(Child(card, "CARD_MEAN_"))
    if instalments is not None:
        children.append(Child(instalments, "INSTALL_MEAN_"))
    if pos is not None:
        children.append(Child(pos, "POS_MEAN_"))
    return hierarchy_rollup(
        owners, "SK_ID_CURR", previous, "SK_ID_PREV", children,
        prefix="PREV_APPL_MEAN_", count_name="PREVIOUS_APPLICATION_COUNT",
        parent_exclude=() if keep_id_means else ("SK_ID_PREV",))
