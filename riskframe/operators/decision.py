"""Decisions from default probabilities under named policies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def policy_array(policies):
    """Policies (name, threshold, label) as a literal array of structs, expanded without a join."""
    return F.array(*[F.struct(F.lit(n).alias("policy"), F.lit(float(t)).alias("threshold"),
                              F.lit(lbl).alias("threshold_label")) for n, t, lbl in policies])


def score_batch(scored: DataFrame, key: str, policies, probability: str = "probability") -> DataFrame:
    """One row per applicant and policy: probability, prediction (1 = refuse when p >= t), threshold, label."""
    return (scored.select(key, F.col(probability).alias("probability"),
                          F.explode(policy_array(policies)).alias("__p"))
                  .select(key, "__p.policy", "probability",
                          (F.col("probability") >= F.col("__p.threshold")).cast("int").alias("prediction"),
                          "__p.threshold", "__p.threshold_label"))


def refusals_by_segment(scored: DataFrame, segment: list[str], policies, probability: str = "probability") -> DataFrame:
    """Applicants, refusals and their shares per policy and segment; policies that refuse nobody are listed too."""
    refused = F.count_if(F.col(probability) >= F.col("threshold"))
    return (scored.select(*segment, probability, F.inline(policy_array(policies)))
                  .groupBy("policy", *segment).agg(F.count("*").alias("applicants"), refused.alias("refused"))
                  .withColumn("refused_share", F.col("refused") / F.col("applicants"))
                  .withColumn("approval_rate", 1 - F.col("refused_share")))


def score_card(decisions: DataFrame, key: str) -> DataFrame:
    """Score 100 - 100p, cut-off 100 - 100t, distance |100p - 100t|, approved or refused."""
    p, t = F.col("probability"), F.col("threshold")
    return decisions.select(key, "policy", (100 - 100 * p).alias("score"), (100 - 100 * t).alias("cutoff"),
                            F.abs(100 * p - 100 * t).alias("distance"),
                            F.when(p >= t, "refused").otherwise("approved").alias("decision"))


def majority_baseline(train: DataFrame, target: DataFrame, key: str, label: str) -> DataFrame:
    """Predict the most frequent training class (the smaller on ties) for every target row."""
    mode = (train.where(F.col(label).isNotNull()).groupBy(label).count()
                 .agg(F.min(F.struct((-F.col("count")).alias("n"), F.col(label).alias("v"))).alias("m"))
                 .first()["m"])
    cls = None if mode is None else int(mode["v"])
    return target.select(key, F.lit(cls).cast("int").alias("prediction"),
                         F.lit(None if cls is None else float(cls == 1)).cast("double").alias("probability"))
