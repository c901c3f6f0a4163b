"""Answer scoring requests as they arrive: a decision, or an error status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.streaming.requests import run_available


def answer_requests(requests: DataFrame, scored: DataFrame, key: str, policies, default_policy: str) -> DataFrame:
    """One answer per row of ``requests``.

    status, first match: unknown_policy (seuil_nom not exactly a policy name),
    missing_id, unknown_id (no probability for the id), ok. ``scored`` holds
    (key, probability) for every answerable applicant.
    """
    names = [n for n, _, _ in policies]
    thresholds = F.create_map(*[x for n, t, _ in policies for x in (F.lit(n), F.lit(float(t)))])
    probs = scored.select(F.col(key).alias("client_id"), "probability")
    joined = requests.join(probs, "client_id", "left")
    wanted = F.coalesce(F.col("seuil_nom"), F.lit(default_policy))
    known_policy = wanted.isin(*names)
    status = (F.when(~known_policy, "unknown_policy").when(F.col("client_id").isNull(), "missing_id")
               .when(F.col("probability").isNull(), "unknown_id").otherwise("ok"))
    ok = status == "ok"
    threshold = F.element_at(thresholds, wanted)
    return joined.select(
        "request_id", "requested_at", "client_id",
        F.when(known_policy, wanted).alias("policy"), status.alias("status"),
        F.when(ok, F.col("probability")).alias("probability"),
        F.when(ok, (F.col("probability") >= threshold).cast("int")).alias("prediction"),
        F.when(ok, threshold).alias("threshold"))


def answer_stream(requests: DataFrame, scored: DataFrame, key: str, policies, default_policy: str, out: str,
                  route: str = "/predict") -> DataFrame:
    """Answer each request on ``route`` once and return all answers so far.

    Answers go to ``out/answers``, progress to ``out/checkpoint``. The ids that
    have been answered are kept in the stream's state store, so retries give no
    second answer however late they come, no request is too late to be
    answered, and a batch never reads earlier answers. For many millions of ids
    choose Spark's RocksDB state store, which keeps them on disk.
    """
    new = requests.where(F.col("route") == route).select("request_id", "requested_at", "client_id", "seuil_nom")
    answers = f"{out}/answers"
    run_available(new.dropDuplicates(["request_id"]), answers, f"{out}/checkpoint",
                  each=lambda batch, _: answer_requests(batch, scored, key, policies, default_policy))
    return requests.sparkSession.read.parquet(answers).drop("batch_id")
