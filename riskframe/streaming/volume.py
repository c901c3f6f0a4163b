"""Load of the scoring service: requests and unknown applicants per route and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.streaming.requests import first_received, run_available

DESCRIBED_BY = ["requested_at", "route", "client_id"]


def collect_requests(requests: DataFrame, out: str) -> DataFrame:
    """Follow the request log and return every request so far once, as first received.

    Each batch keeps one row per request; what later batches repeat is settled
    on reading. No watermark is used, so nothing arrives too late to count.
    """
    run_available(requests, f"{out}/requests", f"{out}/checkpoint",
                  each=lambda batch, _: first_received(batch, *DESCRIBED_BY))
    return first_received(requests.sparkSession.read.parquet(f"{out}/requests"), *DESCRIBED_BY)


def hourly_volume(requests: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Requests and the share with an id that ``known`` lacks, per UTC hour and route; a missing id is not unknown."""
    ids = known.select(F.col(key).alias("client_id"), F.lit(True).alias("is_known")).where("client_id is not null").distinct()
    unknown = F.count_if(F.col("client_id").isNotNull() & F.col("is_known").isNull())
    return (requests.join(ids, "client_id", "left")
            .groupBy(F.window("requested_at", "1 hour").start.alias("window_start"), "route")
            .agg(F.count("*").alias("requests"), unknown.alias("unknown_id_requests"))
            .withColumn("unknown_id_rate", F.col("unknown_id_requests") / F.col("requests")))
