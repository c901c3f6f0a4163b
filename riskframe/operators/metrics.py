"""Evaluation of any (label, score) table: confusion counts, ROC, exact AUC, business cost.

Nothing here needs the model: each function takes a scored table. Sweeps
bucket each row once by the number of thresholds it passes, so a 90-point
sweep is one aggregate over the rows plus running sums over 91 buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ordered import running_totals


def _pos(label: str):
    return F.col(label) == 1


def confusion_counts(scored: DataFrame, label: str, score: str, thresholds: list[tuple]) -> DataFrame:
    """(name, threshold, tn, fp, fn, tp) per threshold, predicting 1 when score >= threshold; one scan."""
    y = _pos(label)
    aggs = []
    for i, (_, t) in enumerate(thresholds):
        p = F.col(score) >= F.lit(t)
        aggs += [F.count_if(~y & ~p).alias(f"tn{i}"), F.count_if(~y & p).alias(f"fp{i}"),
                 F.count_if(y & ~p).alias(f"fn{i}"), F.count_if(y & p).alias(f"tp{i}")]
    row = scored.agg(*aggs)
    structs = [F.struct(F.lit(n).alias("name"), F.lit(float(t)).alias("threshold"),
                        *[F.col(f"{k}{i}").cast("bigint").alias(k) for k in ("tn", "fp", "fn", "tp")])
               for i, (n, t) in enumerate(thresholds)]
    return row.select(F.inline(F.array(*structs)))


def with_rates(confusion: DataFrame) -> DataFrame:
    """Adds accuracy, precision, recall and F1 of class 1; an empty denominator gives 0."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    z = F.lit(0.0)
    precision = F.coalesce(F.try_divide(tp, F.nullif(tp + fp, z)), z)
    recall = F.coalesce(F.try_divide(tp, F.nullif(tp + fn, z)), z)
    f1 = F.coalesce(F.try_divide(2 * precision * recall, F.nullif(precision + recall, z)), z)
    accuracy = F.coalesce(F.try_divide(tp + tn, F.nullif(tp + tn + fp + fn, z)), z)
    return confusion.select("*", accuracy.alias("accuracy"), precision.alias("precision"),
                            recall.alias("recall"), f1.alias("f1"))


def business_cost(fn, fp, cost_fn, cost_fp):
    """FN * cost_fn + FP * cost_fp, not normalised."""
    return (fn * cost_fn + fp * cost_fp).cast("bigint")


def threshold_sweep(scored: DataFrame, label: str, score: str, grid: list[float]) -> DataFrame:
    """(threshold, tn, fp, fn, tp) for every threshold of an ascending grid, in one pass over the rows."""
    spark = scored.sparkSession
    g = len(grid)
    arr = F.array(*[F.lit(float(t)) for t in grid])
    passed = F.size(F.filter(arr, lambda t: t <= F.col(score)))
    counts = (scored.select(passed.alias("bucket"), _pos(label).alias("__y"))
                    .groupBy("bucket").agg(F.count_if("__y").alias("__p"), F.count_if(~F.col("__y")).alias("__n")))
    buckets = spark.range(0, g + 1).select(F.col("id").cast("int").alias("bucket"))
    full = buckets.join(counts, "bucket", "left").fillna(0, ["__p", "__n"])
    # One row per threshold: a plain window is enough.
    every = Window.partitionBy(F.lit(0))
    upto = every.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = full.select("bucket", F.sum("__p").over(upto).alias("cp"), F.sum("__n").over(upto).alias("cn"),
                      F.sum("__p").over(every).alias("cp_total"), F.sum("__n").over(every).alias("cn_total"))
    # Threshold j (0-based) predicts 1 for rows with bucket >= j + 1.
    thresholds = spark.createDataFrame([(j, float(t)) for j, t in enumerate(grid)], "bucket int, threshold double")
    return (thresholds.join(run, "bucket")
                      .select("threshold",
                              F.col("cn").cast("bigint").alias("tn"),
                              (F.col("cn_total") - F.col("cn")).cast("bigint").alias("fp"),
                              F.col("cp").cast("bigint").alias("fn"),
                              (F.col("cp_total") - F.col("cp")).cast("bigint").alias("tp")))


def optimal_threshold(sweep: DataFrame, cost_fn: float = 10, cost_fp: float = 1) -> DataFrame:
    """Cost per threshold and is_best on the least cost, the lowest threshold on ties."""
    costed = sweep.withColumn("cost", business_cost(F.col("fn"), F.col("fp"), cost_fn, cost_fp))
    best = costed.agg(F.min(F.struct("cost", "threshold")).alias("__b")).select(
        F.col("__b.threshold").alias("threshold"), F.lit(True).alias("is_best"))
    return (costed.join(F.broadcast(best), "threshold", "left")
                  .select("threshold", "fn", "fp", "cost", F.coalesce("is_best", F.lit(False)).alias("is_best")))


def cost_grid(sweep: DataFrame, pairs: list[tuple]) -> DataFrame:
    """Per (cost_fn, cost_fp): cheapest threshold (lowest on ties), its cost and accuracy."""
    pair_arr = F.array(*[F.struct(F.lit(int(a)).alias("cost_fn"), F.lit(int(b)).alias("cost_fp"))
                         for a, b in pairs])
    wide = sweep.select("*", F.explode(pair_arr).alias("__pair")).select("*", "__pair.*")
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    wide = wide.withColumn("cost", business_cost(F.col("fn"), F.col("fp"), F.col("cost_fn"), F.col("cost_fp"))) \
               .withColumn("accuracy", (F.col("tn") + F.col("tp")) / n)
    best = wide.groupBy("cost_fn", "cost_fp").agg(F.min(F.struct("cost", "threshold", "accuracy")).alias("__b"))
    return best.select(F.col("cost_fn").cast("int"), F.col("cost_fp").cast("int"),
                       F.col("__b.threshold").alias("best_threshold"), F.col("__b.cost").alias("cost"),
                       F.col("__b.accuracy").alias("accuracy"))


def roc_curve(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Origin (null, 0, 0), then (v, fpr, tpr) for each distinct score v, rates of rows with score >= v."""
    counts = (scored.where(F.col(score).isNotNull())
                    .groupBy(F.col(score).alias("threshold"))
                    .agg(F.count_if(_pos(label)).alias("__p"), F.count_if(~_pos(label)).alias("__n")))
    run = running_totals(counts.withColumn("__desc", -F.col("threshold")), [], "__desc",
                         {"cp": F.col("__p"), "cn": F.col("__n")}, with_total=True)
    curve = run.select("threshold", F.try_divide(F.col("cn"), F.col("cn_total").cast("double")).alias("fpr"),
                       F.try_divide(F.col("cp"), F.col("cp_total").cast("double")).alias("tpr"))
    origin = scored.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(curve)


def roc_auc(scored: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """Exact AUC per group: P(score of a positive > score of a negative), ties counting half.

    Null when a group lacks either class. Rows are reduced to counts per
    distinct score, and negatives below each score come from running totals.
    """
    by = list(by)
    counts = (scored.where(F.col(score).isNotNull())
                    .groupBy(*by, F.col(score).alias("__s"))
                    .agg(F.count_if(_pos(label)).alias("__p"), F.count_if(~_pos(label)).alias("__n")))
    run = running_totals(counts, by, "__s", {"cn": F.col("__n")})
    pair_wins = F.col("__p") * ((F.col("cn") - F.col("__n")) + F.col("__n") / 2.0)
    agg = run.groupBy(*by).agg(F.sum("__p").alias("positives"), F.sum("__n").alias("__neg"),
                               F.sum(pair_wins).alias("__w"))
    rows = (F.col("positives") + F.col("__neg"))
    auc = F.when((F.col("positives") > 0) & (F.col("__neg") > 0),
                 F.col("__w") / (F.col("positives").cast("double") * F.col("__neg")))
    return agg.select(*by, rows.cast("bigint").alias("rows"), F.col("positives").cast("bigint"), auc.alias("auc"))


def segmented_auc(scored: DataFrame, label: str, score: str, segment: str, overall: str = "all") -> DataFrame:
    """AUC overall (segment ``overall``) and per non-null value of ``segment``, in one job."""
    seg = F.explode(F.array(F.lit(overall), F.col(segment))).alias("segment")
    stacked = scored.select(seg, label, score).where(F.col("segment").isNotNull())
    return roc_auc(stacked, label, score, by=["segment"])


def scenario_report(scored: DataFrame, label: str, score: str, scenarios: list[tuple]) -> DataFrame:
    """Confusion counts, cost, accuracy and exact AUC at fixed (threshold, cost_fn, cost_fp) scenarios."""
    names = [(f"{t}/{a}/{b}", t) for t, a, b in scenarios]
    c = confusion_counts(scored, label, score, names)
    costs = F.create_map(*[x for (n, _), (_, a, b) in zip(names, scenarios)
                           for x in (F.lit(n), F.array(F.lit(int(a)), F.lit(int(b))))])
    auc = roc_auc(scored, label, score).select(F.col("auc").alias("__auc"))
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    pair = F.element_at(costs, F.col("name"))
    out = c.select("*", pair[0].alias("cost_fn"), pair[1].alias("cost_fp"))
    # one-row AUC table: attached by broadcast on a constant key
    return (out.withColumn("__j", F.lit(1)).join(F.broadcast(auc.withColumn("__j", F.lit(1))), "__j")
               .select("threshold", F.col("cost_fn").cast("int"), F.col("cost_fp").cast("int"), "tn", "fp", "fn", "tp",
                       business_cost(F.col("fn"), F.col("fp"), F.col("cost_fn"), F.col("cost_fp")).alias("cost"),
                       ((F.col("tn") + F.col("tp")) / n).alias("accuracy"), F.col("__auc").alias("auc")))


def calibration_bands(scored: DataFrame, key: str, label: str, score: str, bands: int = 10) -> DataFrame:
    """Predicted against observed rate of ``label`` = 1 in equally filled score bands, ties ordered by key."""
    ranked = running_totals(scored.select(key, label, score), [], score, {"__rank": F.lit(1)}, tiebreak=[key],
                            with_total=True)
    band = F.floor(bands * (F.col("__rank") - 1) / F.col("__rank_total")) + 1
    return (ranked.groupBy(band.cast("int").alias("band"))
                  .agg(F.count("*").alias("applicants"), F.min(score).alias("lowest_probability"),
                       F.max(score).alias("highest_probability"), F.avg(score).alias("mean_probability"),
                       F.count_if(F.col(label) == 1).alias("defaults"))
                  .withColumn("default_rate", F.col("defaults") / F.col("applicants")))
