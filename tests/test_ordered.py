import random

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from riskframe.operators.ordered import exact_quantiles, running_totals


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), float(v), int(i)) for i, (g, v) in
            enumerate(zip(rng.integers(0, 3, 500), rng.integers(0, 60, 500)))]
    df = spark.createDataFrame(rows, "g int, v double, id int")
    out = running_totals(df, ["g"], "v", {"cum": F.lit(1)}, tiebreak=["id"],
                         with_next=True).collect()
    for r in out:
        same = [x for x in rows if x[0] == r.g]
        assert r.cum == sum(1 for x in same if (x[1], x[2]) <= (r.v, r.id))
        greater = [x[1] for x in same if x[1] > r.v]
        if r["__next"] is not None or greater:
            # the next value is the next row in order: equal value with larger id, or next greater
            ties = [x for x in same if x[1] == r.v and x[2] > r.id]
            assert r["__next"] == (r.v if ties else min(greater))


def test_running_totals_without_groups(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 3, 2, 4]], "v double")
    got = sorted((r.v, r.cum) for r in running_totals(df, [], "v", {"cum": F.col("v")}).collect())
    assert got == [(1, 1), (2, 3), (3, 6), (4, 10), (5, 15)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=60))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(1, None if v is None else float(v)) for v in values] + [(2, None)],
                               "g int, v double")
    out = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    clean = [v for v in values if v is not None]
    if values:
        assert out[1].n == len(clean)
    if clean:
        for i, p in enumerate([0.25, 0.5, 0.75]):
            assert abs(out[1][f"q{i}"] - float(np.quantile(clean, p))) < 1e-9
    assert out[2].n == 0 and out[2].q0 is None


def test_median_of_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_quantiles(df, [], "v", [0.5]).first().q0 == 2.5


def test_quantiles_of_a_value_that_nearly_all_rows_share(spark):
    values = [0.0] * 4950 + [float(v) for v in range(1, 51)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(8)
    r = exact_quantiles(df, [], "v", [0.1, 0.5, 0.995]).first()
    assert (r.n, r.q0, r.q1) == (5000, 0.0, 0.0)
    assert abs(r.q2 - float(np.quantile(values, 0.995))) < 1e-9


def test_equal_order_values_spread_over_tasks(spark):
    df = spark.range(4000).select("id", F.when(F.col("id") < 3960, 1.0).otherwise(F.col("id").cast("double")).alias("v"))
    ranked = running_totals(df, [], "v", {"rank": F.lit(1)}, tiebreak=["id"])
    assert ranked.filter("rank != id + 1").count() == 0
    largest = max(len(part) for part in ranked.select("id").rdd.glom().collect())
    assert largest < 3000


def test_running_totals_single_range_path(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [3, 1, 2]], "g int, v double")
    got = sorted((r.v, r.cum) for r in running_totals(df, ["g"], "v", {"cum": F.lit(1)}).collect())
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_medians_of_many_columns_equal_sorting(spark):
    import statistics

    from riskframe.operators import ordered
    draw = random.Random(6)
    columns = {
        "spread out": [draw.gauss(0, 100) for _ in range(6001)], "two.values": [float(draw.random() < 0.5) for _ in range(6001)],
        "constant": [3] * 6001, "half": [0.0] * 3000 + [1.0] * 3000 + [None], "gaps": [draw.choice([None, 1.0, 2.0, 7.5]) for _ in range(6001)],
        "endless": [draw.choice([float("inf"), -1.0, 4.0, 5.0]) for _ in range(6001)], "empty": [None] * 6001}
    types = ", ".join(f"`{name}` {'long' if name == 'constant' else 'double'}" for name in columns)
    df = spark.createDataFrame(list(zip(*columns.values())), types).repartition(5)
    for rows, part in ((6001, df), (2, df.limit(2)), (0, df.limit(0))):
        found = ordered.exact_median_map(part, list(columns))
        kept = list(zip(*part.collect())) or [()] * len(columns)
        assert found == {name: statistics.median(known) if (known := [v for v in values if v is not None]) else None
                         for name, values in zip(columns, kept)}
    # Ranges that miss the medians cost another scan, not the result.
    wide = df.select(F.col("spread out").alias("c0"), F.col("gaps").alias("c1"))
    expected = [statistics.median(v for v in columns[name] if v is not None) for name in ("spread out", "gaps")]
    assert ordered._medians_within(wide, [[500.0, 501.0], [1.5, 3.0]]) == dict(enumerate(expected))
