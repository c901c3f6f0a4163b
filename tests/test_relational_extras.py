import pytest

from riskframe.operators import fuzzy, metrics, relational
from riskframe.operators.features import align_schema
from riskframe.operators.position import entity_card, histogram_by_class
from riskframe.sources.tables import csv_scan, csv_sink
from pyspark.sql import functions as F


def test_inner_join_suffixed(spark):
    a = spark.createDataFrame([(1, "x")], "k long, NAME string")
    b = spark.createDataFrame([(1, "y"), (1, "z")], "k long, NAME string")
    out = relational.inner_join_suffixed(a, b, "k")
    assert out.columns == ["k", "NAME_x", "NAME_y"] and out.count() == 2


def test_strict_lookup(spark):
    df = spark.createDataFrame([(1,), (2,)], "k long")
    assert relational.strict_lookup(df, "k", spark.createDataFrame([(2,)], "k long")).count() == 1
    with pytest.raises(KeyError):
        relational.strict_lookup(df, "k", spark.createDataFrame([(999999,)], "k long"))


def test_fuzzy_example_overrides_and_fallback(spark):
    names = spark.createDataFrame([("CODE_GENDER_M",), ("zzz",), ("AGE",)], "name string")
    words = spark.createDataFrame([("CODE_GENDER",), ("DAYS_BIRTH",)], "Row string")
    got = {r.name: (r.match, r.ratio) for r in
           fuzzy.best_match(names, "name", words, "Row", overrides={"AGE": "DAYS_BIRTH"}, fallback="none").collect()}
    assert got["CODE_GENDER_M"][0] == "CODE_GENDER" and abs(got["CODE_GENDER_M"][1] - 0.916667) < 1e-6
    assert got["zzz"][0] == "none"
    assert got["AGE"] == ("DAYS_BIRTH", 1.0)


def test_card_display_form(spark):
    df = spark.createDataFrame([(1, "Y", 1234567.6, None)], "k long, FLAG string, AMT double, OCC string")
    rows = {r.field: r.value for r in entity_card(df, "k", [("p", ["FLAG", "AMT", "OCC"])], display=True).collect()}
    assert rows == {"FLAG": "yes", "AMT": "1,234,568", "OCC": "N/A"}
    rows = {r.field: r.value for r in entity_card(df, "k", [("p", ["FLAG", "AMT", "OCC"])]).collect()}
    assert rows == {"FLAG": "Y", "AMT": "1234567.6", "OCC": "N/A"}


def test_align_schema_modes(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, extra double")
    assert align_schema(df, ["b", "a"]).first().asDict() == {"b": 0.0, "a": 1.0}
    with pytest.raises(ValueError):
        align_schema(df, ["b", "a"], strict=True)


def test_histogram_without_classes(spark):
    df = spark.createDataFrame([(float(v),) for v in range(10)], "x double")
    out = histogram_by_class(df, F.col("x"), None, bins=3).collect()
    assert sum(r["count"] for r in out) == 10 and len(out) == 3


def test_scenario_report_published_totals(spark):
    # scenario totals follow FN * cost_fn + FP * cost_fp
    counts = [(5, 1, 4429, 8150, 30295), (5, 5, 7102, 243, 36725), (15, 5, 5884, 2662, 101570)]
    for cost_fn, cost_fp, fn, fp, total in counts:
        assert fn * cost_fn + fp * cost_fp == total
    df = spark.createDataFrame([(1, 0.9), (1, 0.1), (0, 0.6), (0, 0.2)], "y int, s double")
    r = {x.threshold: x for x in metrics.scenario_report(df, "y", "s", [(0.5, 5, 1)]).collect()}[0.5]
    assert (r.tn, r.fp, r.fn, r.tp, r.cost, r.accuracy, r.auc) == (1, 1, 1, 1, 6, 0.5, 0.5)


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a, b", 2.5), (2, None, None)], "k int, s string, x double")
    path = str(tmp_path / "out" / "table")
    csv_sink(df, path)
    back = csv_scan(spark, [str(tmp_path / "missing"), str(tmp_path / "out")], "*.csv")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a, b", 2.5), (2, None, None)]


def test_select_columns_by_kind_prefix_and_exclusion(spark):
    from riskframe.functions.columns import select_columns
    df = spark.createDataFrame([(1, 2.0, "a", True)], "AMT_A long, AMT_B double, NAME string, FLAG boolean")
    assert select_columns(df, kind="numeric").columns == ["AMT_A", "AMT_B"]
    assert select_columns(df, prefixes=("AMT_",), exclude=("AMT_B", "absent")).columns == ["AMT_A"]
    assert select_columns(df, kind="string").columns == ["NAME"]


def test_nonfinite_counts_infinities_only(spark):
    from riskframe.operators.profile import nonfinite_profile
    inf = float("inf")
    df = spark.createDataFrame([(inf, 1.0), (-inf, float("nan")), (inf, None), (1.0, 2.0)], "a double, b double")
    rows = {r.column_name: (r.pos_inf, r.neg_inf) for r in nonfinite_profile(df, "t").collect()}
    assert rows == {"a": (2, 1)}


def test_rows_with_nulls_in_other_places_are_no_repeats(spark):
    from riskframe.operators.profile import table_summary
    rows = [(None, 5, "a"), (5, None, "a"), (None, 5, "a"), (None, None, None), (None, None, None), (None, None, "")]
    found = table_summary(spark.createDataFrame(rows, "x long, y long, z string"), "t").first()
    assert (found.rows, found.pct_null_cells, found.pct_repeated_rows) == (6, 61.11, 33.33)
