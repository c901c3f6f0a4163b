import pytest
from pyspark.sql import functions as F

from riskframe.operators import features as fx
from riskframe.operators.matrix import FeatureBuild
from riskframe.plans import features as plans


def test_median_impute_example(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])], "k long, x double")
    imp = fx.MedianImputer.fit(df, ["x"])
    assert imp.medians["x"] == 2.5
    out = imp.transform(df, keep=["k"])
    assert out.where(F.col("x").isNull()).count() == 0
    assert out.where(F.col("k") == 4).first().x == 2.5


def test_binary_encoder_rejects_unseen(spark):
    train = spark.createDataFrame([("N",), ("Y",)], "f string")
    enc = fx.BinaryEncoder.fit(train, ["f"])
    assert [r.f for r in train.select(enc.expr("f")).collect()] == [0, 1]
    with pytest.raises(Exception):
        spark.createDataFrame([("y",)], "f string").select(enc.expr("f")).collect()


def test_one_hot_example(spark):
    df = spark.createDataFrame([(1, "No"), (2, "Yes"), (3, None)], "k long, E string")
    oh = fx.OneHotDropFirst.fit(df, ["E"])
    assert [n for _, _, n in oh.indicators()] == ["E_Yes"]
    got = {r.k: r.value for r in oh.long(df, "k").collect()}
    assert got == {1: 0.0, 2: 1.0, 3: 0.0}


def test_minmax_examples(spark):
    const = fx.MinMaxScaler.fit(spark.createDataFrame([(7.0,), (7.0,)], "x double"), ["x"])
    assert spark.createDataFrame([(7.0,)], "x double").select(const.expr("x")).first().x == 0.0
    rng = fx.MinMaxScaler.fit(spark.createDataFrame([(0.0,), (10.0,)], "x double"), ["x"])
    assert spark.createDataFrame([(15.0,)], "x double").select(rng.expr("x")).first().x == 1.5


def test_polynomial_names():
    names = fx.PolynomialFeatures(["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH"]).names()
    assert len(names) == 31
    assert names[:3] == ["1", "EXT_SOURCE_1_2", "EXT_SOURCE_1_EXT_SOURCE_2"]
    assert names[10] == "DAYS_BIRTH_2" and names[-1] == "DAYS_BIRTH_3"
    assert "EXT_SOURCE_1_2_EXT_SOURCE_2" in names


def test_age_band_examples(spark):
    df = spark.createDataFrame([(20.0,), (25.0,), (70.0,)], "age double")
    edges = list(range(20, 71, 5))
    got = [(r.r, r.l) for r in df.select(fx.band_label(F.col("age"), edges, "right").alias("r"),
                                         fx.band_label(F.col("age"), edges, "left").alias("l")).collect()]
    assert got == [(None, "[20, 25)"), ("(20, 25]", "[25, 30)"), ("(65, 70]", None)]


def test_sanitized_names_and_collisions():
    rows = fx.sanitized_names(["NAME_TYPE_SUITE_Spouse, partner", "a b", "a_b", "é"])
    got = {n: (s, c) for n, s, c in rows}
    assert got["NAME_TYPE_SUITE_Spouse, partner"] == ("NAME_TYPE_SUITE_Spouse__partner", False)
    assert got["a b"] == ("a_b", True) and got["a_b"] == ("a_b", True)
    assert got["é"] == ("é", False)


def test_features_same_alone_in_batch_and_after_reload(spark, small, tmp_path):
    build, widened = plans.fit_feature_build(spark, small)
    batch = build.transform(widened).where(F.col("TARGET").isNull())
    one_id = batch.first().SK_ID_CURR
    path = str(tmp_path / "state")
    build.save(spark, path)
    reloaded = FeatureBuild.load(spark, path)
    alone = reloaded.transform(widened.where(F.col("SK_ID_CURR") == one_id)).first()
    together = batch.where(F.col("SK_ID_CURR") == one_id).first()
    assert alone.asDict() == together.asDict()
    assert batch.select([F.count_if(F.col(f"`{c}`").isNull()).alias(str(i))
                         for i, c in enumerate(build.columns)]).first() == tuple([0] * len(build.columns))


def test_indicators_of_many_levels_are_spread_over_rows(spark):
    train = spark.createDataFrame([(i, f"a{i:04}", f"b{i % 7}") for i in range(900)], "k long, x string, y string")
    fitted = fx.OneHotDropFirst.fit(train, ["x", "y"])
    rows = spark.createDataFrame([(1, "a0005", None), (2, "new", "b3")], "k long, x string, y string")
    long = fitted.long(rows, "k")
    assert long.groupBy("k", "source_column").count().where("count = if(source_column = 'x', 899, 6)").count() == 4
    assert sorted(tuple(r) for r in long.where("value = 1").collect()) == [(1, "x", "x_a0005", 1.0), (2, "y", "y_b3", 1.0)]
    assert long.where("value not in (0, 1)").isEmpty()
