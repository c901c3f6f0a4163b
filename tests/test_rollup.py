from pyspark.sql import functions as F

from riskframe.operators import rollup
from riskframe.plans import history


def test_mean_of_means_and_null_count(spark):
    owners = spark.createDataFrame([(1,), (2,), (3,)], "SK_ID_CURR bigint")
    previous = spark.createDataFrame(
        [(10, 1, 1.0), (11, 1, 3.0), (12, 2, None), (13, 99, 5.0)],
        "SK_ID_PREV bigint, SK_ID_CURR bigint, AMT_X double")
    inst = spark.createDataFrame(
        [(10, 7, 10.0), (10, 7, 20.0), (10, 7, 30.0), (11, 8, 100.0), (12, 9, None),
         (10, 7, 10.0), (77, 1, 1000.0)],
        "SK_ID_PREV bigint, SK_ID_CURR bigint, AMT_PAYMENT double")
    out = {r.SK_ID_CURR: r for r in
           rollup.previous_rollup(owners, previous, instalments=inst).collect()}
    # loan 10 repeats 10.0: mean (10+20+30+10)/4 = 17.5; loan 11: 100
    assert out[1].PREVIOUS_APPLICATION_COUNT == 2
    assert abs(out[1].PREV_APPL_MEAN_INSTALL_MEAN_AMT_PAYMENT - (17.5 + 100) / 2) < 1e-9
    assert out[1].PREV_APPL_MEAN_SK_ID_PREV == 10.5
    assert out[2].PREVIOUS_APPLICATION_COUNT == 1
    assert out[2].PREV_APPL_MEAN_INSTALL_MEAN_AMT_PAYMENT is None
    assert out[3].PREVIOUS_APPLICATION_COUNT is None


def test_example_mean_of_means(spark):
    owners = spark.createDataFrame([(1,)], "SK_ID_CURR bigint")
    previous = spark.createDataFrame([(10, 1), (11, 1)], "SK_ID_PREV bigint, SK_ID_CURR bigint")
    inst = spark.createDataFrame([(10, 10.0), (10, 20.0), (10, 30.0), (11, 100.0)],
                                 "SK_ID_PREV bigint, AMT_PAYMENT double")
    row = rollup.previous_rollup(owners, previous, instalments=inst).first()
    assert row.PREV_APPL_MEAN_INSTALL_MEAN_AMT_PAYMENT == 60.0


def test_one_row_per_applicant(spark, medium):
    for job in (history.bureau_rollup, history.previous_rollup, history.applicant_history_features):
        df = job(spark, medium)
        agg = df.agg(F.count("*").alias("n"), F.countDistinct("SK_ID_CURR").alias("d")).first()
        assert agg.n == agg.d
