from riskframe.operators import decision, metrics
from riskframe.plans import models
from riskframe.sources.tables import load


def test_majority_baseline_has_half_auc(spark):
    train = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "k long, y long")
    target = spark.createDataFrame([(4, 1), (5, 0)], "k long, y long")
    out = decision.majority_baseline(train, target, "k", "y")
    assert {r.prediction for r in out.collect()} == {0}
    scored = out.join(target, "k")
    assert metrics.roc_auc(scored, "y", "probability").first().auc == 0.5


def test_saved_model_scores_applicants_alone(spark, small, tmp_path):
    saved = str(tmp_path / "model")
    summary = models.retrain_model(spark, small, saved).first()
    assert summary.train_rows + summary.valid_rows == load(spark, small, "application_train").count()
    scores = models.score_applicants(spark, small, saved)
    wanted = load(spark, small, "application_test")
    assert scores.where("probability between 0 and 1").count() == wanted.count()
    assert not scores.select("SK_ID_CURR").exceptAll(wanted.select("SK_ID_CURR")).count()


def test_calibration_bands_are_filled_in_order(spark):
    scored = spark.createDataFrame([(i, i % 2, i // 2 / 10) for i in range(12)], "k long, y long, p double")
    rows = sorted(metrics.calibration_bands(scored, "k", "y", "p", bands=5).collect())
    assert [r.applicants for r in rows] == [3, 2, 3, 2, 2]
    assert [r.defaults for r in rows] == [1, 1, 2, 1, 1]
    assert all(a.highest_probability <= b.lowest_probability for a, b in zip(rows, rows[1:]))
