from riskframe.plans import history
from tests.oracle import assert_same


def test_applicant_history_features_matches_sql(spark, medium):
    assert_same(history.applicant_history_features(spark, medium),
                history.APPLICANT_HISTORY_FEATURES_SQL, medium)


def test_bureau_rollup_matches_sql(spark, medium):
    assert_same(history.bureau_rollup(spark, medium), history.BUREAU_ROLLUP_SQL, medium)
