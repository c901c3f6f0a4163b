from pyspark.sql import functions as F

from riskframe.functions.text import double_text


def test_double_text_matches_python_plain_decimal(spark):
    values = [202500.0, 117000000.0, 12345678.5, 1e-4, 0.5, -3.25, 1.0, 0.0, 123456789012.25, 1e7, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(double_text(F.col("x")).alias("t")).collect()]
    want = ["202500.0", "117000000.0", "12345678.5", "0.0001", "0.5", "-3.25", "1.0", "0.0",
            "123456789012.25", "10000000.0", None]
    assert got == want
