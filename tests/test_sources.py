import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from riskframe.sources.tables import csv_scan, csv_sink

SCHEMA = StructType().add("k", LongType()).add("x", DoubleType()).add("name", StringType())


def test_text_survives_csv(spark, tmp_path):
    # Made up for the test: every character that CSV treats specially.
    texts = [" both ends ", 'a "quoted" word', "comma, and \\backslash\\", "two\nlines", "two\r\nlines", "é \U0001f600", "", None, '"']
    rows = [(i, i / 3 if i % 2 else None, t) for i, t in enumerate(texts)]
    csv_sink(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "second" / "deep" / "t.csv"))
    (tmp_path / "first").mkdir()
    read = csv_scan(spark, [str(tmp_path / "first"), str(tmp_path / "second")], "t.csv", SCHEMA)
    assert sorted(map(tuple, read.collect())) == [(k, x, t or None) for k, x, t in rows]


def test_missing_file_and_other_header_fail(spark, tmp_path):
    (tmp_path / "t.csv").write_text("k,y,name\n1,2.0,a\n")
    with pytest.raises(FileNotFoundError):
        csv_scan(spark, [str(tmp_path)], "u.csv", SCHEMA)
    with pytest.raises(Exception, match="(?i)header"):
        csv_scan(spark, [str(tmp_path)], "t.csv", SCHEMA).collect()
