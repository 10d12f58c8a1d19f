"""Partitioned writes keep a file open for each folder instead of sorting their rows."""

from hitlens.session import open_writers

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_as_many_folders_as_asked_for_stay_below_the_limit_at_which_rows_are_sorted(spark):
    before = spark.conf.get(SETTING, None)
    with open_writers(spark, 3):
        assert int(spark.conf.get(SETTING)) > 3
    assert spark.conf.get(SETTING, None) == before
