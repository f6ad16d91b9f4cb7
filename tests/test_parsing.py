"""Text parsing and flags on small hand-made rows, odd ones included."""

import pytest
from pyspark.sql import functions as F

from pitwall.functions.flags import finished_flag, podium_flag, win_flag
from pitwall.functions.parsing import clock_seconds, iso_date

CLOCK_CASES = [
    ("1:26.500", 86.5), (" 1:26.500 ", 86.5), ("1:02:03.5", 3723.5), ("1:75", 135.0), ("-1:30", -30.0),
    ("86.5", None), ("\\N", None), ("", None), ("1:", None), ("a:b", None), ("1d:30", None),
    ("1:2:3:4", None), (None, None), ("DNF", None), ("--", None), ("0:01:21.123", 81.123), ("1:26.5\n", None),
]


@pytest.mark.parametrize("text,expected", CLOCK_CASES)
def test_clock_seconds(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(clock_seconds("t").alias("s")).first()["s"]
    assert got == pytest.approx(expected) if expected is not None else got is None


@pytest.mark.parametrize("text,expected", [("23.456", 23.456), ("1:05.123", 65.123), ("\\N", None), ("", None),
                                           (" 7 ", 7.0), ("x", None), ("-3", None)])
def test_duration_accepts_bare_seconds(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(clock_seconds("t", True).alias("s")).first()["s"]
    assert got == pytest.approx(expected) if expected is not None else got is None


@pytest.mark.parametrize("text,ok", [("2014-03-02", True), ("\\N", False), ("02/03/2014", False),
                                     ("unknown", False), ("2014-02-30", False), ("2014-3-2", False), (None, False)])
def test_iso_date(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(iso_date("t").alias("d")).first()["d"]
    assert (got is not None) == ok


def test_flags(spark):
    rows = [(1, "Finished"), (2, "+1 Lap"), (3, "Not finished"), (4, "finished "), (None, None), (11, "Engine")]
    df = spark.createDataFrame(rows, "pos int, status string").select(
        win_flag(F.col("pos")).alias("w"), podium_flag(F.col("pos")).alias("p"), finished_flag(F.col("status")).alias("f"))
    assert [tuple(r) for r in df.collect()] == [(1, 1, 1), (0, 1, 0), (0, 1, 1), (0, 0, 1), (0, 0, 0), (0, 0, 0)]
