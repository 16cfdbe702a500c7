"""Unit tests of the shared column expressions on small frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions import exprs


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("x,want", [(2.675, 2.68), (0.125, 0.12), (1.015, 1.01), (15.3, 15.3), (-2.5, -2.5)])
def test_round_half_even_matches_numpy(spark, x, want):
    assert one(spark, exprs.round_half_even(F.col("x"), 2), x, "x double") == want


@pytest.mark.parametrize("n,bins", [(3, [1, 3, 5]), (7, [1, 1, 2, 3, 4, 5, 5]), (8, [1, 1, 2, 3, 3, 4, 5, 5]),
                                    (1, [1])])
def test_quintile_bins(spark, n, bins):
    df = spark.createDataFrame([(r, n) for r in range(1, n + 1)], "r long, n long")
    got = [row.b for row in df.select(exprs.quintile_bin("r", "n").alias("b")).orderBy("r").collect()]
    assert sorted(got) == bins


def test_recency_is_elapsed_days_floored(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2011, 12, 1, 18), dt.datetime(2011, 12, 10, 12)),
         (dt.datetime(2011, 12, 1, 18), dt.datetime(2011, 12, 1, 12))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r.d for r in df.select(exprs.days_between_floor("a", "b").alias("d")).collect()]
    assert got == [8, -1]


@pytest.mark.parametrize(
    "text,want",
    [("6", 6), ("6.0", 6), ("-6", -6), (" 12 ", 12), ("twelve", None), ("1e", None), ("NaN", None),
     ("", None), (None, None), ("--2", None), ("6.5", None), ("99999999999999999999", None)],
)
def test_parse_whole(spark, text, want):
    assert one(spark, exprs.parse_whole(F.col("t")), text, "t string") == want


@pytest.mark.parametrize(
    "text,want",
    [("2.55", 2.55), ("0", 0.0), ("1,50", None), ("abc", None), ("NaN", None), ("inf", None),
     ("2.415", 2.415), ("-2.41", -2.41), ("", None)],
)
def test_parse_decimal(spark, text, want):
    assert one(spark, exprs.parse_decimal(F.col("t")), text, "t string") == want


@pytest.mark.parametrize(
    "text,want",
    [("2022-03-13 02:30:00", dt.datetime(2022, 3, 13, 2, 30)),
     ("11/3/2023 6:01", dt.datetime(2023, 11, 3, 6, 1)),
     ("31/31/2023 10:00", None), ("2022-02-30 10:00:00", None), ("n/a", None), ("TBC", None),
     ("2022-1-3 10:00:00", None), (None, None)],
)
def test_parse_invoice_time_ignores_session_zone(spark, text, want):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, exprs.parse_invoice_time(F.col("t")), text, "t string") == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_week_start_and_calendar(spark):
    from tillroll.operators.timeseries import calendar_features

    df = spark.createDataFrame([(dt.date(2011, 1, 1),), (dt.date(2022, 1, 1),)], "ds date")
    rows = calendar_features(df).withColumn("monday", exprs.monday_of("ds")).orderBy("ds").collect()
    assert (rows[0].day_of_week, rows[0].week_of_year, rows[0].year) == (5, 52, 2011)
    assert rows[0].monday == dt.date(2010, 12, 27)
    assert (rows[1].day_of_week, rows[1].week_of_year, rows[1].year) == (5, 52, 2022)
