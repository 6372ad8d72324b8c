"""Fold assignment from file names, and calendar buckets taken in UTC whatever the session zone."""

import datetime

from pyspark.sql import functions as F

from textbayes.functions.times import utc_hour_start, utc_month_start
from textbayes.plans.holdout import fold_of_path


def test_fold_from_leading_digits(spark):
    long_run = "9" * 45
    paths = [f"x/train/A/{n}" for n in ("10100001.txt", "7abc.txt", "abc.txt", f"{long_run}.txt", "0.txt")]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r["f"] for r in df.select(fold_of_path(F.col("p"), 5).alias("f")).collect()]
    assert got == [10100001 % 5, 7 % 5, 0, int(long_run) % 5, 0]


def test_utc_buckets_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2026-03-01 02:30 UTC is still February in New York.
        ts = datetime.datetime(2026, 3, 1, 2, 30, tzinfo=datetime.timezone.utc)
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        row = df.select(
            utc_month_start("ts").alias("month"), F.unix_micros(utc_hour_start("ts")).alias("hour")
        ).first()
        assert row["month"] == datetime.date(2026, 3, 1)
        assert row["hour"] == int(datetime.datetime(2026, 3, 1, 2, tzinfo=datetime.timezone.utc).timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
