"""Batch runs on made-up requests: failed statuses, repeated directories and repeated requests."""

import datetime

from pyspark.sql import functions as F

from textbayes.plans.batch import batch_report, run_batch

ROOT = "hdfs://host.invalid:8020/corpus/country"
T0 = datetime.datetime(2026, 1, 1)


def _news(spark):
    rows = [
        (f"{ROOT}/train/A/1.txt", "x\nx\n"),
        (f"{ROOT}/train/A/2.txt", "x\ny\n"),
        (f"{ROOT}/train/B/3.txt", "y\ny\n"),
        (f"{ROOT}/test/A/4.txt", "x\n"),
        (f"{ROOT}/test/B/5.txt", "y\n"),
        (f"{ROOT}/test/B/6.txt", ""),
        (f"{ROOT}/train/C/7.txt", ""),
    ]
    return spark.createDataFrame(
        [(p, T0, len(c), c) for p, c in rows], "doc_path string, modified_at timestamp, n_bytes bigint, content string"
    )


def _requests(spark):
    train = [f"{ROOT}/train/A", f"{ROOT}/train/B"]
    test = [f"{ROOT}/test/A", f"{ROOT}/test/B"]
    rows = [
        (1, T0, train, test, "out/1", "A"),
        (2, T0 + datetime.timedelta(days=1), train + [f"{ROOT}/train/NOPE"], test, "out/2", "A"),
        (3, T0 + datetime.timedelta(days=2), train, test, "out/1", None),
        (4, T0 + datetime.timedelta(days=3), train + [f"{ROOT}/train/A"], test + [f"{ROOT}/test/A"], "out/4", None),
        (4, T0 + datetime.timedelta(days=3), train + [f"{ROOT}/train/A"], test + [f"{ROOT}/test/A"], "out/4", None),
        (5, T0 + datetime.timedelta(days=4), [f"{ROOT}/train/C"], test, "out/5", None),
    ]
    return spark.createDataFrame(
        rows,
        "run_id bigint, submitted_at timestamp, train_dirs array<string>, test_dirs array<string>, "
        "output_dir string, positive_label string",
    )


def test_statuses_and_counts(spark):
    report, preds = batch_report(_requests(spark), _news(spark))
    rows = {r["run_id"]: r for r in report.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[5]["status"] == "failed", "its training files hold no token"
    assert rows[2]["status"] == "failed" and rows[2]["n_train"] is None, "a listed directory holds no document"
    assert rows[3]["status"] == "failed" and rows[3]["accuracy"] is None, "its output folder was claimed first"
    assert rows[1]["status"] == "done" and rows[1]["n_train"] == 3 and rows[1]["n_test"] == 3
    assert rows[1]["accuracy"] == 1.0 and rows[1]["f1"] == 1.0
    assert rows[4]["n_train"] == 5, "a directory listed twice counts its files twice"
    assert rows[4]["n_test"] == 3 and rows[4]["f1"] is None
    assert preds.where(F.col("run_id") == 4).count() == 2, "each test document is predicted once per run"


def test_only_done_runs_are_written(spark, scratch):
    report = run_batch(_requests(spark), _news(spark), f"{scratch}/out")
    assert report.count() == 5
    for table in ("predictions", "metrics"):
        written = spark.read.parquet(f"{scratch}/out/{table}")
        assert {(row.run_id, row.output_dir) for row in written.select("run_id", "output_dir").collect()} == {(1, "out/1"), (4, "out/4")}
