"""Monthly releases on made-up files, run twice and after a stop."""

import datetime

from textbayes.operators import stats
from textbayes.plans.releases import release_month, release_months, released_model
from textbayes.plans.saved_results import merge_counts
from textbayes.sources.news_table import scan_documents

SCHEMA = "doc_path string, modified_at timestamp, n_bytes long, content string"


def files(spark, rows):
    rows = [(f"hdfs://h/c/{path}", datetime.datetime(2026, month, 15), len(text), text) for month, path, text in rows]
    return spark.createDataFrame(rows, SCHEMA)


ROWS = [
    (1, "train/A/0.txt", ""),  # no token yet, so no model
    (1, "test/A/1.txt", "x"),
    (2, "train/A/2.txt", "x\n"),
    (2, "train/B/3.txt", "y\n"),
    (2, "test/A/4.txt", "x\n"),
    (2, "test/B/5.txt", "y\ny\n"),
    (3, "train/B/6.txt", "x\nx\nx\nx\nx\nx\n"),  # makes the model worse
    (3, "test/A/7.txt", "x\n"),
    (3, "test/C/8.txt", "x\n"),  # a class without training documents
    (4, "test/B/9.txt", ""),
]
REPORT = [
    (1, 1, 1, None, None, False),
    (2, 2, 2, 2, None, True),
    (3, 1, 2, 0, 1, False),
    (4, 0, 0, 0, 0, True),
]


def report_of(frame):
    return sorted((row[0].month, *row[1:]) for row in frame.collect())


def test_a_model_that_does_worse_is_not_released(spark, scratch):
    store = f"{scratch}/store"
    news = files(spark, ROWS)
    assert report_of(release_months(files(spark, ROWS[:2]), store)) == REPORT[:1]
    # The second month was stopped after its first table.
    february = scan_documents(files(spark, ROWS[2:6])).where("split = 'train'")
    merge_counts(f"{store}/tokens", "2026-02-01", stats.token_class_counts(february))
    assert report_of(release_months(news, store)) == REPORT
    assert report_of(release_months(news, store)) == REPORT
    counts = spark.read.parquet(f"{store}/tokens").groupBy("label", "token").sum("n").collect()
    assert sorted(tuple(row) for row in counts) == [("A", "x", 1), ("B", "x", 6), ("B", "y", 1)]
    assert {row.label: row.n_docs for row in released_model(spark, store).classes.collect()} == {"A": 2, "B": 2}


def test_a_month_that_is_done_is_not_counted_again(spark, scratch):
    docs = scan_documents(files(spark, ROWS[2:6]))
    for _ in range(2):
        release_month(docs, f"{scratch}/store", "2026-02-01")
    assert spark.read.parquet(f"{scratch}/store/tokens").count() == 2
