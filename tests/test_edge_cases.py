"""Edge cases of reading, training, scoring and evaluating: small tables built here, odd rows included."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from helpers import docs
from textbayes.functions.text import truncate_at_blank
from textbayes.operators import metrics, model as nb, scoring, stats
from textbayes.sources import news_table

T0 = datetime.datetime(2026, 1, 1, 12, 0, 0)
ROOT = "hdfs://host.invalid:8020/corpus/country"


def news(spark, rows):
    """Listed-file rows (path, content); the byte count is the content's UTF-8 length."""
    return spark.createDataFrame(
        [(p, T0, len(c.encode()) if c is not None else 5, c) for p, c in rows],
        "doc_path string, modified_at timestamp, n_bytes bigint, content string",
    )


def scanned(spark, rows):
    return {r["doc_id"]: r for r in news_table.scan_documents(news(spark, rows)).collect()}


def test_line_ends_and_final_line_end(spark):
    got = scanned(
        spark,
        [
            (f"{ROOT}/train/A/1.txt", "x\r\ny\r\n"),
            (f"{ROOT}/train/A/2.txt", "x\ny\n"),
            (f"{ROOT}/train/A/3.txt", "x\ry"),
            (f"{ROOT}/train/A/4.txt", "﻿x\n"),
        ],
    )
    assert [got[f"{ROOT}/train/A/{i}.txt"]["tokens"] for i in range(1, 5)] == [["x", "y"]] * 3 + [["x"]]


def test_tokens_are_verbatim(spark):
    # Made-up tokens that differ only in case, spacing, quoting and Unicode form.
    content = "X\nx\nx y\n\"x\nx \ncafé\ncafé\nx\ty\n"
    tokens = scanned(spark, [(f"{ROOT}/train/A/1.txt", content)])[f"{ROOT}/train/A/1.txt"]["tokens"]
    assert tokens == ["X", "x", "x y", '"x', "x ", "café", "café", "x\ty"]
    assert len(set(tokens)) == 8


def test_blank_lines_and_empty_files(spark):
    got = scanned(
        spark,
        [
            (f"{ROOT}/test/A/1.txt", "x\n\ny\n"),
            (f"{ROOT}/test/A/2.txt", "\nx\n"),
            (f"{ROOT}/test/A/3.txt", ""),
            (f"{ROOT}/test/A/4.txt", "\n"),
        ],
    )
    assert got[f"{ROOT}/test/A/1.txt"]["tokens"] == ["x", "", "y"]
    assert got[f"{ROOT}/test/A/2.txt"]["tokens"] == ["", "x"]
    assert got[f"{ROOT}/test/A/3.txt"]["tokens"] == []
    assert got[f"{ROOT}/test/A/4.txt"]["tokens"] == [""]
    cut = (
        news_table.scan_documents(news(spark, [(f"{ROOT}/test/A/1.txt", "x\n\ny\n"), (f"{ROOT}/test/A/2.txt", "\nx\n")]))
        .select("doc_id", truncate_at_blank("tokens").alias("cut"))
        .collect()
    )
    assert {r["doc_id"].rsplit("/", 1)[1]: r["cut"] for r in cut} == {"1.txt": ["x"], "2.txt": []}


def test_what_is_a_document(spark):
    rows = [
        (f"{ROOT}/train/A/1.txt", "x\n"),
        (f"{ROOT}/train/A/_2.txt._COPYING_", ""),
        (f"{ROOT}/train/A/.3.txt.crc", "junk"),
        (f"{ROOT}/train/4.txt", "x\n"),
        (f"{ROOT}/train/A/5.txt", None),
        (f"{ROOT}/train/SOUTH%20ISL%2BK/6.txt", "x\n"),
        (f"{ROOT}/train/01/7.txt", "x\n"),
        (f"{ROOT}/train/B%20b+c/8.txt", "x\n"),
    ]
    got = scanned(spark, rows)
    assert sorted(p.rsplit("/", 1)[1] for p in got) == ["1.txt", "6.txt", "7.txt", "8.txt"]
    assert got[f"{ROOT}/train/SOUTH%20ISL%2BK/6.txt"]["label"] == "SOUTH ISL+K"
    assert got[f"{ROOT}/train/01/7.txt"]["label"] == "01"
    assert got[f"{ROOT}/train/B%20b+c/8.txt"]["label"] == "B b+c"
    catalog = spark.createDataFrame([("A",)], "label string")
    issues = {(r["doc_path"].rsplit("/", 1)[1], r["issue"]) for r in news_table.corpus_issues(news(spark, rows), catalog).collect()}
    assert issues == {
        ("_2.txt._COPYING_", "helper_file"),
        (".3.txt.crc", "helper_file"),
        ("4.txt", "bad_layout"),
        ("5.txt", "unreadable"),
        ("6.txt", "unknown_class"),
        ("7.txt", "unknown_class"),
        ("8.txt", "unknown_class"),
    }
    labels = {r["doc_path"].rsplit("/", 1)[1]: r["label"] for r in news_table.labels_of_paths(news(spark, rows)).collect()}
    assert labels["4.txt"] == "train"


def test_zero_byte_training_file_counts_in_the_prior(spark):
    train = docs(spark, [(1, "a", ["x"]), (2, "a", []), (3, "b", ["y"])])
    classes = {r["label"]: r for r in nb.fit(train).classes.collect()}
    assert classes["a"]["n_docs"] == 2 and classes["a"]["total_docs"] == 3
    assert classes["a"]["log_prior"] == pytest.approx(math.log(2 / 3))


def test_class_without_tokens_is_still_scored(spark):
    train = docs(spark, [(1, "a", ["x", "x"]), (2, "b", [])])
    model = nb.fit(train)
    classes = {r["label"]: r for r in model.classes.collect()}
    assert classes["b"]["n_tokens"] == 0
    assert classes["b"]["log_unseen"] == pytest.approx(-math.log(1))
    scores = {r["label"] for r in scoring.document_scores(model, docs(spark, [(9, "a", ["x"])])).collect()}
    assert scores == {"a", "b"}


def test_ties_go_to_the_smallest_label(spark):
    train = docs(spark, [(1, "b", ["x"]), (2, "a", ["x"])])
    pred = scoring.predict(nb.fit(train), docs(spark, [(3, "a", ["x"])])).first()
    assert pred["prediction"] == "a"


def test_vocabulary_is_from_training_only(spark):
    train = docs(spark, [(1, "a", ["x", "y"]), (2, "b", ["z"])])
    model = nb.fit(train)
    assert {r["vocab_size"] for r in model.classes.collect()} == {3}
    scoring.document_scores(model, docs(spark, [(3, "a", ["q", "q"])])).collect()
    assert {r["vocab_size"] for r in model.classes.collect()} == {3}


def test_empty_vocabulary_is_rejected(spark):
    train = docs(spark, [(1, "a", []), (2, "b", [])])
    with pytest.raises(Exception, match="V = 0"):
        nb.fit(train).classes.collect()


def test_large_counts_stay_finite(spark):
    counts = spark.createDataFrame([("A", "x", 3_000_000_000), ("B", "y", 1)], "label string, token string, n bigint")
    classes = spark.createDataFrame([("A", 2), ("B", 1)], "label string, n_docs bigint")
    model = nb.from_counts(counts, classes)
    scores = scoring.document_scores(model, docs(spark, [(1, "A", ["x", "y"])])).collect()
    assert all(math.isfinite(r["score"]) for r in scores)


@pytest.mark.parametrize(
    "pairs, strict, expected",
    [
        ([("A", "A")] * 40 + [("B", "B")] * 39 + [("B", "A")], False, (40, 0, 39, 1, 40 / 41, 1.0, 80 / 81)),
        ([("A", "A")] * 40 + [("B", "B")] * 39 + [("B", "A")], True, (40, 0, 39, 1, 40 / 41, 1.0, 80 / 81)),
        ([("A", "A"), ("A", "B"), ("B", "B"), ("B", "A"), ("B", "C")], False, (1, 1, 2, 1, 0.5, 0.5, 0.5)),
        ([("A", "A"), ("A", "B"), ("B", "B"), ("B", "A"), ("B", "C")], True, (1, 1, 1, 2, 1 / 3, 0.5, 0.4)),
        ([("A", "B"), ("B", "B")], False, (0, 1, 1, 0, None, 0.0, 0.0)),
        ([("B", "B")], False, (0, 0, 1, 0, None, None, None)),
    ],
)
def test_confusion_counts_and_ratios(spark, pairs, strict, expected):
    preds = spark.createDataFrame(pairs, "label string, prediction string")
    row = metrics.with_ratios(metrics.confusion_counts(preds, "A", strict=strict)).first()
    got = (row["tp"], row["fn"], row["tn"], row["fp"], row["precision"], row["recall"], row["f1"])
    assert got[:4] == expected[:4]
    for g, e in zip(got[4:], expected[4:]):
        assert (g is None and e is None) or g == pytest.approx(e)


def test_per_class_and_averages(spark):
    preds = spark.createDataFrame(
        [("A", "A"), ("A", "B"), ("B", "B"), ("B", "A"), ("B", "C")], "label string, prediction string"
    )
    per_class = {r["label"]: r for r in metrics.per_class_metrics(preds).collect()}
    assert (per_class["C"]["tp"], per_class["C"]["fp"], per_class["C"]["fn"]) == (0, 1, 0)
    assert per_class["C"]["precision"] == 0.0 and per_class["C"]["recall"] is None
    avg = metrics.averaged_f1(metrics.per_class_metrics(preds)).first()
    assert avg["micro_f1"] == pytest.approx(2 * 2 / (2 * 2 + 3 + 3))
    assert avg["macro_f1"] == pytest.approx((0.5 + 0.4 + 0.0) / 3)
    assert avg["weighted_f1"] == pytest.approx((0.5 * 2 + 0.4 * 3) / 5)


def test_accuracy_of_no_predictions_is_null(spark):
    preds = spark.createDataFrame([], "label string, prediction string")
    row = metrics.accuracy(preds).first()
    assert (row["n_docs"], row["n_correct"], row["accuracy"]) == (0, 0, None)


def test_approximate_vocabulary_is_within_three_percent(spark):
    rows = [(i, f"c{i % 3}", [f"t{(i * 7 + j) % 5000}" for j in range(40)]) for i in range(600)]
    corpus = docs(spark, rows)
    exact = {r["label"]: r["n"] for r in stats.token_class_counts(corpus).groupBy("label").agg(F.count("*").alias("n")).collect()}
    exact[None] = stats.vocabulary(corpus).count()
    for row in stats.approx_vocabulary_size(corpus).collect():
        assert abs(row["estimate"] - exact[row["label"]]) <= 0.03 * exact[row["label"]]
