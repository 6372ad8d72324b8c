"""Parsing saved text results: keys, counts, ambiguous labels and rejected lines.

The result lines below are made up for the tests.
"""

import pytest

from helpers import rows_of
from textbayes.plans import saved_results
from textbayes.plans.corpus import ingest

RUN = "hdfs://host.invalid:8020/user/nb/runs/r1"


def lines(spark, rows):
    return spark.createDataFrame([(f"{RUN}/result/{out}/part-r-00000", line) for out, line in rows], "file_path string, line string")


@pytest.fixture
def sample(spark):
    return lines(
        spark,
        [
            ("country_count", "EAST_MARCH\t3"),
            ("country_count", "MARCH\t2"),
            ("country_count", "VALM\t5\r"),
            ("word_country_count", "x_EAST_MARCH\t4"),
            ("word_country_count", "y_VALM\t3000000000"),
            ("word_country_count", "y_VALM\t3000000000"),
            ("word_country_count", "z_VALM\t"),
            ("word_country_count", "w_VALM 7"),
            ("word_country_count", "t\tab_VALM\t1"),
            ("word_country_count", "q_NOPE\t2"),
            ("word_country_count", "k_VALM\t1"),
            ("word_country_count", "k_VALM\t2"),
            ("word_country_count", ""),
        ],
    )


def test_merging_the_same_batch_twice_changes_nothing(spark, scratch):
    counts = spark.createDataFrame([("A", "x", 2), ("B", "y", 1)], "label string, token string, n bigint")
    more = spark.createDataFrame([("A", "x", 5)], "label string, token string, n bigint")
    store = f"{scratch}/store"
    for _ in range(2):
        saved_results.merge_counts(store, "first", counts)
        saved_results.merge_counts(store, "second", more)
    merged = saved_results.merged_counts(spark, store, ["label", "token"], "n")
    assert rows_of(merged.collect()) == rows_of([("A", "x", 7), ("B", "y", 1)])


def news(spark, files):
    """Made-up listed files: path below the corpus, content."""
    rows = [(f"hdfs://host.invalid/corpus/country/{path}", len(content), content) for path, content in files]
    return spark.createDataFrame(rows, "doc_path string, n_bytes bigint, content string").selectExpr("*", "timestamp'2026-01-01' as modified_at")


def test_a_second_batch_of_documents_is_added_to_the_stored_model(spark, scratch):
    saved_lines = lines(spark, [("country_count", "A\t3"), ("word_country_count", "x_A\t4")])
    first, second = (spark.createDataFrame([("1", "A", [token])], "doc_id string, label string, tokens array<string>") for token in "xy")
    for docs, name in ((first, "january"), (first, "january"), (second, "february")):
        found = saved_results.update_model(saved_lines, docs, f"{scratch}/store", name)
    assert rows_of(found.collect()) == rows_of([("A", "x", 5), ("A", "y", 1)])
    assert saved_results.merged_counts(spark, f"{scratch}/store/classes", ["label"], "n_docs").first().n_docs == 5


def test_a_new_file_of_a_known_name_is_predicted(spark, scratch):
    training, old = ("train/A/1.txt", "x"), ("test/A/2.txt", "x")
    saved_lines = lines(spark, [("country_predict", "hdfs:///corpus/country/test/A/3.txt\tA")])
    files = [training, old, ("test/A/3.txt", "x")]
    for more in ([], [], [("later/test/A/2.txt", "x")]):
        found = saved_results.predict_new(news(spark, files + more), saved_lines, f"{scratch}/predictions").collect()
        assert sorted(row.doc_id.partition("country/")[2] for row in found) == sorted(["test/A/2.txt", *(path for path, _ in more)])


def test_a_later_ingest_adds_to_the_report(spark, scratch):
    catalog = spark.createDataFrame([("A",)], "label string")
    outputs = [f"{scratch}/{name}" for name in ("corpus", "quarantine", "report")]
    files = [("train/A/1.txt", "x"), ("train/B/2.txt", "x")]
    for more in ([], [], [("train/A/3.txt", "")]):
        ingest(news(spark, files + more), catalog, *outputs)
    found = [(row.doc_path.rpartition("/")[2], row.issue) for row in spark.read.parquet(outputs[2]).collect()]
    assert sorted(found) == [("2.txt", "unknown_class"), ("3.txt", "empty_document")]
    assert spark.read.parquet(outputs[0]).count() == 3
