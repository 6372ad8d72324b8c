"""Reasons for predictions and the choice among models, on made-up documents."""

import math

from helpers import docs
from textbayes.operators import model as nb
from textbayes.plans.pruning import accuracy_by_vocabulary, token_information

TRAINING = [(1, "A", ["x", "x", "y"]), (2, "B", ["y", "z", "z"])]


def saved_models(spark, runs):
    tokens = [(run, label, token, 5) for run, pairs in runs.items() for label, token in pairs]
    classes = [(run, label, 1) for run, pairs in runs.items() for label, _ in pairs]
    return nb.from_counts(
        spark.createDataFrame(tokens, "run string, label string, token string, n long"),
        spark.createDataFrame(classes, "run string, label string, n_docs long"),
        by=["run"],
    )


def test_information_of_tokens(spark):
    rows = [(1, "A", ["only", "both", "both"]), (2, "A", ["only", "both"]), (3, "B", ["both"]), (4, "B", ["both", "once"])]
    found = {r.token: r.information for r in token_information(docs(spark, rows)).collect()}
    # "only" tells the class for certain; "both" says nothing; "once" singles out one of four.
    once = math.log(2) / 4 + math.log(4 / 3 * 1 / 2) / 4 + math.log(4 / 3) / 2
    assert found["both"] == 0 and math.isclose(found["only"], math.log(2), abs_tol=1e-9)
    assert math.isclose(found["once"], once, abs_tol=1e-9)


def test_accuracy_by_vocabulary_writes_the_ranking(spark, scratch):
    test = docs(spark, [(5, "A", ["x", "y"]), (6, "B", ["z"]), (7, "B", ["y"])])
    rows = accuracy_by_vocabulary(docs(spark, TRAINING), test, scratch + "/out", [2, 9]).orderBy("size").collect()
    assert [tuple(r) for r in rows] == [(2, 2, 2, 2, 1.0), (9, 3, 3, 2, 2 / 3)]
    ranking = spark.read.parquet(scratch + "/out/ranking").collect()
    assert sorted(r.token for r in ranking) == ["x", "y", "z"]
