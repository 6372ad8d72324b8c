"""The choice of the smoothing constant on a few made-up documents."""

import math

import pytest

from helpers import docs
from textbayes.operators import model as nb
from textbayes.operators.model import NaiveBayesModel


def test_the_model_of_all_groups_equals_one_trained_on_all_documents(spark):
    corpus = docs(spark, [("0", "A", ["x", "y"]), ("1", "A", ["x"]), ("2", "B", ["y", "z"]), ("3", "C", [])]).selectExpr("*", "int(doc_id) % 2 as fold")
    found = nb.fit_all_groups(nb.fit_complements(corpus, "fold", 2, materialize=True).groups, 0.5)
    expected = nb.fit(corpus.selectExpr("*", "0.5D as alpha"), by=["alpha"])
    for table in ("classes", "tokens"):
        rows = [sorted(map(tuple, getattr(model, table).select(*sorted(getattr(expected, table).columns)).collect()), key=str) for model in (found, expected)]
        assert rows[0] == rows[1]
