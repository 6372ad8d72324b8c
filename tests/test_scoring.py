"""Ranking of classes: ties, classes that share no token with a document, and many classes."""

import random

import pytest

from helpers import docs, rows_of
from textbayes.operators import model as nb
from textbayes.operators import scoring


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_equal_counts_in_any_order_go_to_the_smallest_label(spark, partitions):
    dice = random.Random(4)
    words, training = [f"w{i}" for i in range(12)], []
    for label in range(12):
        counts = dice.sample(range(1, 13), 12)
        tokens = [word for word, n in zip(words, counts) for _ in range(n)]
        training.append((f"t{label}", f"c{label:02d}", tokens))
    model = nb.fit(docs(spark, training).repartition(partitions))
    test = docs(spark, [("all", None, words)]).repartition(partitions)
    (best,) = scoring.prediction_margin(model, test).collect()
    assert (best.prediction, best.runner_up, best.margin) == ("c00", "c01", 0.0)


def test_best_classes_equal_the_ranking_of_all_scores(spark):
    dice = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    training = [(i, f"c{dice.randrange(1200):04d}", dice.choices(words, k=dice.randrange(12))) for i in range(2500)]
    test = [(i, None, dice.choices([*words, "new"], k=dice.randrange(6))) for i in range(40)]
    model, test = nb.fit(docs(spark, training)), docs(spark, test)
    assert model.classes.count() > 1000
    full = scoring.document_scores(model, test).collect()
    by_doc = {doc_id: [] for doc_id, _, _ in full}
    for row in full:
        by_doc[row.doc_id].append((-round(row.score, scoring.RANK_DECIMALS), row.label, row.score))
    best = [(doc_id, i + 1, x[1], x[2]) for doc_id, found in by_doc.items() for i, x in enumerate(sorted(found)[:3])]
    assert rows_of(scoring.top_k_classes(model, test, 3).collect()) == rows_of(best)
    summed = {}
    for row in scoring.token_scores(model, test).collect():
        summed[row.doc_id, row.label] = summed.get((row.doc_id, row.label), 0.0) + row.log_lik
    priors = {row.label: row.log_prior for row in model.classes.collect()}
    for row in full:
        assert row.score == pytest.approx(summed[row.doc_id, row.label] + priors[row.label])


def plan_of(df):
    """The plan as it ran, with what was decided on the way."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_the_stored_token_table_is_joined_where_it_lies(spark):
    training = [(i, f"c{i % 3}", [f"w{i}", f"w{i * 7 % 1000}"]) for i in range(3000)]
    model = nb.fit(docs(spark, training), materialize=True)
    test = docs(spark, [(i, None, ["w1", f"w{i}"]) for i in range(3000)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_of(scoring.predict(model, test))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning(token" in plan  # the documents' tokens
    assert plan.count("Exchange hashpartitioning(token") == 1


def test_a_token_of_every_document_and_one_without_a_class_are_joined_by_broadcast(spark):
    model = nb.fit(docs(spark, [(1, "A", ["x", "x", "y"]), (2, "B", ["y", "z"])]))
    test = docs(spark, [(i, "A" if i % 2 else "C", ["x", "new", f"n{i}", f"m{i}"]) for i in range(3000)])
    assert {(row.doc_id, row.prediction) for row in scoring.predict(model, test).collect()} == {(str(i), "A") for i in range(3000)}
    wrong = scoring.disagreements(model, test)
    assert {(row.label, row.prediction, row.gap) for row in wrong.collect()} == {("C", "A", None)} and wrong.count() == 1500


def test_a_document_does_not_carry_the_sums_of_all_models_to_each(spark):
    dice = random.Random(6)
    words, labels = [f"w{i}" for i in range(30)], ["A", "B", "C"]
    tokens = {(f"r{run}", label, word): dice.randrange(1, 4) for run in range(7) for label in labels for word in dice.sample(words, 12)}
    saved = nb.from_counts(
        spark.createDataFrame([(*key, n) for key, n in tokens.items()], "run string, label string, token string, n long"),
        spark.createDataFrame([(f"r{run}", label, 2) for run in range(7) for label in labels], "run string, label string, n_docs long"),
        by=["run"],
    )
    test = docs(spark, [(i, None, dice.choices([*words, "new"], k=dice.randrange(9))) for i in range(50)])
    found = scoring.predict(saved, test)
    first = scoring.top_k_classes(saved, test, 1).select("run", "doc_id", "label")
    assert rows_of(found.collect()) == rows_of(first.collect())
    assert "sums" not in plan_of(found)


def test_texts_are_not_split_again_to_leave_out_empty_documents(spark):
    texts = spark.createDataFrame([("1", "a\nb"), ("2", "")], "doc_id string, text string")
    rows = scoring.numbered_documents(texts.selectExpr("doc_id", "filter(split(text, '\n'), x -> x != '') as tokens"))
    assert [row.doc.doc_id for row in rows.collect()] == ["1"]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_stored_models_do_not_list_the_classes_of_tokens_again(spark):
    model = nb.fit(docs(spark, [(1, "B", ["x", "x", "y"]), (2, "A", ["y", "z"]), (3, "C", [])]), materialize=True)
    assert {row.token: dict(zip(row.classes, row.n)) for row in model.by_token.collect()} == {"x": {1: 2}, "y": {0: 1, 1: 1}, "z": {0: 1}}
    test = docs(spark, [(4, None, ["x", "y", "new"])])
    assert "collect_list(n" not in plan_of(scoring.predict(model, test))
    unstored = nb.fit(docs(spark, [(1, "B", ["x", "x", "y"]), (2, "A", ["y", "z"]), (3, "C", [])]))
    assert rows_of(scoring.document_scores(model, test).collect()) == rows_of(scoring.document_scores(unstored, test).collect())
