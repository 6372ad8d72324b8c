"""The classifier on a corpus small enough to check by hand.

Documents 1-5 are the worked example of multinomial naive Bayes in Manning,
Raghavan and Schütze, *Introduction to Information Retrieval* (2008), 13.1.
Priors are unsmoothed and out-of-vocabulary tokens are scored, so the expected
values below follow from N = 4, V = 6 and the per-class counts.
"""

import math

import pytest
from pyspark.sql import functions as F

from helpers import docs
from textbayes.operators import metrics, model as nb, scoring, stats

TRAIN = [
    (1, "china", ["chinese", "beijing", "chinese"]),
    (2, "china", ["chinese", "chinese", "shanghai"]),
    (3, "china", ["chinese", "macao"]),
    (4, "other", ["tokyo", "japan", "chinese"]),
]
TEST = [
    (5, "china", ["chinese", "chinese", "chinese", "tokyo", "japan"]),
    (6, "other", ["chinese", "tokyo", "japan"]),
    (7, "china", ["zzz", "zzz"]),
    (8, "other", ["zzz", "zzz", "zzz"]),
    (9, "other", ["tokyo", "japan"]),
    (10, "other", []),
]
EXPECTED_SCORES = {
    5: (-8.107690, -8.906681, "china"),
    6: (-6.413095, -5.898527, "other"),
    7: (-5.565797, -5.780744, "china"),
    8: (-8.204854, -7.977968, "other"),
    9: (-5.565797, -4.394449, "other"),
}


@pytest.fixture(scope="module")
def model(spark):
    return nb.fit(docs(spark, TRAIN))


def test_class_table(model):
    rows = {r["label"]: r for r in model.classes.collect()}
    assert rows["china"]["n_docs"] == 3 and rows["other"]["n_docs"] == 1
    assert rows["china"]["n_tokens"] == 8 and rows["other"]["n_tokens"] == 3
    assert {r["vocab_size"] for r in rows.values()} == {6}
    assert {r["total_docs"] for r in rows.values()} == {4}
    assert rows["china"]["log_prior"] == pytest.approx(math.log(3 / 4))
    assert rows["other"]["log_unseen"] == pytest.approx(math.log(1 / 9))


def test_token_table(model):
    lik = {(r["label"], r["token"]): r["log_lik"] for r in model.tokens.collect()}
    assert lik[("china", "chinese")] == pytest.approx(math.log(6 / 14))
    assert lik[("other", "chinese")] == pytest.approx(math.log(2 / 9))
    assert ("china", "tokyo") not in lik


def test_scores_and_predictions(spark, model):
    test = docs(spark, TEST)
    scores = {(int(r["doc_id"]), r["label"]): r["score"] for r in scoring.document_scores(model, test).collect()}
    preds = {int(r["doc_id"]): r["prediction"] for r in scoring.predict(model, test).collect()}
    for doc, (china, other, best) in EXPECTED_SCORES.items():
        assert scores[(doc, "china")] == pytest.approx(china, abs=1e-6)
        assert scores[(doc, "other")] == pytest.approx(other, abs=1e-6)
        assert preds[doc] == best
    assert 10 not in preds, "an empty document gets no prediction"


def test_direct_formula_matches_factorised_scores(spark, model):
    test = docs(spark, TEST)
    per_token = scoring.token_scores(model, test)
    summed = per_token.groupBy("doc_id", "label").agg(F.sum("log_lik").alias("s"))
    direct = summed.join(nb.log_priors(model), "label").select(
        "doc_id", "label", (F.col("s") + F.col("log_prior")).alias("direct")
    )
    joined = direct.join(scoring.document_scores(model, test), ["doc_id", "label"])
    for row in joined.collect():
        assert row["direct"] == pytest.approx(row["score"], abs=1e-9)
    assert joined.count() == 10


def test_priors_and_likelihoods_sum_to_one(spark, model):
    assert sum(math.exp(r["log_prior"]) for r in nb.log_priors(model).collect()) == pytest.approx(1.0)
    vocab = stats.vocabulary(docs(spark, TRAIN)).count()
    for row in model.classes.collect():
        seen = [r["log_lik"] for r in model.tokens.where(F.col("label") == row["label"]).collect()]
        total = sum(math.exp(v) for v in seen) + (vocab - len(seen)) * math.exp(row["log_unseen"])
        assert total == pytest.approx(1.0)


def test_posteriors_sum_to_one(spark, model):
    post = scoring.class_posteriors(model, docs(spark, TEST))
    for row in post.groupBy("doc_id").agg(F.sum("posterior").alias("p")).collect():
        assert row["p"] == pytest.approx(1.0)


def test_margin_and_top_k(spark, model):
    test = docs(spark, TEST)
    margin = {int(r["doc_id"]): r for r in scoring.prediction_margin(model, test).collect()}
    assert margin[5]["runner_up"] == "other"
    assert margin[5]["margin"] == pytest.approx(-8.107690 + 8.906681, abs=1e-6)
    top = scoring.top_k_classes(model, test, 3).where(F.col("doc_id") == "9").orderBy("rank").collect()
    assert [r["label"] for r in top] == ["other", "china"]


def test_repartitioning_changes_no_count(spark):
    train = docs(spark, TRAIN)
    a = sorted(stats.token_class_counts(train).collect())
    b = sorted(stats.token_class_counts(train.repartition(7)).collect())
    assert a == b


def test_saved_model_reloads_to_same_predictions(spark, model, scratch):
    test = docs(spark, TEST)
    before = sorted(scoring.predict(model, test).collect())
    after = sorted(scoring.predict(model.saved(f"{scratch}/model"), test).collect())
    assert before == after


def test_keyed_models_match_separate_models(spark):
    keyed = docs(spark, TRAIN).withColumn("fold", F.lit(1)).unionByName(
        docs(spark, TRAIN[:3] + [(4, "other", ["tokyo"])]).withColumn("fold", F.lit(2))
    )
    both = nb.fit(keyed, by=["fold"])
    alone = nb.fit(docs(spark, TRAIN[:3] + [(4, "other", ["tokyo"])]))
    test = docs(spark, TEST)
    keyed_preds = {
        r["doc_id"]: r["prediction"]
        for r in scoring.predict(both, test).where(F.col("fold") == 2).collect()
    }
    assert keyed_preds == {r["doc_id"]: r["prediction"] for r in scoring.predict(alone, test).collect()}


def test_complement_models_equal_retraining(spark):
    train = docs(spark, TRAIN + TEST[:5]).withColumn("fold", (F.col("doc_id").cast("int") % 3).cast("int"))
    complements = nb.fit_complements(train, "fold", 3)
    for fold in range(3):
        direct = nb.fit(train.where(F.col("fold") != fold))
        got = sorted(
            (r["label"], r["token"], r["n"], round(r["log_lik"], 9))
            for r in complements.tokens.where(F.col("fold") == fold).collect()
        )
        want = sorted((r["label"], r["token"], r["n"], round(r["log_lik"], 9)) for r in direct.tokens.collect())
        assert got == want
        got_classes = sorted(
            tuple(r)[1:] for r in complements.classes.where(F.col("fold") == fold).select("fold", *nb.CLASS_COLUMNS).collect()
        )
        want_classes = sorted(tuple(r) for r in nb.summary(direct).collect())
        assert [g[:3] + g[5:] for g in got_classes] == [w[:3] + w[5:] for w in want_classes]


def test_grouped_models_equal_retraining(spark):
    train = docs(spark, TRAIN).withColumn("dir", F.col("label"))
    members = spark.createDataFrame([(1, "china", 2), (1, "other", 1), (2, "other", 1)], "run bigint, dir string, weight bigint")
    grouped = nb.fit_from_groups(train, "dir", members, "run")
    doubled = docs(spark, TRAIN[:3] + TRAIN)
    direct = nb.fit(doubled)
    got = sorted((r["label"], r["token"], r["n"]) for r in grouped.tokens.where(F.col("run") == 1).collect())
    assert got == sorted((r["label"], r["token"], r["n"]) for r in direct.tokens.collect())
    only_other = grouped.classes.where(F.col("run") == 2).collect()
    assert [(r["label"], r["n_docs"], r["log_prior"]) for r in only_other] == [("other", 1, 0.0)]


def test_metrics_on_predictions(spark, model):
    test = docs(spark, TEST)
    preds = test.select("doc_id", "label").join(scoring.predict(model, test), "doc_id")
    cells = metrics.confusion_counts(preds, "china").first()
    assert (cells["tp"], cells["fn"], cells["tn"], cells["fp"]) == (2, 0, 3, 0)
