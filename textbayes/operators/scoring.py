"""Scoring documents against a trained model, and ranking the classes.

score(d, c) = log_prior(c) + sum over the token occurrences w of d of
log_lik(w, c), or log_unseen(c) for a pair never observed in training — tokens
outside the vocabulary included.  Since log_lik(w, c) - log_unseen(c) =
ln(1 + n(w, c)) with add-one smoothing, the same score is

    log_prior(c) + L(d) * log_unseen(c) + sum over d's tokens of tf(w, d) * ln(1 + n(w, c)),

where L(d) counts all of d's tokens.  Unseen pairs add ln 1 = 0, so the sum
needs only an *inner* join of the documents' tokens with the observed
(class, token) counts; the dense part is per (document, class) arithmetic.
Models smoothed by another constant have n(w, c) divided by it in that logarithm.

Documents are scored in blocks.  Only the distinct tokens of a block meet the token table, which is
joined where it lies, and their counts travel to the block.  There they are added up document by
document, so no row is made for a document's token and class.  A token of all documents counts once a block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from textbayes.functions.text import n_tokens_of, positioned_token_rows, tokens_of
from textbayes.operators.model import NaiveBayesModel, smoothing
from textbayes.operators.stats import token_counts_of_batches
from textbayes.operators.token_sums import best_of_models, token_sums, token_sums_of_parts
from textbayes.session import ensure_checkpoint_dir, stored_as_parquet

# Tokens with at least this share of all tokens are joined by broadcast; there can be 1 / HOT_SHARE of them.
HOT_SHARE = 1 / 1000
# Tokens of a block of documents, on average.  Larger blocks repeat fewer tokens but need more memory.
BLOCK_TOKENS = 2_000_000
# Scores closer than this many decimals count as equal when classes are ranked.
RANK_DECIMALS = 9


def _shared_keys(model: NaiveBayesModel, docs: DataFrame) -> list[str]:
    """Model keys that the documents carry too (a run's test documents, a fold's documents)."""
    return [k for k in model.by if k in docs.columns]


def attach_classes(rows: DataFrame, model: NaiveBayesModel, shared: Sequence[str]) -> DataFrame:
    """Pair every row with every class of its model.  The class table, one row per class and
    model, is broadcast."""
    classes = F.broadcast(model.classes)
    return rows.join(classes, list(shared)) if shared else rows.crossJoin(classes)


def numbered_documents(docs: DataFrame, keys: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """The documents with at least one token: (keys..., row, doc, n_doc_tokens, tokens or token_lines).

    ``row`` tells documents apart by a number, and ``doc`` holds their id and the columns to ``keep``.
    Numbers may change when the table is computed again, so store it before use.
    """
    sized = docs.select(*keys, F.struct("doc_id", *keep).alias("doc"), n_tokens_of(docs).alias("n_doc_tokens"), tokens_of(docs))
    # Numbered first: else the condition is moved ahead of the split of texts into tokens, which it repeats.
    return sized.withColumn("row", F.monotonically_increasing_id()).where(F.col("n_doc_tokens") > 0)


def stored_documents(docs: DataFrame, keys: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """As :func:`numbered_documents`, written as Parquet, which takes less room than the texts."""
    return stored_as_parquet(numbered_documents(docs, keys, keep), "scored_documents")


def _materialised(model: NaiveBayesModel, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return stored_documents(docs, _shared_keys(model, docs), keep)


def join_on_token(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows that have a token with a model table on ``keys``, the token included.

    ``rows`` is read three times and should be stored.
    """
    hot = rows.stat.freqItems(["token"], HOT_SHARE).first()[0]
    is_hot = F.col("token").isin(hot)
    few = F.broadcast(table.where(is_hot))
    return rows.where(is_hot).join(few, list(keys), how).unionByName(rows.where(~is_hot).join(table, list(keys), how))


def _in_blocks(rows: DataFrame, shared: Sequence[str]) -> DataFrame:
    """Number blocks of neighbouring documents.  Documents of several models share one, so it holds more of them."""
    models = F.approx_count_distinct(F.struct(*shared)) if shared else F.lit(1)
    length, n_models = rows.agg(F.avg("n_doc_tokens"), models).first()
    size = max(1, int(BLOCK_TOKENS * min(n_models, 8) / (length or 1)))
    return rows.withColumn("block", F.expr(f"row div {size}"))


def _numbered_classes(model: NaiveBayesModel, shared: Sequence[str]) -> DataFrame:
    """The class table with ``class``: numbers from 0 for all classes that a document can meet.

    Classes that add up the same counts of groups have one number, whichever model they belong to, and ``recipe``
    lists these (part, weight).
    """
    if model.groups:
        own = [key for key in model.by if key != "alpha" or not model.alphas]
        recipe = F.array_sort(F.collect_list(F.struct("part", "weight"))).alias("recipe")
        classes = model.classes.join(F.broadcast(model.groups.members.groupBy(*own, "label").agg(recipe)), [*own, "label"])
        return classes.withColumn("class", F.dense_rank().over(Window.partitionBy(*shared).orderBy("label", "recipe")) - 1)
    others = [key for key in model.by if key not in shared and not (model.alphas and key == "alpha")]
    return model.classes.withColumn("class", F.dense_rank().over(Window.partitionBy(*shared).orderBy(*others, "label")) - 1)


def _of_blocks(rows: DataFrame, table: DataFrame, on: Sequence[str], shared: Sequence[str], find: Callable, found: StructType) -> DataFrame:
    """Documents in blocks with what is ``found`` instead of their tokens, by a table of one row per token."""
    by = [*shared, "block"]
    wanted = token_counts_of_batches(rows, by, add_up=True).where(F.col("token").isNotNull()).select(*by, "token").distinct()
    wanted = wanted.join(table, [*on, "token"])
    wanted = wanted.select(*(F.col(name).alias(f"_{name}") for name in by), *(name for name in table.columns if name not in on))
    schema = StructType([*(field for field in rows.schema if field.name != tokens_of(rows)), *found])
    return rows.groupBy(*by).cogroup(wanted.groupBy(*(f"_{name}" for name in by))).applyInArrow(find, schema)


def _sums(n_sums: int) -> StructType:
    found = StructType().add("classes", ArrayType(IntegerType()))
    for i in range(n_sums):
        found = found.add(f"sums{i}", ArrayType(DoubleType()))
    return found


def _counts_by_token(model: NaiveBayesModel, numbered: DataFrame, shared: Sequence[str]) -> DataFrame:
    """One row per token, where the token table lies: the numbers of its classes, and its counts there."""
    if model.by_token is not None:
        return model.by_token
    keys = [key for key in model.by if not (model.alphas and key == "alpha")]
    added = F.lit(1) if model.alphas else smoothing(model.by)
    numbers = F.broadcast(numbered.select(*keys, "label", "class").distinct())
    table = model.tokens.join(numbers, [*keys, "label"]).select(*shared, "token", "class", (F.col("n") / added).alias("n"))
    return table.groupBy(*shared, "token").agg(F.collect_list("class").alias("classes"), F.collect_list("n").alias("n"))


def _sums_by_classes(model: NaiveBayesModel, rows: DataFrame, numbered: DataFrame, shared: Sequence[str], alphas: Sequence[float], dense: bool) -> DataFrame:
    """The sums by a table of counts per model and class."""
    table = _counts_by_token(model, numbered, shared)
    return _of_blocks(rows, table, shared, shared, token_sums(alphas, dense), _sums(len(alphas)))


def _sums_by_groups(model: NaiveBayesModel, rows: DataFrame, numbered: DataFrame, shared: Sequence[str], alphas: Sequence[float], dense: bool) -> DataFrame:
    """The sums by the counts of groups, which are added up to those of classes only for the tokens of a block."""
    number = F.dense_rank().over(Window.orderBy(*shared)) if shared else F.lit(1)
    numbered = numbered.select(*shared, "class", "recipe").distinct().withColumn("model", number)
    recipes: dict[int, list] = {}
    for row in numbered.select("model", "class", F.inline("recipe")).collect():
        recipes.setdefault(row["model"], []).append((row["part"], row["class"], row["weight"]))
    add_up = token_sums_of_parts(alphas, dense, {number: np.array(sorted(recipe)) for number, recipe in recipes.items()})
    table = model.groups.tokens.select("token", F.col("counts.part").alias("parts"), F.col("counts.n").alias("n"))
    models = numbered.select(*shared, "model").distinct()
    rows_of_models = rows.join(F.broadcast(models), list(shared)) if shared else rows.withColumn("model", F.lit(1))
    return _of_blocks(rows_of_models, table, [], [*shared, "model"], add_up, _sums(len(alphas))).drop("model")


def summed_documents(model: NaiveBayesModel, rows: DataFrame, dense: bool = False, asked: DataFrame | None = None) -> DataFrame:
    """(model keys..., row, doc, n_doc_tokens, classes, sums, all_classes): one row per document and model.

    ``sums`` has the sum of ln(1 + n) over the document's tokens for each of ``classes``, by default those that share
    a token with it.  ``all_classes`` lists (class, label, log_prior, log_unseen) of the model.  With
    ``dense``, the sum of class c is at place c, and missing if it is 0 for all later ones.  ``asked`` has the models
    that judge a document by one of its columns; without it, those that share its keys do.
    """
    shared, numbered = _shared_keys(model, rows), _numbered_classes(model, _shared_keys(model, rows))
    rows, alphas = _in_blocks(rows, shared), model.alphas or (1.0,)
    found = (_sums_by_groups if model.groups else _sums_by_classes)(model, rows, numbered, shared, alphas, dense)
    if model.alphas:
        each = F.array(*(F.struct(F.lit(alpha).alias("alpha"), F.col(f"sums{i}").alias("sums")) for i, alpha in enumerate(alphas)))
        found = found.select(*shared, "row", "doc", "n_doc_tokens", "classes", F.inline(each))
    else:
        found = found.withColumnRenamed("sums0", "sums")
    classes = F.array_sort(F.collect_list(F.struct("class", "label", "log_prior", "log_unseen"))).alias("all_classes")
    models = F.broadcast(numbered.groupBy(*model.by).agg(classes) if model.by else numbered.agg(classes))
    if asked is not None:
        found = found.join(F.broadcast(asked), [name for name in asked.columns if name in found.columns])
    matching = [key for key in model.by if key in found.columns]
    found = found.join(models, matching) if matching else found.crossJoin(models)
    return found.select(*model.by, "row", "doc", "n_doc_tokens", "classes", "sums", "all_classes")


def _dense() -> Column:
    """The score of a class that shares no token with a document; it depends only on the length."""
    return F.col("log_prior") + F.col("n_doc_tokens") * F.col("log_unseen")


def _order(score: Column) -> Column:
    """Sorts the best score first, and one that cannot be computed last."""
    return F.coalesce(-F.round(score, RANK_DECIMALS), F.lit(float("inf")))


def _best_label(scores: str) -> Column:
    return F.array_min(F.transform(scores, lambda x: F.struct(_order(x["score"]).alias("order"), x["label"].alias("label"))))["label"]


def _all_scores() -> Column:
    """(label, score) for every class, from dense sums."""

    def score(c: Column) -> Column:
        return c["log_prior"] + F.col("n_doc_tokens") * c["log_unseen"] + F.coalesce(F.get("sums", c["class"]), F.lit(0.0))

    return F.transform("all_classes", lambda c: F.struct(c["label"].alias("label"), score(c).alias("score")))


def document_scores(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """One row per (model keys..., doc_id, class) for documents with at least one token."""
    found = summed_documents(model, _materialised(model, docs), dense=True)
    return found.select(*model.by, "doc.doc_id", F.inline(_all_scores()))


def rank_classes(model: NaiveBayesModel, rows: DataFrame, k: int) -> DataFrame:
    """(model keys..., row, doc, n_doc_tokens, sharing, best): the k best classes of every document,
    without pairing documents with all classes.  ``rows`` come from :func:`numbered_documents`.

    Classes that share no token with a document rank alike for all documents of its length, so
    the k best are found once per length.  They compete with those that do share tokens,
    ``sharing``.  Both lists hold (order, label, score), and ``best`` is sorted: by score, equal
    scores by label in code-point order.
    """
    shared = _shared_keys(model, rows)
    entry = F.struct(_order(F.col("score")).alias("order"), "label", "score")
    by_length = attach_classes(rows.select(*shared, "n_doc_tokens").distinct(), model, shared).withColumn("score", _dense())
    by_length = by_length.groupBy(*model.by, "n_doc_tokens").agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("_unshared"))
    # Documents of D different lengths have D * D / 2 tokens together, so this table stays small.
    found = summed_documents(model, rows).join(F.broadcast(by_length), [*model.by, "n_doc_tokens"])

    # Classes of other models have numbers before or after this one's.
    first = F.col("all_classes")[0]["class"]
    sums = F.transform(F.arrays_zip("classes", "sums"), lambda x: F.struct(F.get("all_classes", x["classes"] - first).alias("of"), x["sums"].alias("sum")))
    sums = F.filter(sums, lambda x: x["of"].isNotNull())
    scores = F.transform(sums, lambda x: F.struct(x["of"]["label"].alias("label"), (x["of"]["log_prior"] + F.col("n_doc_tokens") * x["of"]["log_unseen"] + x["sum"]).alias("score")))
    sharing = F.transform(scores, lambda x: F.struct(_order(x["score"]).alias("order"), x["label"].alias("label"), x["score"].alias("score")))
    found = found.withColumn("sharing", sharing).drop("classes", "sums", "all_classes")
    others = F.filter("_unshared", lambda x: ~F.array_contains("sharing.label", x["label"]))
    return found.withColumn("best", F.slice(F.array_sort(F.concat("sharing", others)), 1, k)).drop("_unshared")


def best_classes(model: NaiveBayesModel, docs: DataFrame, k: int, keep: Sequence[str] = ()) -> DataFrame:
    """(model keys..., doc_id, kept columns..., rank, label, score) of the k best classes of every document."""
    ranked = rank_classes(model, _materialised(model, docs, keep), k)
    found = ranked.select(*model.by, "doc.*", F.posexplode("best").alias("_place", "_class"))
    return found.select(*model.by, "doc_id", *keep, (F.col("_place") + 1).alias("rank"), "_class.label", "_class.score")


def _predict_by_all_models(model: NaiveBayesModel, rows: DataFrame) -> DataFrame:
    """The best class of every document in each model.  It is found where the tokens are added up, so a document
    does not carry the sums of all models' classes to each model."""
    numbered = _numbered_classes(model, [])
    classes = numbered.select("class", F.struct(F.lit(0), *model.by).alias("model"), "log_prior", "log_unseen").orderBy("class").collect()
    if not classes:  # no model, so no prediction
        return rows.crossJoin(F.broadcast(model.classes)).select(*model.by, "doc.*", F.col("label").alias("prediction"))
    first = np.array([i for i, row in enumerate(classes) if not i or row["model"] != classes[i - 1]["model"]])
    # A class whose prior cannot be computed comes last.
    log_prior, log_unseen = (np.array([-np.inf if row[name] is None else row[name] for row in classes]) for name in ("log_prior", "log_unseen"))
    find = best_of_models(first, log_prior, log_unseen, RANK_DECIMALS)
    found = _of_blocks(_in_blocks(rows, []), _counts_by_token(model, numbered, []), [], [], find, StructType().add("best", ArrayType(IntegerType())))
    labels = F.broadcast(numbered.select(*model.by, "class", F.col("label").alias("prediction")))
    return found.select("doc", F.explode("best").alias("class")).join(labels, "class").select(*model.by, "doc.*", "prediction")


def predict_numbered(model: NaiveBayesModel, rows: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """(model keys..., doc_id, kept columns..., prediction) of documents given as :func:`numbered_documents`.

    ``asked`` can name the models that judge a document, as for :func:`summed_documents`.  Models that add up the
    same groups share their classes' sums, so a document's tokens are added up once for all of them.
    """
    if model.groups and not _shared_keys(model, rows):
        found = summed_documents(model, rows, dense=True, asked=asked).withColumn("_scores", _all_scores())
        return found.select(*model.by, "doc.*", _best_label("_scores").alias("prediction"))
    if asked is None and not (_shared_keys(model, rows) or model.alphas):
        return _predict_by_all_models(model, rows)
    return rank_classes(model, rows, 1).select(*model.by, "doc.*", F.col("best")[0]["label"].alias("prediction"))


def predict(model: NaiveBayesModel, docs: DataFrame, *keep: str) -> DataFrame:
    """(model keys..., doc_id, kept columns..., prediction) for every document with at least one token."""
    return predict_numbered(model, _materialised(model, docs, keep))


def top_k_classes(model: NaiveBayesModel, docs: DataFrame, k: int = 3) -> DataFrame:
    return best_classes(model, docs, k)


def prediction_margin(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """The best class, the runner-up and how far the best score leads (NULL with one class)."""
    first, second = F.col("best")[0], F.get("best", F.lit(1))
    return rank_classes(model, _materialised(model, docs), 2).select(
        *model.by,
        "doc.doc_id",
        first["label"].alias("prediction"),
        second["label"].alias("runner_up"),
        (first["score"] - second["score"]).alias("margin"),
    )


def class_posteriors(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """exp(score) normalised over each document's classes, shifted by the best score first so that
    very negative scores do not underflow to a zero sum."""
    keys = [*model.by, "doc_id"]
    per_doc = Window.partitionBy(*keys)
    scores = document_scores(model, docs)
    shifted = scores.withColumn("_e", F.exp(F.col("score") - F.max("score").over(per_doc)))
    return shifted.select(
        *keys, "label", (F.col("_e") / F.sum("_e").over(per_doc)).alias("posterior")
    )


def beliefs(model: NaiveBayesModel, rows: DataFrame, least: float = 1e-12) -> DataFrame:
    """(row, doc, prediction, beliefs) of documents given as :func:`numbered_documents`: a list of (label, belief)
    with the posteriors of at least ``least``.  The model has no keys.
    """
    scored = summed_documents(model, rows, dense=True).withColumn("_scores", _all_scores())
    scored = scored.select("row", "doc", "_scores", _best_label("_scores").alias("prediction"), F.array_max("_scores.score").alias("_top"))
    total = F.aggregate("_scores", F.lit(0.0), lambda sum, x: sum + F.exp(x["score"] - F.col("_top")))
    scored = scored.withColumn("_total", total)
    shares = F.transform("_scores", lambda x: F.struct(x["label"].alias("label"), (F.exp(x["score"] - F.col("_top")) / F.col("_total")).alias("belief")))
    return scored.select("row", "doc", "prediction", F.filter(shares, lambda x: x["belief"] >= least).alias("beliefs"))


def predict_with_posterior(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """(model keys..., doc_id, prediction, posterior) with the predicted class's share of exp(score)."""
    entry = F.struct(_order(F.col("score")).alias("order"), "label", "score")
    found = document_scores(model, docs).groupBy(*model.by, "doc_id").agg(F.min(entry).alias("best"), F.collect_list("score").alias("scores"))
    total = F.aggregate("scores", F.lit(0.0), lambda sum, score: sum + F.exp(score - F.col("best.score")))
    return found.select(*model.by, "doc_id", F.col("best.label").alias("prediction"), (1 / total).alias("posterior"))


def token_scores(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """One row per (token occurrence, class): the stored log likelihood, else the class's unseen value."""
    ensure_checkpoint_dir(docs.sparkSession)
    shared = _shared_keys(model, docs)
    occurrences = positioned_token_rows(docs, *shared, "doc_id").checkpoint()
    # One row per token: occurrences are joined before they are expanded to the classes.
    observed = model.tokens.groupBy(*model.by, "token").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "log_lik"))).alias("_observed")
    )
    if shared == list(model.by):
        paired = attach_classes(join_on_token(occurrences, observed, [*shared, "token"], "left"), model, shared)
    else:
        paired = join_on_token(attach_classes(occurrences, model, shared), observed, [*model.by, "token"], "left")
    return paired.select(
        *model.by,
        "doc_id",
        "pos",
        "token",
        "label",
        F.coalesce(F.try_element_at("_observed", F.col("label")), F.col("log_unseen")).alias("log_lik"),
    )


def disagreements(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """(doc_id, label, prediction, gap) of documents whose best class is not their label: ``gap`` is
    the best score minus the label's, NULL when the label is not a trained class."""
    ranked = rank_classes(model, _materialised(model, docs, ["label"]), 1)
    ranked = ranked.select("doc.*", "n_doc_tokens", "sharing", F.col("best")[0].alias("best")).where(F.col("best.label") != F.col("label"))
    ranked = ranked.join(F.broadcast(model.classes.select("label", "log_prior", "log_unseen")), "label", "left")
    own = F.get(F.filter("sharing", lambda x: x["label"] == F.col("label")), F.lit(0))["score"]
    return ranked.select(
        "doc_id", "label", F.col("best.label").alias("prediction"), (F.col("best.score") - F.coalesce(own, _dense())).alias("gap")
    )
