"""The multinomial naive Bayes model, as two count tables.

* ``classes``: one row per class — ``n_docs`` D(c), ``n_tokens`` T(c),
  ``log_prior`` ln(D(c)/N), ``log_unseen`` ln(1/(T(c)+V)), ``vocab_size`` V and
  ``total_docs`` N.
* ``tokens``: one row per observed (class, token) — ``n`` n(w,c) and
  ``log_lik`` ln((n+1)/(T(c)+V)).

Priors are not smoothed; a token a class never saw scores ``log_unseen``.
Both tables may carry extra leading key columns (``by``), so that many models
(one per fold, one per run) are trained and applied in the same job.  Smoothing adds
one to every count, or, for models with a key named ``alpha``, that key's value:
ln((n+alpha)/(T(c)+alpha*V)).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textbayes.functions.text import tokens_of
from textbayes.operators import stats
from textbayes.session import ensure_checkpoint_dir, stored_as_parquet, stored_as_partitioned

# Texts whose tokens one task adds up; in memory their counts can take several times as much.
PART_BYTES = 32 << 20

CLASS_COLUMNS = ("label", "n_docs", "n_tokens", "log_prior", "log_unseen", "vocab_size", "total_docs")
TOKEN_COLUMNS = ("label", "token", "n", "log_lik")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys``; with no keys, attach the (one-row or small) right side to every row."""
    if keys:
        return left.join(right, list(keys), how)
    if how == "inner":
        return left.crossJoin(right)
    return left.join(right, how=how)


def smoothing(by: Sequence[str]) -> F.Column:
    """What a model with these keys adds to every count."""
    return F.col("alpha") if "alpha" in by else F.lit(1)


def _checked_vocab_size(vocab_size: F.Column) -> F.Column:
    v = F.coalesce(vocab_size, F.lit(0)).cast("long")
    return F.when(v == 0, F.raise_error(F.lit("the training vocabulary is empty (V = 0)"))).otherwise(v)


def build_classes(class_stats: DataFrame, vocab: DataFrame, by: Sequence[str] = (), count_type: str = "long") -> DataFrame:
    """The class table from per-class D and T and the vocabulary size of the same model."""
    keys = list(by)
    totals = class_stats.groupBy(*keys).agg(F.sum("n_docs").cast("long").alias("total_docs"))
    joined = join_on_keys(join_on_keys(class_stats, vocab, keys, "left"), totals, keys, "left")
    v = _checked_vocab_size(F.col("vocab_size"))
    return joined.select(
        *keys,
        "label",
        F.col("n_docs").cast(count_type).alias("n_docs"),
        F.col("n_tokens").cast(count_type).alias("n_tokens"),
        F.log(F.col("n_docs") / F.col("total_docs")).alias("log_prior"),
        (F.log(smoothing(keys)) - F.log(F.col("n_tokens") + smoothing(keys) * v)).alias("log_unseen"),
        v.alias("vocab_size"),
        "total_docs",
    )


def build_tokens(token_counts: DataFrame, classes: DataFrame, by: Sequence[str] = (), count_type: str = "long") -> DataFrame:
    """The token table: each observed pair's count and smoothed log likelihood.

    The class table, one row per class and model, is broadcast: a shuffle on label
    would send each class's tokens to one task.
    """
    keys = list(by)
    denominators = classes.select(
        *keys, "label", (F.col("n_tokens") + smoothing(keys) * F.col("vocab_size")).alias("_denominator")
    )
    return token_counts.join(F.broadcast(denominators), [*keys, "label"]).select(
        *keys,
        "label",
        "token",
        F.col("n").cast(count_type).alias("n"),
        F.log((F.col("n") + smoothing(keys)) / F.col("_denominator")).alias("log_lik"),
    )


@dataclass(frozen=True)
class GroupCounts:
    """Token counts of groups of documents, which the models of all keys add up when they need them.

    ``tokens`` has one row per token with its ``counts``, a list of (part, n): a part is a class within a group.
    ``members`` has the parts of each model's classes, (key, label, part, weight), and ``parts`` describes them,
    (label, part, n_docs); both are as small as a class table.
    """

    tokens: DataFrame
    members: DataFrame
    parts: DataFrame


@dataclass(frozen=True)
class NaiveBayesModel:
    classes: DataFrame
    tokens: DataFrame
    by: tuple[str, ...] = ()
    # Smoothing constants that share one token table; its log likelihoods then are those of add-one smoothing.
    alphas: tuple[float, ...] = ()
    # What ``tokens`` is added up from, for models that share the counts of groups.
    groups: GroupCounts | None = None
    # What ``tokens`` lists, as it is stored: (token, classes, n), one row per token with its counts in some classes.
    # Classes are numbered from 0 in order of their labels.
    by_token: DataFrame | None = None

    def smoothed_by(self, alphas: Sequence[float]) -> NaiveBayesModel:
        """One model per smoothing constant, with the further key ``alpha``.  Only the class table has rows
        for each of them: counts are the same for all."""
        alpha, v = F.col("alpha"), F.col("vocab_size")
        classes = self.classes.withColumn("alpha", F.explode(F.array(*map(F.lit, alphas))))
        classes = classes.withColumn("log_unseen", F.log(alpha) - F.log(F.col("n_tokens") + alpha * v))
        return NaiveBayesModel(classes, self.tokens, ("alpha", *self.by), tuple(alphas), self.groups)

    def save(self, path: str) -> None:
        """Write the class and token tables as Parquet; fails if the folder exists."""
        self.classes.write.mode("errorifexists").parquet(f"{path}/classes")
        self.tokens.write.mode("errorifexists").parquet(f"{path}/tokens")

    @staticmethod
    def load(spark: SparkSession, path: str, by: Sequence[str] = ()) -> NaiveBayesModel:
        return NaiveBayesModel(
            spark.read.parquet(f"{path}/classes"), spark.read.parquet(f"{path}/tokens"), tuple(by)
        )

    def saved(self, path: str) -> NaiveBayesModel:
        """Write the model and continue from the written tables, which cuts the lineage."""
        self.save(path)
        return NaiveBayesModel.load(self.classes.sparkSession, path, self.by)

    def checkpointed(self) -> NaiveBayesModel:
        """Materialise both tables in the session's checkpoint folder."""
        tokens = stored_by_token(self.tokens, self.by)
        return NaiveBayesModel(self.classes.checkpoint(), tokens, self.by)


def stored_by_token(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Materialise a token-keyed table, hash-partitioned by (by..., token) over the session's shuffle width
    and sorted by these, so that joins on them neither move nor sort it."""
    return stored_as_partitioned(_dealt_by_token(df, by).sortWithinPartitions(*by, "token"))


def _dealt_by_token(df: DataFrame, by: Sequence[str], text_bytes: int = 0) -> DataFrame:
    """Over the session's shuffle width, or more parts if the texts behind the tokens are large."""
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(width, text_bytes // PART_BYTES), *by, "token")


def _labelled(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    tokens = F.array_compact(F.coalesce("tokens", F.array().cast("array<string>"))).alias("tokens")
    return docs.where(F.col("label").isNotNull()).select(*keys, "label", tokens if tokens_of(docs) == "tokens" else tokens_of(docs))


def fit(docs: DataFrame, by: Sequence[str] = (), materialize: bool = False) -> NaiveBayesModel:
    """Train on ``(by..., label, tokens)`` documents; rows with a NULL label are skipped.

    Tokens are exploded and counted once, per (class, token).  T(c) and V are
    derived from those counts and D(c) from a count of documents that never
    splits text, so a materialised model tokenises its corpus a single time.
    With ``materialize`` the counts and the class table are checkpointed.
    """
    keys = list(by)
    labelled = docs.where(F.col("label").isNotNull())
    doc_counts = labelled.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n_docs"))
    if not materialize:
        return _model(stats.token_class_counts(_labelled(docs, keys), keys), doc_counts, keys, materialize)
    if not keys:
        text_bytes = F.sum(F.octet_length("token_lines")) if tokens_of(docs) == "token_lines" else F.lit(0)
        return _fit_by_token(docs, labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"), text_bytes.alias("text_bytes")))
    # Counts of batches are added up where the table will lie, so they are shuffled once.
    counts = _dealt_by_token(stats.token_counts_of_batches(_labelled(docs, keys), [*keys, "label"], add_up=True), keys)
    counts = counts.sortWithinPartitions(*keys, "token", "label").groupBy(*keys, "token", "label").agg(F.sum("n").alias("n"))
    return _model(stored_as_partitioned(counts), doc_counts, keys, materialize)


def _fit_by_token(docs: DataFrame, doc_counts: DataFrame) -> NaiveBayesModel:
    """A stored model of one row per token, from which documents are scored without listing its classes anew.

    ``doc_counts`` has the documents of each label and, as far as it is known, the size of their texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    doc_counts = doc_counts.withColumn("class", F.row_number().over(Window.orderBy("label")) - 1).checkpoint()
    numbers, text_bytes = F.broadcast(doc_counts.select("label", "class")), doc_counts.agg(F.sum("text_bytes")).first()[0]
    # Counts of batches are added up where the table will lie, so they are shuffled once.
    counts = _dealt_by_token(stats.token_counts_of_batches(_labelled(docs, []).join(numbers, "label"), ["class"], add_up=True), [], text_bytes or 0)
    counts = counts.sortWithinPartitions("token", "class").groupBy("token", "class").agg(F.sum("n").alias("n"))
    by_token = stored_as_partitioned(counts.groupBy("token").agg(F.collect_list("class").alias("classes"), F.collect_list("n").alias("n")))
    listed = by_token.select("token", F.inline(F.arrays_zip(F.col("classes").alias("class"), "n"))).join(numbers, "class")
    model = _model(listed.select("label", "token", "n"), doc_counts.select("label", "n_docs"), [], True, vocab=by_token.agg(F.count("*").alias("vocab_size")))
    return replace(model, by_token=by_token)


def model_from_counts(
    counts: DataFrame, doc_counts: DataFrame, by: Sequence[str] = (), materialize: bool = False, count_type: str = "long"
) -> NaiveBayesModel:
    """The model of exact token counts ``(by..., label, token, n)`` and document counts
    ``(by..., label, n_docs)`` of the same corpus; a class without tokens has T(c) = 0.

    With ``materialize`` the counts are stored first, by token, and then the class table made from them.
    Documents that count in part need the ``count_type`` double.
    """
    return _model(stored_by_token(counts, by) if materialize else counts, doc_counts, by, materialize, count_type)


def _model(
    counts: DataFrame,
    doc_counts: DataFrame,
    by: Sequence[str],
    materialize: bool,
    count_type: str = "long",
    vocab: DataFrame | None = None,
) -> NaiveBayesModel:
    """As above; the token table adds likelihoods to the counts, which stay where they are."""
    keys = list(by)
    totals = counts.groupBy(*keys, "label").agg(F.sum("n").alias("n_tokens"))
    class_stats = doc_counts.join(totals, [*keys, "label"], "left").select(
        *keys, "label", "n_docs", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens")
    )
    classes = build_classes(class_stats, vocab or stats.vocabulary_size_of_counts(counts, keys), keys, count_type)
    if materialize:
        classes = classes.checkpoint()
    return NaiveBayesModel(classes, build_tokens(counts, classes, keys, count_type), tuple(keys))


def from_counts(
    token_counts: DataFrame, class_docs: DataFrame, by: Sequence[str] = (), materialize: bool = False
) -> NaiveBayesModel:
    """A model from imported counts: ``(by..., label, token, n)`` and ``(by..., label, n_docs)``.

    T(c) is the sum of the class's counts (0 when it has none) and V the number of
    distinct tokens of the model.  Token counts of labels without a document count
    are left out.
    """
    keys = list(by)
    counts = token_counts.join(class_docs.select(*keys, "label"), [*keys, "label"], "left_semi")
    if materialize:
        counts = stored_by_token(counts)  # documents to be classified know nothing of these keys
    return _model(counts, class_docs.select(*keys, "label", "n_docs"), keys, materialize)


def log_priors(model: NaiveBayesModel) -> DataFrame:
    return model.classes.select(*model.by, "label", "log_prior")


def unseen_log_likelihoods(model: NaiveBayesModel) -> DataFrame:
    return model.classes.select(*model.by, "label", "log_unseen")


def log_likelihoods(model: NaiveBayesModel) -> DataFrame:
    return model.tokens.select(*model.by, "label", "token", "log_lik")


def summary(model: NaiveBayesModel) -> DataFrame:
    """The class table in its published column order."""
    return model.classes.select(*model.by, *CLASS_COLUMNS)


def _vocabulary_sizes(counted: DataFrame, parts: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """V of every model: tokens are first counted by the set of parts that hold them."""
    sets = counted.groupBy(F.array_sort("counts.part").alias("parts")).agg(F.count(F.lit(1)).alias("n"))
    models = parts.join(members.groupBy("part").agg(F.collect_set(key).alias("models")), "part", "left")
    # The list at place p has the models that use part p.
    models = models.agg(F.array_sort(F.collect_list(F.struct("part", F.coalesce("models", F.array()).alias("models"))))["models"].alias("models"))
    using = F.array_distinct(F.flatten(F.transform("parts", lambda part: F.get("models", part))))
    found = sets.crossJoin(F.broadcast(models)).select(F.explode(using).alias(key), "n")
    return found.groupBy(key).agg(F.sum("n").alias("vocab_size"))


def _fit_groups(
    docs: DataFrame, group: str, membership: Callable[[DataFrame], DataFrame], key: str, materialize: bool, may_lack_tokens: bool
) -> NaiveBayesModel:
    """Models that add up the counts of groups; ``membership`` gives parts with a column ``group`` their key and weight."""
    labelled = docs.where(F.col("label").isNotNull() & F.col(group).isNotNull())
    parts = labelled.groupBy(F.col(group).alias("group"), "label").agg(F.count(F.lit(1)).alias("n_docs"))
    parts = parts.withColumn("part", F.row_number().over(Window.orderBy("group", "label")) - 1)
    if materialize:
        ensure_checkpoint_dir(docs.sparkSession)
        parts = parts.checkpoint()
    numbers = F.broadcast(parts.select(F.col("group").alias(group), "label", "part"))
    counted = stats.token_counts_of_batches(_labelled(labelled, [group]).join(numbers, [group, "label"]), ["part"], add_up=True)
    # Dealt by token, the rows need not move again for the list of each token.
    counted = counted.repartition("token").groupBy("token", "part").agg(F.sum("n").alias("n"))
    counted = counted.groupBy("token").agg(F.collect_list(F.struct("part", "n")).alias("counts"))
    if materialize:
        counted = stored_as_parquet(counted, "token_counts")

    members = membership(parts).groupBy(key, "label", "part", "n_docs").agg(F.sum("weight").alias("weight"))
    if materialize:
        members = members.checkpoint()
    totals = counted.select(F.inline("counts")).groupBy("part").agg(F.sum("n").alias("n_tokens"))
    class_stats = members.join(totals, "part", "left").groupBy(key, "label").agg(
        F.sum(F.col("n_docs") * F.col("weight")).alias("n_docs"),
        F.sum(F.coalesce("n_tokens", F.lit(0)) * F.col("weight")).alias("n_tokens"),
    )
    vocab = _vocabulary_sizes(counted, parts, members, key)
    if may_lack_tokens:
        class_stats = class_stats.join(vocab, key, "left_semi")
    classes = build_classes(class_stats, vocab, [key])
    if materialize:
        classes = classes.checkpoint()
    members = members.select(key, "label", "part", "weight")
    counts = counted.select("token", F.inline("counts")).join(F.broadcast(members), "part")
    counts = counts.groupBy(key, "label", "token").agg(F.sum(F.col("n") * F.col("weight")).alias("n"))
    return NaiveBayesModel(classes, build_tokens(counts, classes, [key]), (key,), groups=GroupCounts(counted, members, parts))


def fit_all_groups(groups: GroupCounts, alpha: float) -> NaiveBayesModel:
    """The model of the documents of all groups, smoothed by ``alpha``, without reading a text again."""
    counts = groups.tokens.select("token", F.inline("counts")).join(F.broadcast(groups.parts.select("label", "part")), "part")
    counts = counts.groupBy("label", "token").agg(F.sum("n").alias("n"))
    doc_counts = groups.parts.groupBy("label").agg(F.sum("n_docs").alias("n_docs"))
    each = (table.withColumn("alpha", F.lit(alpha)) for table in (counts, doc_counts))
    return model_from_counts(*each, by=["alpha"], materialize=True)


def fit_complements(docs: DataFrame, group: str, n_groups: int, materialize: bool = False) -> NaiveBayesModel:
    """One model per group value g in [0, n_groups), each trained on the documents outside g.

    The documents are read and their tokens counted once, per group and class; each model adds up
    the counts of the other groups, so no document is copied k - 1 times.  Classes with no document
    outside g are not classes of g's model, and where no document outside g has a token there is
    no model.
    """

    def others(parts: DataFrame) -> DataFrame:
        each = parts.withColumn(group, F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
        return each.where(F.col(group) != F.col("group")).withColumn("weight", F.lit(1))

    return _fit_groups(docs, group, others, group, materialize, may_lack_tokens=True)


def fit_from_groups(
    docs: DataFrame, group: str, membership: DataFrame, key: str, materialize: bool = False
) -> NaiveBayesModel:
    """One model per ``key`` value, trained on the union (with repeats) of the groups it lists.

    ``docs`` carry a ``group`` column (for example their directory);
    ``membership`` has rows ``(key, group, weight)``: a model trains on every
    document of each listed group ``weight`` times.  Counts are additive, so the
    corpus is counted once per group and each model sums its groups' counts —
    documents are never copied per model, and no counts are stored per model.
    """
    members = membership.select(key, F.col(group).alias("group"), "weight")
    return _fit_groups(docs, group, lambda parts: parts.join(members, "group"), key, materialize, may_lack_tokens=False)
