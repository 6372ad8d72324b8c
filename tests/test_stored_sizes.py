"""How much room jobs take in the checkpoint folder, on made-up documents."""

import random
from pathlib import Path

import pytest

from helpers import docs
from textbayes.operators import model as nb
from textbayes.operators import scoring
from textbayes.session import checkpoint_dir


def stored_bytes(spark) -> int:
    return sum(path.stat().st_size for path in Path(checkpoint_dir(spark).removeprefix("file:")).rglob("*") if path.is_file())


@pytest.fixture
def corpus():
    dice = random.Random(3)
    words = [f"word{i}" for i in range(300)]
    return [(f"{i}.txt", f"c{i % 3}", dice.choices(words, k=500)) for i in range(400)]


def test_scored_documents_take_less_room_than_their_texts(spark, corpus):
    rows, text_bytes = docs(spark, corpus), sum(len(word) + 1 for _, _, words in corpus for word in words)
    model = nb.fit(rows, materialize=True)
    before = stored_bytes(spark)
    scoring.disagreements(model, rows).collect()
    assert stored_bytes(spark) - before < text_bytes


def test_models_of_folds_share_one_table_of_counts(spark):
    rows = docs(spark, [(f"{i}", "c", [f"word{j}" for j in range(i, i + 3000)]) for i in range(10)]).selectExpr("*", "int(doc_id) as fold")
    before = stored_bytes(spark)
    model = nb.fit_complements(rows, "fold", 10, materialize=True)
    assert model.tokens.count() > 29_000
    assert stored_bytes(spark) - before < 29_000 * 10


def test_runs_share_one_table_of_counts(spark):
    rows = docs(spark, [(f"{i}", "c", [f"word{j}" for j in range(i, i + 3000)]) for i in range(10)]).selectExpr("*", "doc_id as dir")
    members = spark.range(10).selectExpr("id as run", "explode(sequence(0, 9)) as dir", "1 as weight").selectExpr("run", "string(dir) as dir", "weight")
    before = stored_bytes(spark)
    model = nb.fit_from_groups(rows, "dir", members, "run", materialize=True)
    assert model.tokens.count() == 10 * 3009
    assert stored_bytes(spark) - before < 29_000 * 10
