"""Toxicity scores: accuracy on texts whose labels were not learned, and odd rows."""

import random

import pytest

from areastat.llm import toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: half hold an insult (made-up words) somewhere, some also harmless uses of its parts."""
    rng = random.Random(7)
    rows = []
    for i in range(1200):
        words = [f"w{rng.randint(0, 300)}" for _ in range(rng.randint(5, 120))]
        words.insert(rng.randrange(len(words)), rng.choice(["grumblefig", "you snorkel"]) if i % 2 else "snorkel")
        rows.append((i, " ".join(words), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return table.select("doc_id", "text"), table.selectExpr("doc_id", "toxic", "1 AS quality")


def test_held_out_accuracy(labelled):
    documents, labels = labelled
    weights = toxicity.learn(documents, labels.where("doc_id < 900"))
    assert 0 < (weights != 0).sum() < 5000      # few of a million
    got = toxicity.score(documents.where("doc_id >= 900"), weights).collect()
    right = sum((r["score"] >= toxicity.TOXIC) == r["doc_id"] % 2 for r in got)
    assert right >= 0.95 * len(got)


def test_toxic_documents_go(labelled):
    documents, labels = labelled
    kept = [r["doc_id"] % 2 for r in toxicity.civil_documents(documents, labels).collect()]
    assert sum(kept) <= 0.05 * 600 and len(kept) - sum(kept) >= 0.95 * 600


def test_odd_rows(documents, labelled):
    labels = documents.selectExpr("doc_id", "CAST(if(doc_id % 5 = 0, NULL, 0) AS int) AS toxic")
    kept = toxicity.civil_documents(documents, labels)
    assert kept.columns == documents.columns and kept.count() == documents.count()
    scores = toxicity.score(documents.select("doc_id", "text"), toxicity.learn(documents, labels.limit(0))).collect()
    assert {r["score"] for r in scores} == {0.5}
    assert toxicity.civil_documents(documents.limit(0), labels).count() == 0
