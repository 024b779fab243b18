"""Learnt scores on made-up documents that no model has seen, and behaviour on odd rows."""

import random

from tests.llm.conftest import ODD_TEXTS
from timebill.llm.quality import score_quality, train_quality
from timebill.llm.toxicity import score_toxicity, train_toxicity


def made_up(rng, marked, word):
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(5, 9))) for _ in range(rng.randint(20, 200))]
    for _ in range(3 * marked):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_toxic_words_are_found(spark, docs):
    rng = random.Random(1)
    toxic = [i % 3 == 0 for i in range(400)]
    rows = docs([made_up(rng, t, "vileword") for t in toxic] + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:300])] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(rows, train_toxicity(rows, labels)).collect()}
    texts = {r.doc_id: r.text for r in rows.collect()}
    assert len(got) == 400 + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in got.values())
    for i in range(300, 400):
        assert (got[i].score >= 0.5) == toxic[i]
        found = " ".join(texts[i][s.start:s.end] for s in got[i].spans)
        assert set(found.split()) == ({"vileword"} if toxic[i] else set())


def test_quality_of_unseen_documents(spark, docs):
    rng = random.Random(2)
    good = [i % 2 == 0 for i in range(400)]
    texts = [made_up(rng, False, "") if g else "$$ ## " * rng.randint(20, 90) + made_up(rng, False, "") for g in good]
    rows = docs(texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good[:300])], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_quality(rows, train_quality(rows, labels)).collect()}
    assert sum((got[i] >= 0.5) == good[i] for i in range(300, 400)) >= 95
    assert all(0 <= score <= 1 for score in got.values())


def test_models_without_labels_or_rows(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert score_quality(docs(ODD_TEXTS), train_quality(docs([]), none)).count() == len(ODD_TEXTS)
    assert score_toxicity(docs(ODD_TEXTS), train_toxicity(docs([]), none)).count() == len(ODD_TEXTS)
