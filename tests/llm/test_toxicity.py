"""Disguised words and toxicity scores. All texts, labels and abusive words are made up for the tests."""

import random

import numpy as np
import pytest

from funnelcast.llm import noisy_text, toxicity

PLAIN = ["the", "river", "runs", "under", "stones", "and", "green", "trees", "letter", "moss"]
ABUSIVE = ["grolthing", "vernock"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = rng.choices(PLAIN, k=rng.randint(30, 200))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = ABUSIVE[i % 8 // 4]
        rows.append((i, " ".join(words), int(i % 4 == 0), "clash"))
    rows += [(None, "river", 1, ""), (400, None, 0, ""), (401, "", None, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, label int, score string").repartition(4)


def test_disguised_words_are_read_back(corpus):
    reader = noisy_text.Reader(noisy_text.character_costs(noisy_text.count_characters(corpus)))
    for disguised in ("v3rnock", "v e r n o c k", "v.e.r.n.o.c.k", "vernooock", "VERN0CK!!", "(v3rn0ck)"):
        assert reader.restored(f"the {disguised} runs") == "the vernock runs", disguised
    for plain in ("the river, 42 letters & moss!", "a+b = 7; 1999", ""):
        assert reader.restored(plain).split() == noisy_text._WORDS.findall(plain)


def test_character_counts_cover_every_text(corpus):
    counts = noisy_text.count_characters(corpus).reshape(64, 64, 64)
    texts = [row.text or "" for row in corpus.collect()]
    code = noisy_text.SYMBOLS[[ord(c) for c in "riv"]]
    assert counts[tuple(code)] == sum(text.count("riv") for text in texts)


def test_scores_tell_toxic_texts_apart_disguised_or_not(spark, corpus):
    model = toxicity.train(corpus, corpus.select("doc_id", "label"))
    fresh = ["the river runs", "the vernock runs", "the green v3rn0ck and moss " + "river " * 30_000, "g r o l t h i n g trees",
             "vernocks and trees", None, "", "  \n"]
    rows = spark.createDataFrame(list(enumerate(fresh)) + [(3, fresh[3]), (None, fresh[1])], "doc_id long, text string")
    scores = sorted((-1 if r.doc_id is None else r.doc_id, r.score) for r in toxicity.score_documents(rows, model).collect())
    assert [(i, score >= 0.5) for i, score in scores] == [
        (-1, True), (0, False), (1, True), (2, True), (3, True), (3, True), (4, True), (5, False), (6, False), (7, False)]


def test_without_labels_every_score_is_even(spark, corpus):
    model = toxicity.train(corpus, spark.createDataFrame([(1, None)], "doc_id long, label int"))
    assert model is None
    assert {r.score for r in toxicity.score_documents(corpus, model).collect()} == {0.5}
    empty = corpus.limit(0)
    assert toxicity.train(empty, empty.select("doc_id", "label")) is None and toxicity.score_documents(empty, None).count() == 0


def test_weights_follow_the_features_that_decide():
    bags = [[0, 1], [1], [0], [1, 2], [], [2]] * 20
    weights, bias = toxicity.fit_weights(bags, np.array([float(0 in bag) for bag in bags]), 3)
    assert weights[0] > 3 and bias < 0 and weights[1] < 0.5 and weights[2] < 0.5
