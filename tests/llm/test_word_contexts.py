"""The word model has a distribution for each preceding word. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from millrace.llm.pitman_yor import text_scores

DOCS = "doc_id long, text string"


def test_each_word_predicts_its_own_followers(spark):
    ring = [f"word{i}" for i in range(64)]
    texts = [" ".join((ring * 2)[i : i + 40]) for i in range(64)]
    forward, backward = " ".join(ring[5:45]), " ".join(ring[5:45][::-1])
    docs = spark.createDataFrame([*enumerate(texts), (100, forward), (101, backward)], DOCS)
    got = {r.doc_id: r for r in text_scores(docs, "doc_id < 100").where("doc_id >= 100").collect()}
    assert abs(got[100].base_score - got[101].base_score) < 1e-9
    # The 39 steps along the ring are nearly certain; their reverse never occurs.
    assert got[100].score > -39 * 0.1 - 6 and got[101].score < got[100].score - 39


def test_probabilities_after_each_word_add_up_to_one(spark):
    r = random.Random(3)
    known = ["a", "b", "c", "d", "e", "f"]
    learned = [(i * 1500, " ".join(r.choices(known, [9, 5, 3, 2, 1, 1], k=r.randrange(30)))) for i in range(40)]
    every = [*known, "unknown"]
    asked = ["", *every, *(f"{u} {w}" for u in every for w in every)]
    docs = spark.createDataFrame(learned + [(10**6 + i, t) for i, t in enumerate(asked)], DOCS)
    rows = text_scores(docs, "doc_id < 1000000").where("doc_id >= 1000000").collect()
    chance = {asked[x.doc_id - 10**6]: 10**x.score for x in rows}
    # Steps between words (the end first), each scaled by the chances that its two words end a text. That
    # leaves the eigenvalues as they are, and the largest is one if every row of chances adds up to one.
    steps = np.ones((8, 8))
    steps[0] = [chance[t] for t in ["", *every]]
    steps[1:, 1:] = [[chance[f"{u} {w}"] / chance[u] for w in every] for u in every]
    assert abs(max(abs(np.linalg.eigvals(steps))) - 1) < 1e-5
