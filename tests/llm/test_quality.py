"""Quality scores: gradients, held-out accuracy and where attention goes."""

import random

import numpy as np
import pytest

from skyledger.llm import quality

SCHEMA = "doc_id long, text string, score string, row string"


def prose(rng, n):
    return [rng.choice(["stone", "river", "Over", "walks", "été", "quiet", "seven", "hills.", "a", "lamp,"]) + rng.choice(["", "s"]) for _ in range(n)]


def made_up(n, seed=1):
    """Texts of some passages; in the bad ones a single passage is full of signs."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words, bad = prose(rng, rng.randint(1, 400)), i % 4 == 0
        if bad:
            at = rng.randrange(0, len(words), 50)
            words[at:at + 50] = [w + rng.choice(["***", "$$$", "&&"]) for w in words[at:at + 50]]
        rows.append((i, " ".join(words), int(not bad)))
    return rows


def test_slopes_equal_differences():
    table, owner = quality.passage_features([t for _, t, _ in made_up(6)])
    label, model = np.array([0.0, 1, 1, 1, 0, 1]), quality.PassageModel(table.shape[1], seed=2)

    def loss():
        score = model.read(table, owner)["score"]
        return -np.mean(label * np.log(score) + (1 - label) * np.log(1 - score))

    for name, slope in model.slopes(model.read(table, owner), owner, label).items():
        layer, at = model.weights[name], (0,) * np.ndim(slope)
        model.weights[name] = layer.copy()
        model.weights[name][at] += 1e-5
        high = loss()
        model.weights[name][at] -= 2e-5
        assert (high - loss()) / 2e-5 == pytest.approx(slope[at], abs=1e-6), name
        model.weights[name] = layer


def test_held_out_documents_and_attention(spark):
    rows = made_up(800)
    docs = spark.createDataFrame([(i, t, "s", "r") for i, t, _ in rows], SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels.where("doc_id % 5 <> 0 or doc_id is null"))
    odd = spark.createDataFrame([(900, None, "", ""), (901, "", "", ""), (902, "word " * 100_000, "", ""), (None, "x" * 50_000, "", "")], SCHEMA)
    got = quality.score_quality(docs.union(odd), model)
    assert sorted(got.columns) == ["attention", "doc_id", "row", "score", "text"]
    found = {r.doc_id: r for r in got.collect()}
    right = [(found[i].score >= quality.GOOD) == y for i, _, y in rows if i % 5 == 0]
    assert len(found) == 804 and np.mean(right) > 0.95
    assert found[900].score == found[901].score and len(found[902].attention) == 2000
    for i, text, good in rows:
        passages = [" ".join(text.split(" ")[a:a + 50]) for a in range(0, len(text.split(" ")), 50)]
        assert len(found[i].attention) == len(passages)
    watched = [max(range(len(a)), key=a.__getitem__) == next(k for k in range(len(a)) if any(s in text.split(" ")[50 * k] for s in ("**", "$$", "&&")))
               for i, text, good in rows if not good for a in [found[i].attention]]
    assert np.mean(watched) > 0.9


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text", "", "")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(docs, quality.train_quality_model(docs, none)).first().score == 0.5
    assert quality.score_quality(docs.where("false"), quality.PassageModel(quality.KINDS + 4)).count() == 0
