import random

import numpy as np
import pytest

from toxlake.llm import labelled, quality_model, toxicity


def test_toxic_words_are_learned_from_few_labels(spark, prose):
    """``badword0`` and so on stand for insults; they are made up for the test."""
    rows, labels = [], []
    for k in range(900):
        rng, words = random.Random(k), prose(k, 60, 300)
        if toxic := k % 6 == 0:
            words += [f"badword{rng.randrange(4)}!" for _ in range(3)]
        rows.append((k, " ".join(words), "x"))
        if k % 5 == 0:
            labels.append((k, int(toxic), "x"))
    labels += [(1, None, "x"), (None, 1, "x"), (0, 1, "x")]
    docs = spark.createDataFrame([*rows, (None, None, "x"), (1000, "", "x")], "doc_id long, text string, score string")
    model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int, text string"))
    score = {r["doc_id"]: r["score"] for r in toxicity.with_toxicity(docs, model).collect()}
    assert len(score) == 902 and all(0 <= s <= 1 for s in score.values())
    toxic = [score[k] >= 0.3 for k in range(900) if k % 6 == 0]
    clean = [score[k] >= 0.3 for k in range(900) if k % 6]
    assert np.mean(toxic) > 0.95 and np.mean(clean) < 0.05 and score[1000] < 0.3


def test_no_labels_give_the_same_score_to_all(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b c")], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len({r["score"] for r in toxicity.with_toxicity(docs, model).collect()}) == 1


def test_grades_are_ordered(spark, prose):
    rows, ratings = [], []
    for k in range(450):
        grade = k % 3
        words = [w + {0: "###", 1: "~~", 2: ""}[grade] if random.Random(k + i).random() < 0.7 else w for i, w in enumerate(prose(k, 50))]
        rows.append((k, " ".join(words), "x"))
        if k < 300:
            ratings.append((k, grade))
    docs = spark.createDataFrame([*rows, (None, None, "x"), (1000, "", "x")], "doc_id long, text string, selected string")
    ratings += [(3, None), (None, 1), (5, 17)]
    model = quality_model.learn(docs, spark.createDataFrame(ratings, "doc_id long, grade int"), 3)
    assert list(model.thresholds) == sorted(model.thresholds)
    found = {r["doc_id"]: r for r in quality_model.with_grades(docs, model, 1, 0.5).collect()}
    assert len(found) == 452
    held = range(300, 450)
    assert np.mean([round(found[k]["expected_grade"]) == k % 3 for k in held]) > 0.9
    assert np.mean([found[k]["selected"] == (k % 3 > 0) for k in held]) > 0.95


def test_no_ratings_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = quality_model.learn(docs, spark.createDataFrame([], "doc_id long, grade int"), 3)
    assert abs(quality_model.with_grades(docs, model, 2, 0.5).first()["tail_probability"] - 1 / 3) < 0.01
    assert quality_model.with_grades(docs.where("false"), model, 2, 0.5).count() == 0


def test_samples_of_any_table_keep_their_size():
    """The share of chosen rows is right for a hundred rows and for a hundred billion."""
    for n in (1, 100, 10**6, 10**11):
        share = (labelled.last_draw(5000, n) + 1) / 2**63
        assert share == pytest.approx(min(1, 5000 / n), rel=1e-9)
