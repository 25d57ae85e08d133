import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import naive_bayes as nb
from shelfwise.operators.text_model import TextModel, fit_text_model

# Made-up rated and unrated comments with hand-computed expectations.
RATED = [
    (1, 5, "good great plot"), (2, 5, "good story"), (3, 4, "slow plot"),
    (4, 1, "bad slow"), (5, 2, "bad story"), (6, 3, "bad plot slow story"),
]
UNRATED = [(11, "good great"), (12, "good"), (13, "good slow"), (14, "plot"), (15, "bad"), (16, "unseen")]


@pytest.fixture()
def sample(spark):
    rated = spark.createDataFrame(RATED, "id long, stars int, t string").withColumn("label", nb.label(F.col("stars")))
    unrated = spark.createDataFrame(UNRATED, "id long, t string")
    corpus = rated.select("id", "t").unionByName(unrated)
    return fit_text_model(corpus, rated, ["id"], "t"), unrated


def test_likelihoods_and_prior(sample):
    model, _ = sample
    assert model.prior1 == pytest.approx(1 / 3)
    got = {r.term: (math.exp(r.log_p1), math.exp(r.log_p0)) for r in model.likelihoods.collect()}
    want = {"bad": (1 / 7, 4 / 12), "plot": (2 / 7, 3 / 12), "slow": (1 / 7, 4 / 12),
            "story": (2 / 7, 3 / 12), "good": (3 / 7, 1 / 12), "great": (2 / 7, 1 / 12)}
    assert set(got) == set(want)
    for term, (p1, p0) in want.items():
        assert got[term] == (pytest.approx(p1), pytest.approx(p0))


def test_classes_scores_and_buckets(sample):
    model, unrated = sample
    cls = model.classify(unrated, ["id"], "t").withColumn("score", nb.sentiment(F.col("score0"), F.col("score1")))
    rows = {r.id: r for r in cls.withColumn("stars", nb.score_to_rating(F.col("score"))).collect()}
    assert {i: rows[i]["class"] for i in rows} == {11: 1, 12: 1, 13: 1, 14: 0, 15: 0, 16: 0}
    want = {11: 0.898129, 12: 0.72, 13: 0.524272, 14: 0.363636, 15: 0.176471, 16: 1 / 3}
    for i, s in want.items():
        assert rows[i].score == pytest.approx(s, abs=1e-6)
    assert {i: rows[i].stars for i in rows} == {11: 5, 12: 4, 13: 3, 14: 2, 15: 1, 16: 2}


def test_bucket_edges(spark):
    scores = [0.0, 0.2, 0.2001, 0.4, 0.6, 0.8, 0.8001, 1.0, 1.1, float("nan"), None, -0.5]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    got = [r[0] for r in df.select(nb.score_to_rating(F.col("s"))).collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5, 5, None, None, None, 1]


def test_one_class_training_never_gives_null(spark):
    rated = spark.createDataFrame([(1, 5, "good")], "id long, stars int, t string").withColumn("label", F.lit(1))
    docs = spark.createDataFrame([(2, "bad"), (3, "good")], "id long, t string")
    model = fit_text_model(rated.select("id", "t").unionByName(docs), rated, ["id"], "t")
    rows = model.classify(docs, ["id"], "t").collect()
    assert all(r["class"] == 1 and r.score0 == float("-inf") for r in rows)


def test_equal_priors_and_no_known_term_give_class_0(spark):
    rated = spark.createDataFrame([(1, 5, "good"), (2, 1, "bad")], "id long, stars int, t string")
    rated = rated.withColumn("label", nb.label(F.col("stars")))
    docs = spark.createDataFrame([(3, "other"), (4, None)], "id long, t string")
    model = fit_text_model(rated.select("id", "t").unionByName(docs), rated, ["id"], "t")
    assert [r["class"] for r in model.classify(docs, ["id"], "t").collect()] == [0, 0]


def test_empty_training_data_is_an_error(spark):
    rated = spark.createDataFrame([], "id long, stars int, t string, label int")
    with pytest.raises(ValueError):
        fit_text_model(rated.select("id", "t"), rated, ["id"], "t")


def test_model_round_trip_and_no_silent_overwrite(sample, spark, tmp_dir):
    model, unrated = sample
    path = f"{tmp_dir}/model"
    model.save(path)
    with pytest.raises(FileExistsError):
        model.save(path)
    model.save(path, overwrite=True)
    loaded = TextModel.load(spark.newSession(), path)
    assert loaded.prior1 == model.prior1 and loaded.n_docs == model.n_docs
    a = sorted(tuple(r) for r in model.classify(unrated, ["id"], "t").collect())
    b = sorted(tuple(r) for r in loaded.classify(unrated, ["id"], "t").collect())
    assert a == b
