"""Jobs that write their outputs, run on the smallest tables into fresh folders."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfwise.operators import validation
from shelfwise.operators.text_model import TextModel
from shelfwise.plans import files, ratings, reviews
from shelfwise.sources import landing
from shelfwise.sources.tables import REQUEST_LOG


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_checked_ratings_cover_every_input_row(spark, sf_small, tmp_dir):
    ratings.run_validate_book_ratings(spark, sf_small, f"{tmp_dir}/checked")
    valid = validation.read_checked_valid(spark, f"{tmp_dir}/checked")
    bad = validation.read_checked_quarantine(spark, f"{tmp_dir}/checked")
    assert valid.count() + bad.count() == spark.read.parquet(f"{sf_small}/book_ratings.parquet").count()
    assert _rows(valid) == _rows(ratings.validate_book_ratings(spark, sf_small))


def test_current_ratings_snapshot_is_idempotent(spark, sf_small, tmp_dir):
    ratings.run_upsert_latest_ratings(spark, sf_small, f"{tmp_dir}/v1")
    ratings.run_upsert_latest_ratings(spark, sf_small, f"{tmp_dir}/v2", current_dir=f"{tmp_dir}/v1")
    assert _rows(spark.read.parquet(f"{tmp_dir}/v2")) == _rows(spark.read.parquet(f"{tmp_dir}/v1"))


def test_derived_rating_lines_append_and_read_back(spark, sf_small, tmp_dir):
    derived = reviews.run_rate_reviews_by_naive_bayes(spark, sf_small, f"{tmp_dir}/derived")
    reviews.run_rate_reviews_with_frequency_vocabulary(spark, sf_small, f"{tmp_dir}/derived")
    good, bad = landing.rating_lines(landing.read_text_lines(spark, f"{tmp_dir}/derived"))
    expected = derived.where(F.col("user_no").isNotNull() & F.col("book_id").isNotNull()).count()
    assert good.count() == 2 * expected and bad.count() == 0


def test_sentiment_job_reports_converted_count(spark, sf_small, tmp_dir):
    n = reviews.run_rate_reviews_by_sentiment(spark, sf_small, f"{tmp_dir}/derived")
    rated = reviews.rate_reviews_by_sentiment(spark, sf_small)
    assert n == rated.where(F.col("rating").isNotNull() & F.col("user_no").isNotNull() & F.col("book_id").isNotNull()).count()
    assert landing.read_text_lines(spark, f"{tmp_dir}/derived").count() == n


def test_keyword_list_export_replaces_the_file(spark, sf_small, tmp_dir):
    reviews.run_export_keyword_frequencies(spark, sf_small, f"{tmp_dir}/list")
    reviews.run_export_keyword_frequencies(spark, sf_small, f"{tmp_dir}/list")
    assert landing.read_text_lines(spark, f"{tmp_dir}/list").count() == reviews.keyword_frequencies(spark, sf_small).count()


def test_merged_training_and_model_folder(spark, sf_small, tmp_dir):
    reviews.run_train_on_merged_ratings(spark, sf_small, f"{tmp_dir}/training", f"{tmp_dir}/model")
    merged = reviews.merge_derived_ratings(spark, sf_small)
    assert spark.read.parquet(f"{tmp_dir}/training").count() == merged.count()
    users = spark.read.parquet(f"{tmp_dir}/model/user_index")
    assert users.count() == merged.select("user_no").distinct().count()
    assert spark.read.parquet(f"{tmp_dir}/model/factors").where("side = 'user'").count() == users.count()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        reviews.run_train_on_merged_ratings(spark, sf_small, f"{tmp_dir}/training", f"{tmp_dir}/next_model")


def test_landing_ingest_and_comment_file_jobs(spark, sf_small, tmp_dir):
    files.run_ingest_landing(spark, sf_small, f"{tmp_dir}/typed")
    total = spark.read.parquet(f"{sf_small}/landing_lines.parquet").where("feed = 'ratings'").count()
    assert (spark.read.parquet(f"{tmp_dir}/typed/ratings").count()
            + spark.read.parquet(f"{tmp_dir}/typed/ratings_quarantine").count()) == total
    files.run_rate_comment_files_by_naive_bayes(spark, sf_small, f"{tmp_dir}/derived", f"{tmp_dir}/q")
    n = files.run_rate_comment_files_by_sentiment(spark, sf_small, f"{tmp_dir}/derived2", f"{tmp_dir}/q2")
    assert n == landing.read_text_lines(spark, f"{tmp_dir}/derived2").count()


def test_saved_text_model_scores_like_the_fitted_one(spark, sf_small, tmp_dir):
    model = reviews.review_text_model(spark, sf_small)
    model.save(f"{tmp_dir}/model")
    loaded = TextModel.load(spark.newSession(), f"{tmp_dir}/model")
    unrated = spark.read.parquet(f"{sf_small}/reviews.parquet").where("stars IS NULL")
    a = _rows(model.classify(unrated, ["review_id"], "body"))
    b = _rows(loaded.classify(unrated, ["review_id"], "body"))
    assert a == b


def test_saved_factor_model_evaluates_like_the_fitted_one(spark, sf_small, tmp_dir):
    ratings.run_train_als(spark, sf_small, f"{tmp_dir}/als")
    with pytest.raises(Exception):
        ratings.run_train_als(spark, sf_small, f"{tmp_dir}/als")
    n, mse = ratings.run_evaluate_model(spark, sf_small, f"{tmp_dir}/als", f"{tmp_dir}/eval")
    assert n == ratings.validate_book_ratings(spark, sf_small).count()
    assert 0 <= mse < 5
    n2, _ = ratings.run_evaluate_model(spark, sf_small, f"{tmp_dir}/als", f"{tmp_dir}/eval", repeated_pairs=True)
    assert n2 >= n
    preds = spark.read.parquet(f"{tmp_dir}/eval/predictions")
    assert preds.count() == preds.select("user_id", "book_idx").distinct().count()


def test_exported_list_reads_back_as_the_frequency_vocabulary(spark, sf_small, tmp_dir):
    from shelfwise.sources.vocabulary import read_list_lines, vocabulary_from_lines

    reviews.run_export_keyword_frequencies(spark, sf_small, f"{tmp_dir}/list")
    back = _rows(vocabulary_from_lines(read_list_lines(spark, f"{tmp_dir}/list")))
    assert back == _rows(reviews.top_vocabulary(spark, sf_small))


def test_requests_match_user_keys_exactly(spark, sf_small):
    answers = ratings.answer_book_requests(spark, sf_small)
    requests = spark.read.parquet(f"{sf_small}/{REQUEST_LOG}.parquet")
    assert answers.count() == requests.count()
    users = {r.user_no for r in ratings.build_user_index(spark, sf_small).collect()}
    for r in answers.select("userno", "known", "recommendations").collect():
        assert r.known == (r.userno in users)
        assert (r.recommendations is not None) == r.known


def test_a_saved_model_answers_only_those_who_ask(spark, sf_small, tmp_dir):
    model, _, users, books = ratings.fixed_model(spark, sf_small)
    ratings.save_factor_model(model, users, books, f"{tmp_dir}/model")
    known = [r.user_no for r in users.orderBy("user_id").limit(3).collect()]
    asked = spark.createDataFrame([(k,) for k in [*known, known[0], f" {known[1]} ", "", None]], "user_no string")
    got = ratings.books_from_model(asked, f"{tmp_dir}/model")
    assert _rows(got) == _rows(ratings.top_books(spark, sf_small).where(F.col("user_no").isin(known)))
    assert ratings.books_from_model(asked.limit(0), f"{tmp_dir}/model").count() == 0


def test_saved_model_predicts_every_valid_rating(spark, sf_small):
    rows = ratings.evaluate_saved_model(spark, sf_small)
    valid = ratings.valid_ratings(spark, sf_small).select("user_no", "book_id", "rating")
    assert _rows(rows.drop("prediction")) == _rows(valid)
    assert rows.where("prediction is null or isnan(prediction)").isEmpty()
    # Each user's vector minimises squared error plus a penalty, which makes this sum positive.
    assert rows.groupBy("user_no").agg(F.sum(F.expr("prediction * (rating - prediction)")).alias("s")).where("s <= 0").isEmpty()


def test_refreshed_vectors_solve_the_normal_equations(spark, tmp_dir):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6, 10)).astype(np.float32)
    stars = [("old", 1, 5), ("old", 2, 1), ("old", 2, 1), ("new", 3, 4), ("idle", 4, 2), ("new", 99, 3)]
    rated = spark.createDataFrame(stars, "user_no string, book_id long, rating int")
    model = spark.createDataFrame(
        [("book", i, v.tolist()) for i, v in enumerate(vectors)] + [("user", i, [0.5] * 10) for i in range(2)],
        "side string, id int, features array<float>")
    users = spark.createDataFrame([("idle", 0), ("old", 1)], "user_no string, user_id int")
    books = spark.createDataFrame([(i, i) for i in range(6)], "book_id long, book_idx int")
    ratings.save_factor_model(model, users, books, f"{tmp_dir}/model")
    ratings.run_refresh_users(rated, rated.where("user_no != 'idle'"), f"{tmp_dir}/model", f"{tmp_dir}/next")
    model, users, books = ratings.load_factor_model(spark, f"{tmp_dir}/next")
    assert {r.user_no: r.user_id for r in users.collect()} == {"idle": 0, "old": 1, "new": 2}
    found = {(r.side, r.id): r.features for r in model.collect()}
    assert found["user", 0] == [0.5] * 10 and len(found) == 9
    for user, of in ((1, stars[:3]), (2, stars[3:4])):
        v, r = vectors[[b for _, b, _ in of]].astype(float), [s for _, _, s in of]
        assert found["user", user] == pytest.approx(np.linalg.solve(v.T @ v + 0.1 * len(of) * np.eye(10), v.T @ r), rel=1e-5, abs=1e-7)


def test_comment_jobs_quarantine_malformed_lines_of_both_feeds(spark, sf_small, tmp_dir):
    files.run_rate_comment_files_by_sentiment(spark, sf_small, f"{tmp_dir}/derived", f"{tmp_dir}/bad")
    files.run_ingest_landing(spark, sf_small, f"{tmp_dir}/typed")
    for feed in ("rated_comments", "unrated_comments"):
        assert _rows(spark.read.parquet(f"{tmp_dir}/bad/{feed}")) == _rows(spark.read.parquet(f"{tmp_dir}/typed/{feed}_quarantine"))
