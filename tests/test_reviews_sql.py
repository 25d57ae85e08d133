import pytest

from shelfwise.plans import reviews as V
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    ("fit_keyword_idf", V.fit_keyword_idf, V.KEYWORD_IDF_SQL),
    ("extract_keywords", V.extract_keywords, V.KEYWORDS_SQL),
    ("distinct_vocabulary", V.distinct_vocabulary, V.DISTINCT_VOCABULARY_SQL),
    ("keyword_frequencies", V.keyword_frequencies, V.KEYWORD_FREQUENCIES_SQL),
    ("top_vocabulary", V.top_vocabulary, V.TOP_VOCABULARY_SQL),
    ("export_keyword_frequencies", V.export_keyword_frequencies, V.KEYWORD_LIST_SQL),
    ("load_edited_vocabulary", V.edited_vocabulary, V.EDITED_VOCABULARY_SQL),
    ("vectorize_keywords", V.vectorize_keywords, V.VECTORIZED_KEYWORDS_SQL),
    ("out_of_vocabulary_terms", V.out_of_vocabulary_terms, V.OUT_OF_VOCABULARY_SQL),
    ("reviews_without_known_terms", V.reviews_without_known_terms, V.WITHOUT_KNOWN_TERMS_SQL),
    ("binarize_ratings", V.binarize_ratings, V.BINARIZED_SQL),
    ("train_naive_bayes", V.train_naive_bayes, V.NAIVE_BAYES_MODEL_SQL),
    ("classify_reviews", V.classify_reviews, V.CLASSIFIED_REVIEWS_SQL),
    ("class_to_rating", V.class_to_rating, V.CLASS_RATINGS_SQL),
    ("sentiment_scores", V.sentiment_scores, V.SENTIMENT_SCORES_SQL),
    ("score_to_rating", V.score_to_rating, V.SCORE_RATINGS_SQL),
    ("rate_reviews_by_naive_bayes", V.rate_reviews_by_naive_bayes, V.DERIVED_RATINGS_SQL),
    ("rate_reviews_by_sentiment", V.rate_reviews_by_sentiment, V.SENTIMENT_RATINGS_SQL),
    ("rate_reviews_with_frequency_vocabulary", V.rate_reviews_with_frequency_vocabulary,
     V.FREQUENCY_VOCABULARY_RATINGS_SQL),
    ("naive_bayes_holdout_accuracy", V.naive_bayes_holdout_accuracy, V.HOLDOUT_ACCURACY_SQL),
    ("save_and_load_text_model", V.save_and_load_text_model, V.NAIVE_BAYES_MODEL_SQL),
    ("merge_derived_ratings", V.merge_derived_ratings, V.MERGED_RATINGS_SQL),
    ("write_rating_lines", V.write_rating_lines, V.RATING_LINES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables, name, job, sql):
    got = rows_of_spark(job(spark, tables))
    want = rows_of_sql(duck(tables), sql)
    assert_same_rows(got, want, name)
