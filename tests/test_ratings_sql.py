import pytest

from shelfwise.plans import ratings as R
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    ("validate_book_ratings", R.validate_book_ratings, R.VALID_RATINGS_SQL),
    ("quarantine_book_ratings", R.quarantine_book_ratings, R.QUARANTINED_RATINGS_SQL),
    ("upsert_latest_ratings", R.upsert_latest_ratings, R.CURRENT_RATINGS_SQL),
    ("upsert_book_catalog", R.upsert_book_catalog, R.CURRENT_CATALOG_SQL),
    ("build_user_index", R.build_user_index, R.USER_INDEX_SQL),
    ("extend_user_index", R.extend_user_index, R.EXTENDED_USER_INDEX_SQL),
    ("build_book_index", R.build_book_index, R.BOOK_INDEX_SQL),
    ("encode_ratings", R.encode_ratings, R.ENCODED_RATINGS_SQL),
    ("decode_users", R.decode_users, R.DECODED_RATINGS_SQL),
    ("fixed_factor_model", R.fixed_factor_model, R.FIXED_MODEL_SQL),
    ("predict_pairs", R.predict_pairs, R.PREDICTED_PAIRS_SQL),
    ("join_actual_predicted", R.join_actual_predicted, R.ACTUAL_PREDICTED_SQL),
    ("training_mse", R.training_mse, R.TRAINING_MSE_SQL),
    ("mse_with_repeated_pairs", R.mse_with_repeated_pairs, R.REPEATED_PAIRS_MSE_SQL),
    ("top_books", R.top_books, R.TOP_BOOKS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables, name, job, sql):
    got = rows_of_spark(job(spark, tables))
    want = rows_of_sql(duck(tables), sql)
    assert_same_rows(got, want, name)
