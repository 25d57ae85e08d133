import pytest

from shelfwise.plans import files as L
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    ("ingest_rating_lines", L.ingest_rating_lines, L.RATING_LINES_SQL),
    ("quarantine_rating_lines", L.quarantine_rating_lines, L.RATING_LINES_QUARANTINE_SQL),
    ("ingest_rated_comment_lines", L.ingest_rated_comment_lines, L.RATED_COMMENT_LINES_SQL),
    ("ingest_unrated_comment_lines", L.ingest_unrated_comment_lines, L.UNRATED_COMMENT_LINES_SQL),
    ("ingest_catalog_lines", L.ingest_catalog_lines, L.CATALOG_LINES_SQL),
    ("rate_comment_files_by_naive_bayes", L.rate_comment_files_by_naive_bayes, L.COMMENT_FILE_RATINGS_SQL),
    ("rate_comment_files_by_sentiment", L.rate_comment_files_by_sentiment, L.COMMENT_FILE_SENTIMENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables, name, job, sql):
    got = rows_of_spark(job(spark, tables))
    want = rows_of_sql(duck(tables), sql)
    assert_same_rows(got, want, name)
