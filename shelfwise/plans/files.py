"""Jobs over the landed text files: typed rows with quarantines, the catalog, and the
file-driven rating jobs that rate unrated comment lines."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import naive_bayes as nb
from shelfwise.operators.text_model import TextModel, fit_text_model
from shelfwise.plans.reviews import edited_vocabulary
from shelfwise.session import scratch_path
from shelfwise.sources import landing
from shelfwise.sources.sinks import publish_ratings
from shelfwise.sources.tables import read_table

LINE_KEYS = ["file_name", "line_no"]

_INT = r"'^[\t\n\x0B\f\r \x1C-\x1F]*([+-]?[0-9]+)[\t\n\x0B\f\r \x1C-\x1F]*$'"


def _int_sql(expr: str, kind: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({expr}, {_INT}, 1), '') AS {kind})"


_RATING_FIELDS = """
SELECT file_name, line_no, line, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
FROM landing_lines WHERE feed = 'ratings'
"""
RATING_LINES_SQL = f"""
SELECT file_name, line_no, f[1] AS user_no, {_int_sql('f[2]', 'BIGINT')} AS book_id,
       {_int_sql('f[3]', 'INTEGER')} AS rating
FROM ({_RATING_FIELDS})
WHERE len(f) >= 3 AND {_int_sql('f[2]', 'BIGINT')} IS NOT NULL AND {_int_sql('f[3]', 'INTEGER')} IS NOT NULL
"""
RATING_LINES_QUARANTINE_SQL = f"""
SELECT file_name, line_no, line FROM ({_RATING_FIELDS})
WHERE NOT (len(f) >= 3 AND {_int_sql('f[2]', 'BIGINT')} IS NOT NULL AND {_int_sql('f[3]', 'INTEGER')} IS NOT NULL)
"""
RATED_COMMENT_LINES_SQL = f"""
SELECT file_name, line_no, f[1] AS user_no, {_int_sql('f[2]', 'BIGINT')} AS book_id,
       {_int_sql('f[3]', 'INTEGER')} AS rating, s[4] AS comment
FROM (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), '##*##') AS f,
         string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^\\s+|\\s+$', '', 'g'), '##*##') AS s
  FROM landing_lines WHERE feed = 'rated_comments'
) WHERE len(f) >= 4
"""
UNRATED_COMMENT_LINES_SQL = f"""
SELECT file_name, line_no, f[1] AS user_no, {_int_sql('f[2]', 'BIGINT')} AS book_id, f[3] AS comment
FROM (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), '##*##') AS f
  FROM landing_lines WHERE feed = 'unrated_comments'
) WHERE len(f) >= 3 AND {_int_sql('f[2]', 'BIGINT')} IS NOT NULL
"""
CATALOG_LINES_SQL = f"""
SELECT book_id, attrs FROM (
  SELECT {_int_sql('f[1]', 'BIGINT')} AS book_id, f[2:] AS attrs,
         row_number() OVER (PARTITION BY {_int_sql('f[1]', 'BIGINT')} ORDER BY file_name DESC, line_no DESC) AS rn
  FROM (
    SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
    FROM landing_lines WHERE feed = 'catalog'
  ) WHERE {_int_sql('f[1]', 'BIGINT')} IS NOT NULL
) WHERE rn = 1
"""


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def ingest_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the parsable ``user,book,rating`` lines."""
    return _ingested(spark, tables_dir, "ratings")


def quarantine_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines that do not parse, as landed."""
    return landing.rating_lines(landing.feed_lines(_landing(spark, tables_dir), "ratings"))[1]


def ingest_rated_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of rated comment lines with at least four fields."""
    return _ingested(spark, tables_dir, "rated_comments")


def ingest_unrated_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of unrated comment lines with three fields and an integer book."""
    return _ingested(spark, tables_dir, "unrated_comments")


def ingest_catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One attribute list per book id; a later line for an id replaces earlier ones."""
    return _ingested(spark, tables_dir, "catalog")


def load_edited_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary: terms of the first 1000 edited lines, numbered in term order."""
    return edited_vocabulary(spark, tables_dir)


def comment_file_model(spark: SparkSession, tables_dir: str) -> tuple[TextModel, DataFrame]:
    """(text model trained on rated comment lines, parsed unrated lines).

    Each parsed line is a document keyed by file and line number. The IDF covers the
    comments of both feeds; label 1 means a parsed rating of exactly 5.
    """
    lines = _landing(spark, tables_dir)
    rated = landing.rated_comment_lines(landing.feed_lines(lines, "rated_comments"))[0]
    unrated = landing.unrated_comment_lines(landing.feed_lines(lines, "unrated_comments"))[0]
    corpus = rated.select(*LINE_KEYS, "comment").unionByName(unrated.select(*LINE_KEYS, "comment"))
    training = rated.withColumn("label", nb.label(F.col("rating")))
    model = fit_text_model(corpus, training, LINE_KEYS, "comment", vocabulary=edited_vocabulary(spark, tables_dir))
    return model, unrated


def _published(spark: SparkSession, tables_dir: str, rate: Callable[[SparkSession, str], DataFrame],
               derived_dir: str, quarantine_dir: str) -> tuple[DataFrame, int]:
    """Quarantine malformed comment lines, append the ratings of the rest; returns them and their number."""
    _quarantine_comments(spark, tables_dir, quarantine_dir)
    return publish_ratings(rate(spark, tables_dir), derived_dir)


def rate_comment_files_by_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed unrated comment line rated 5 or 1; rating lines and a quarantine are written too."""
    return _published(spark, tables_dir, bayes_ratings, scratch_path(spark, "rating-lines"), scratch_path(spark, "quarantine"))[0]


def rate_comment_files_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed unrated comment line with a positivity score and 1-5 stars, written like the above."""
    return _published(spark, tables_dir, sentiment_ratings, scratch_path(spark, "rating-lines"), scratch_path(spark, "quarantine"))[0]


def bayes_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed unrated comment line rated 5 (positive) or 1."""
    model, unrated = comment_file_model(spark, tables_dir)
    cls = model.classify(unrated, LINE_KEYS, "comment", carry=["user_no", "book_id"])
    return cls.select(*LINE_KEYS, "user_no", "book_id", nb.class_to_rating(F.col("class")).alias("rating"))


def sentiment_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed unrated comment line with a positivity score and 1-5 stars."""
    model, unrated = comment_file_model(spark, tables_dir)
    cls = model.classify(unrated, LINE_KEYS, "comment", carry=["user_no", "book_id"])
    scored = cls.withColumn("score", nb.sentiment(F.col("score0"), F.col("score1")))
    return scored.select(*LINE_KEYS, "user_no", "book_id", "score", nb.score_to_rating(F.col("score")).alias("rating"))


PARSERS = {
    "ratings": landing.rating_lines,
    "rated_comments": landing.rated_comment_lines,
    "unrated_comments": landing.unrated_comment_lines,
    "catalog": landing.catalog_lines,
}


def run_ingest_landing(spark: SparkSession, tables_dir: str, out_dir: str, feeds: Iterable[str] = tuple(PARSERS)) -> None:
    """Write typed tables and quarantines of the ``feeds`` under ``out_dir``."""
    lines = _landing(spark, tables_dir)
    for feed in feeds:
        rows, bad = PARSERS[feed](landing.feed_lines(lines, feed))
        rows.write.mode("overwrite").parquet(f"{out_dir}/{feed}")
        bad.write.mode("overwrite").parquet(f"{out_dir}/{feed}_quarantine")


def _ingested(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The typed table of one feed, written with its quarantine and read back."""
    out_dir = scratch_path(spark, "ingested")
    run_ingest_landing(spark, tables_dir, out_dir, [feed])
    return spark.read.parquet(f"{out_dir}/{feed}")


def _quarantine_comments(spark: SparkSession, tables_dir: str, quarantine_dir: str) -> None:
    """Write the malformed lines of both comment feeds."""
    for feed in ("rated_comments", "unrated_comments"):
        bad = PARSERS[feed](landing.feed_lines(_landing(spark, tables_dir), feed))[1]
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/{feed}")


def run_rate_comment_files_by_naive_bayes(spark: SparkSession, tables_dir: str, derived_dir: str,
                                          quarantine_dir: str) -> None:
    """Quarantine malformed comment lines, rate the rest and append rating lines."""
    _published(spark, tables_dir, bayes_ratings, derived_dir, quarantine_dir)


def run_rate_comment_files_by_sentiment(spark: SparkSession, tables_dir: str, derived_dir: str,
                                        quarantine_dir: str) -> int:
    """Quarantine malformed lines, append sentiment rating lines; returns the converted count."""
    return _published(spark, tables_dir, sentiment_ratings, derived_dir, quarantine_dir)[1]


def _comment_file_sql() -> str:
    from shelfwise.plans.reviews import _EDITED_VOCABULARY_CTE, _classify_cte, _keyword_ctes, _model_ctes

    key = "file_name || '|' || CAST(line_no AS VARCHAR)"
    corpus = (
        f"SELECT file_name, line_no, comment FROM ({RATED_COMMENT_LINES_SQL}) "
        f"UNION ALL SELECT file_name, line_no, comment FROM ({UNRATED_COMMENT_LINES_SQL})"
    )
    train = f"SELECT {key} AS k, CASE WHEN rating = 5 THEN 1 ELSE 0 END AS label FROM ({RATED_COMMENT_LINES_SQL})"
    unrated = f"SELECT {key} AS k FROM ({UNRATED_COMMENT_LINES_SQL})"
    return (
        _keyword_ctes(corpus, corpus, key, "comment") + ","
        + _model_ctes(train, _EDITED_VOCABULARY_CTE) + "," + _classify_cte(unrated)
    )


_COMMENT_FILE_NB = _comment_file_sql()
COMMENT_FILE_RATINGS_SQL = f"""WITH {_COMMENT_FILE_NB}
SELECT u.file_name, u.line_no, u.user_no, u.book_id, CASE WHEN score1 > score0 THEN 5 ELSE 1 END AS rating
FROM cls JOIN ({UNRATED_COMMENT_LINES_SQL}) u ON cls.k = u.file_name || '|' || CAST(u.line_no AS VARCHAR)"""
COMMENT_FILE_SENTIMENT_SQL = f"""WITH {_COMMENT_FILE_NB}, s AS (SELECT k, 1.0 / (1.0 + exp(score0 - score1)) AS score FROM cls)
SELECT u.file_name, u.line_no, u.user_no, u.book_id, score,
  CASE WHEN score IS NULL OR isnan(score) OR score > 1 THEN NULL WHEN score <= 0.2 THEN 1
  WHEN score <= 0.4 THEN 2 WHEN score <= 0.6 THEN 3 WHEN score <= 0.8 THEN 4 ELSE 5 END AS rating
FROM s JOIN ({UNRATED_COMMENT_LINES_SQL}) u ON s.k = u.file_name || '|' || CAST(u.line_no AS VARCHAR)"""
