"""Jobs over the star ratings: validation, current ratings and catalog, indexes,
factor models and their training error."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import factors, indexing, latest, validation
from shelfwise.session import scratch_path
from shelfwise.sources.tables import REQUEST_LOG, read_table

LOG = logging.getLogger(__name__)

#: When the model that the update jobs start from was saved.
SAVED_AT = "2024-01-01 00:00:00+00:00"

VALID_RATINGS_SQL = """
SELECT user_no, book_id, rating, rated_at, ingested_at, channel
FROM book_ratings
WHERE user_no IS NOT NULL AND user_no <> '' AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
"""

DISTINCT_VALID_RATINGS_SQL = f"SELECT DISTINCT * FROM ({VALID_RATINGS_SQL})"

QUARANTINED_RATINGS_SQL = """
SELECT user_no, book_id, rating, rated_at, ingested_at, channel,
       CASE WHEN user_no IS NULL OR user_no = '' THEN 'missing_user'
            WHEN book_id IS NULL THEN 'missing_book'
            ELSE 'bad_rating' END AS reason
FROM book_ratings
WHERE NOT coalesce(user_no <> '' AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5, false)
"""

CURRENT_RATINGS_SQL = f"""
SELECT user_no, book_id, rating, rated_at, ingested_at, channel FROM (
  SELECT *, row_number() OVER (PARTITION BY user_no, book_id
                               ORDER BY rated_at DESC NULLS LAST, ingested_at DESC, rating DESC) AS rn
  FROM ({VALID_RATINGS_SQL})
) WHERE rn = 1
"""

CURRENT_CATALOG_SQL = """
SELECT book_id, title, author, tags, publisher, pub_year, price, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY updated_at DESC) AS rn FROM books
) WHERE rn = 1
"""

USER_INDEX_SQL = f"""
SELECT user_no, CAST(row_number() OVER (ORDER BY user_no) - 1 AS INTEGER) AS user_id
FROM (SELECT DISTINCT user_no FROM ({VALID_RATINGS_SQL}))
"""

BOOK_INDEX_SQL = f"""
SELECT book_id, CAST(row_number() OVER (ORDER BY book_id) - 1 AS INTEGER) AS book_idx
FROM (SELECT DISTINCT book_id FROM ({VALID_RATINGS_SQL}))
"""

EXTENDED_USER_INDEX_SQL = f"""
WITH valid AS ({VALID_RATINGS_SQL}),
old AS (
  SELECT user_no, CAST(row_number() OVER (ORDER BY user_no) - 1 AS INTEGER) AS user_id
  FROM (SELECT DISTINCT user_no FROM valid WHERE ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
),
fresh AS (SELECT DISTINCT user_no FROM valid WHERE user_no NOT IN (SELECT user_no FROM old))
SELECT user_no, user_id FROM old
UNION ALL
SELECT user_no, CAST((SELECT coalesce(max(user_id), -1) FROM old) + row_number() OVER (ORDER BY user_no) AS INTEGER)
FROM fresh
"""

ENCODED_RATINGS_SQL = f"""
SELECT u.user_id, b.book_idx, v.rating
FROM ({VALID_RATINGS_SQL}) v
JOIN ({USER_INDEX_SQL}) u USING (user_no)
JOIN ({BOOK_INDEX_SQL}) b USING (book_id)
"""

DECODED_RATINGS_SQL = f"""
SELECT user_no, book_id, rating FROM ({VALID_RATINGS_SQL})
"""

# The formula model: p = [7, 11, 13, 17, 19, 23, 29, 31, 37], k from 0 to 8.
_FIXED_VECTORS_SQL = f"""
users AS (
  SELECT user_id,
    list_transform(range(9), lambda k: (((user_id::BIGINT * (k + 2) + k) % ([7,11,13,17,19,23,29,31,37][k + 1])) % 5) / 4.0)
      || [1.0] AS u
  FROM ({USER_INDEX_SQL})
),
books AS (
  SELECT book_idx,
    list_transform(range(9), lambda k: (((book_idx::BIGINT * (k + 3) + k) % ([7,11,13,17,19,23,29,31,37][k + 1])) % 5) / 4.0)
      || [book_idx / 524288.0] AS b
  FROM ({BOOK_INDEX_SQL})
)
"""

FIXED_MODEL_SQL = f"""
WITH {_FIXED_VECTORS_SQL}
SELECT 'user' AS side, user_id AS id, CAST(u AS FLOAT[]) AS features FROM users
UNION ALL
SELECT 'book' AS side, book_idx AS id, CAST(b AS FLOAT[]) AS features FROM books
"""

PREDICTED_PAIRS_SQL = f"""
WITH {_FIXED_VECTORS_SQL},
pairs AS (SELECT DISTINCT user_id, book_idx FROM ({ENCODED_RATINGS_SQL}))
SELECT p.user_id, p.book_idx, list_dot_product(u, b) AS prediction
FROM pairs p JOIN users USING (user_id) JOIN books USING (book_idx)
"""

ACTUAL_PREDICTED_SQL = f"""
SELECT e.user_id, e.book_idx, e.rating, p.prediction
FROM ({ENCODED_RATINGS_SQL}) e JOIN ({PREDICTED_PAIRS_SQL}) p USING (user_id, book_idx)
"""

TRAINING_MSE_SQL = f"""
SELECT count(*) AS n, avg((rating - prediction) ^ 2) AS mse FROM ({ACTUAL_PREDICTED_SQL})
"""

REPEATED_PAIRS_MSE_SQL = f"""
WITH j AS ({ACTUAL_PREDICTED_SQL}),
per_row AS (SELECT user_id, book_idx, prediction FROM j)
SELECT count(*) AS n, avg((j.rating - per_row.prediction) ^ 2) AS mse
FROM j JOIN per_row USING (user_id, book_idx)
"""

TOP_BOOKS_SQL = f"""
WITH {_FIXED_VECTORS_SQL},
ranked AS (
  SELECT user_id, book_idx, list_dot_product(u, b) AS score,
         row_number() OVER (PARTITION BY user_id ORDER BY list_dot_product(u, b) DESC, book_idx) AS rank
  FROM users CROSS JOIN books
)
SELECT user_no, CAST(rank AS INTEGER) AS rank, book_id, score
FROM ranked JOIN ({USER_INDEX_SQL}) USING (user_id) JOIN ({BOOK_INDEX_SQL}) USING (book_idx)
WHERE rank <= 300
"""


def valid_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid ratings of ``book_ratings`` (see :func:`validate_book_ratings`)."""
    return validation.valid_ratings(read_table(spark, tables_dir, "book_ratings"))


def validate_book_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings of ``book_ratings``: key present, book present, 1 to 5 stars.

    They are read from the checked table, which also holds the quarantine with its reasons.
    """
    checked = scratch_path(spark, "checked-ratings")
    run_validate_book_ratings(spark, tables_dir, checked)
    return validation.read_checked_valid(spark, checked)


def quarantine_book_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings that fail validation, each with its first failing reason."""
    return validation.quarantined_ratings(read_table(spark, tables_dir, "book_ratings"))


def upsert_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current rating of each book, merging re-ratings and repeated rows."""
    snapshot = scratch_path(spark, "current-ratings")
    run_upsert_latest_ratings(spark, tables_dir, snapshot)
    return spark.read.parquet(snapshot)


def upsert_book_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalog: the latest revision of every book in the change feed."""
    snapshot = scratch_path(spark, "catalog")
    run_upsert_book_catalog(spark, tables_dir, snapshot)
    return spark.read.parquet(snapshot)


def build_user_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense user ids from 0 in binary order of the exact user key."""
    return indexing.build_user_index(valid_ratings(spark, tables_dir))


def extend_user_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An index saved from ratings ingested before 2024, extended by all later users."""
    valid = valid_ratings(spark, tables_dir)
    existing = indexing.build_user_index(valid.where(F.col("ingested_at") < F.lit(SAVED_AT).cast("timestamp")))
    return indexing.extend_user_index(existing, valid)


def build_book_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 32-bit book indexes from 0 in ascending book id."""
    return indexing.build_book_index(valid_ratings(spark, tables_dir))


def _encoded(spark: SparkSession, tables_dir: str):
    valid = valid_ratings(spark, tables_dir)
    users = indexing.build_user_index(valid)
    books = indexing.build_book_index(valid)
    return indexing.encode_ratings(valid, users, books), users, books


def encode_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rating with dense user and book ids."""
    return _encoded(spark, tables_dir)[0]


def decode_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded ratings mapped back to user keys and book ids."""
    encoded, users, books = _encoded(spark, tables_dir)
    return indexing.decode_users(encoded, users, books)


def train_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALS (rank 10, 10 iterations, regularisation 0.1) on all valid ratings."""
    encoded = _encoded(spark, tables_dir)[0]
    return factors.train_als(encoded)


def fixed_model(spark: SparkSession, tables_dir: str):
    """The formula model over the indexes of the valid ratings, with the encoded ratings."""
    encoded, users, books = _encoded(spark, tables_dir)
    return factors.fixed_factor_model(users, books), encoded, users, books


def fixed_factor_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rank-10 formula model for every indexed user and book."""
    return fixed_model(spark, tables_dir)[0]


def predict_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every distinct rated pair under the formula model."""
    model, encoded, _, _ = fixed_model(spark, tables_dir)
    return factors.predict_pairs(encoded, model)


def join_actual_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row beside the formula model's prediction for its pair."""
    model, encoded, _, _ = fixed_model(spark, tables_dir)
    return factors.join_actual_predicted(encoded, model)


def training_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of the formula model on the ratings."""
    return factors.training_mse(join_actual_predicted(spark, tables_dir))


def mse_with_repeated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training error with a pair rated k times weighted k squared times."""
    return factors.mse_with_repeated_pairs(join_actual_predicted(spark, tables_dir))


def approx_top_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most of every indexed user's top-300 books under the formula model, from a fraction of all scores."""
    from shelfwise.operators import clustered, retrieval

    model, _, users, books = fixed_model(spark, tables_dir)
    return retrieval.ranked_books(clustered.likely_lists(*retrieval.sides(model.checkpoint(), users, books)))


def top_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top-300 books of every indexed user under the formula model."""
    from shelfwise.operators import retrieval

    model, _, users, books = fixed_model(spark, tables_dir)
    return retrieval.named_top_books(model, users, books)


def similar_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 books most like each indexed book by the formula model's vectors."""
    from shelfwise.operators import retrieval

    books = build_book_index(spark, tables_dir)
    no_users = books.select(F.col("book_idx").alias("user_id")).limit(0)
    catalog = retrieval.sides(factors.fixed_factor_model(no_users, books).checkpoint(), books=books)[1]
    near = retrieval.ranked_books(retrieval.similar_lists(catalog), "book_id", "similar_book_id")
    return near.withColumnRenamed("score", "similarity")


def _book_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best books of every user under ALS fitted on the valid ratings, as one list each."""
    from shelfwise.operators import retrieval

    encoded, users, books = _encoded(spark, tables_dir)
    model = factors.train_als(encoded).checkpoint(eager=True)
    return retrieval.search(*retrieval.sides(model, users, books))


def rank_books_for_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-300 books of every user under ALS fitted on the valid ratings."""
    from shelfwise.operators import retrieval

    return retrieval.ranked_books(_book_lists(spark, tables_dir))


def recommendation_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's top 300 as one JSON array of ``{"bookId", "score"}``, best first."""
    from shelfwise.operators import retrieval

    return retrieval.list_documents(_book_lists(spark, tables_dir))


def answer_book_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged recommendation request with the requested user's document.

    The model is trained and saved first. With a saved one, :func:`answer_from_model` does
    the rest.
    """
    model_dir = scratch_path(spark, "factor-model")
    run_train_als(spark, tables_dir, model_dir)
    return answer_from_model(read_table(spark, tables_dir, REQUEST_LOG), model_dir)


def lists_from_model(asked: DataFrame, model_dir: str) -> DataFrame:
    """The list of best books, by a saved model, of each user whose ``user_no`` is in ``asked``.

    Only these users are ranked, and each once. Null and unknown keys give no rows.
    """
    from shelfwise.operators import retrieval

    model, users, books = load_factor_model(asked.sparkSession, model_dir)
    users = users.join(asked.select("user_no").distinct(), "user_no", "left_semi")
    return retrieval.search(*retrieval.sides(model, users, books))


def books_from_model(asked: DataFrame, model_dir: str) -> DataFrame:
    """The lists of :func:`lists_from_model` as rows ``user_no, rank, book_id, score``."""
    from shelfwise.operators import retrieval

    return retrieval.ranked_books(lists_from_model(asked, model_dir))


def answer_from_model(requests: DataFrame, model_dir: str) -> DataFrame:
    """Every request with the document of its ``userno``, from a saved model.

    User keys are matched exactly, as everywhere else; a request for an unknown, empty or
    missing key is kept with ``known = false`` and no recommendations.
    """
    from shelfwise.operators import retrieval

    lists = lists_from_model(requests.select(F.col("userno").alias("user_no")), model_dir)
    # The lists are joined as numbers, which take less room than their text.
    return requests.join(lists, requests["userno"] == lists["user"], "left").select(
        "request_id", "requested_at", "userno", "client",
        F.col("user").isNotNull().alias("known"), retrieval.list_document().alias("recommendations"))


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rating with its prediction by ALS fitted on them, saved and loaded again."""
    model_dir, out_dir = scratch_path(spark, "factor-model"), scratch_path(spark, "evaluation")
    run_train_als(spark, tables_dir, model_dir)
    run_evaluate_model(spark.newSession(), tables_dir, model_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/actual_predicted").select("user_no", "book_id", "rating", "prediction")


def refresh_user_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New vectors of the users who rated since the formula model was saved."""
    valid, since = valid_ratings(spark, tables_dir), F.lit(SAVED_AT).cast("timestamp")
    users = indexing.build_user_index(valid.where(F.col("ingested_at") < since))
    books = indexing.build_book_index(valid)
    old, new = scratch_path(spark, "factor-model"), scratch_path(spark, "factor-model")
    save_factor_model(factors.fixed_factor_model(users, books), users, books, old)
    run_refresh_users(valid, valid.where(F.col("ingested_at") >= since), old, new)
    return spark.read.parquet(f"{new}/refreshed").select("user_no", "n_ratings", "features")


# --- Jobs that write their outputs ---------------------------------------------------
def run_validate_book_ratings(spark: SparkSession, tables_dir: str, checked_dir: str) -> None:
    """Write valid ratings and the quarantine (with reasons) as one table, in one pass."""
    validation.write_checked_ratings(read_table(spark, tables_dir, "book_ratings"), checked_dir)


def run_upsert_book_catalog(spark: SparkSession, tables_dir: str, out_dir: str,
                            current_dir: str | None = None) -> None:
    """Merge the change feed into the current catalog at ``current_dir`` (if any) and write
    the merged catalog to ``out_dir`` as a new snapshot; the old one stays readable."""
    current = spark.read.parquet(current_dir) if current_dir else None
    latest.current_catalog(read_table(spark, tables_dir, "books"), current).write.mode("errorifexists").parquet(out_dir)


def run_upsert_latest_ratings(spark: SparkSession, tables_dir: str, out_dir: str,
                              current_dir: str | None = None) -> None:
    """Merge valid ratings into the current ratings at ``current_dir`` (if any) and write a
    new snapshot to ``out_dir``."""
    current = spark.read.parquet(current_dir) if current_dir else None
    latest.current_ratings(valid_ratings(spark, tables_dir), current).write.mode("errorifexists").parquet(out_dir)


def run_train_als(spark: SparkSession, tables_dir: str, model_dir: str) -> None:
    """Fit ALS on the valid ratings and save factors and both indexes as one folder.

    An existing folder is never overwritten; serving reads the ids it was trained with.
    """
    encoded, users, books = _encoded(spark, tables_dir)
    save_factor_model(factors.train_als(encoded), users, books, model_dir)


def save_factor_model(model: DataFrame, users: DataFrame, books: DataFrame, model_dir: str) -> None:
    model.write.mode("errorifexists").parquet(f"{model_dir}/factors")
    users.write.mode("errorifexists").parquet(f"{model_dir}/user_index")
    books.write.mode("errorifexists").parquet(f"{model_dir}/book_index")


def load_factor_model(spark: SparkSession, model_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(factor table, user index, book index) saved by :func:`run_train_als`."""
    return (
        spark.read.parquet(f"{model_dir}/factors"),
        spark.read.parquet(f"{model_dir}/user_index"),
        spark.read.parquet(f"{model_dir}/book_index"),
    )


def run_refresh_users(ratings: DataFrame, recent: DataFrame, model_dir: str, out_dir: str) -> None:
    """Save a model to ``out_dir`` that differs in the vectors of the users in ``recent``.

    Their vectors are solved from all their rows in ``ratings``. New users get ids after the
    old ones. Book vectors stay, and ratings of books without one are left out. The solved
    vectors are also written on their own, as ``refreshed``.
    """
    model, users, books = load_factor_model(ratings.sparkSession, model_dir)
    recent = recent.select("user_no").distinct()
    indexing.extend_user_index(users, recent).write.mode("errorifexists").parquet(f"{out_dir}/user_index")
    users = ratings.sparkSession.read.parquet(f"{out_dir}/user_index")
    # The ratings stream past hash tables of users and books, so no task sorts its share of them.
    wanted = ratings.join(recent.hint("shuffle_hash"), "user_no", "left_semi")
    encoded = indexing.encode_ratings(wanted, users.hint("shuffle_hash"), books.hint("shuffle_hash"))
    solved = factors.solve_user_vectors(encoded, model).join(users, "user_id")
    solved.write.mode("errorifexists").parquet(f"{out_dir}/refreshed")
    solved = ratings.sparkSession.read.parquet(f"{out_dir}/refreshed").select(
        F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
    kept = model.join(solved, ["side", "id"], "left_anti")
    kept.unionByName(solved).write.mode("errorifexists").parquet(f"{out_dir}/factors")
    books.write.mode("errorifexists").parquet(f"{out_dir}/book_index")


def run_evaluate_model(spark: SparkSession, tables_dir: str, model_dir: str, out_dir: str,
                       repeated_pairs: bool = False) -> tuple[int, float | None]:
    """Predict every rated pair with a saved model, write the predictions and the
    actual-vs-predicted rows (replacing earlier outputs), report the error as ``error`` and
    return it as ``(n, mse)``.

    Ratings are encoded with the model's own indexes, so users or books unknown to the
    model drop out. ``repeated_pairs`` weighs a pair rated k times k squared times.
    """
    model, users, books = load_factor_model(spark, model_dir)
    # Both outputs need the encoded ratings, so they are written to a scratch table first.
    table = scratch_path(spark, "encoded-ratings")
    indexing.encode_ratings(valid_ratings(spark, tables_dir), users, books).write.parquet(table)
    encoded = spark.read.parquet(table)
    factors.predict_pairs(encoded, model).write.mode("overwrite").parquet(f"{out_dir}/predictions")
    predicted = factors.join_actual_predicted(encoded, model, spark.read.parquet(f"{out_dir}/predictions"))
    predicted.join(users, "user_id").join(books, "book_idx").write.mode("overwrite").parquet(f"{out_dir}/actual_predicted")
    joined = spark.read.parquet(f"{out_dir}/actual_predicted")
    error = factors.mse_with_repeated_pairs(joined) if repeated_pairs else factors.training_mse(joined)
    error.write.mode("overwrite").parquet(f"{out_dir}/error")
    n, mse = spark.read.parquet(f"{out_dir}/error").first()
    LOG.info("mean squared error %s over %d ratings of model %s", mse, n, model_dir)
    return int(n), mse
