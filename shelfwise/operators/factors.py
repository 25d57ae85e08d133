"""Factor models: ALS training, the formula model, pair scoring and training error.

A factor model is one table ``side string, id int, features array<float>`` holding the
user vectors (``side = 'user'``, id = user_id) and the book vectors (``side = 'book'``,
id = book_idx). Scores are dot products computed in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.vectors import dot
from shelfwise.session import scratch_path

# Moduli of the formula model's first nine components.
FORMULA_PRIMES = [7, 11, 13, 17, 19, 23, 29, 31, 37]
# Scale of the formula model's last book component: book[9] = book_idx / 524288.
FORMULA_LAST_SCALE = 524288


def train_als(encoded: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1,
              seed: int = 42, blocks: int = 10, interest: bool = False) -> DataFrame:
    """ALS on every rating row; the factor table of the fitted model.

    With ``interest`` the model learns which books users take up, not how they rate them: a
    rated pair has preference 1, with confidence 1 + ``rating``, and any other pair 0, with
    confidence 1. Give each pair one row then, with its ratings summed.

    Regularisation is scaled by each user's and book's rating count (Spark's ALS).
    ``blocks`` is how many blocks the users, and the books, are cut into. Each task keeps a
    builder for every pair of blocks, so the number should follow the executor cores and not
    the shuffle partitions. Pinning it and ``seed`` makes a fit repeat exactly.

    Every second iteration is checkpointed, so that the vectors shuffled before it are deleted.
    A fit runs the joins behind its ratings twice, so these are written to a scratch table first.
    """
    spark, table = encoded.sparkSession, scratch_path(encoded.sparkSession, "encoded-ratings")
    encoded.select("user_id", "book_idx", F.col("rating").cast("float").alias("rating")).write.parquet(table)
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, implicitPrefs=interest, alpha=1.0, nonnegative=False,
        userCol="user_id", itemCol="book_idx", ratingCol="rating", seed=seed,
        numUserBlocks=blocks, numItemBlocks=blocks, coldStartStrategy="drop", checkpointInterval=2,
    )
    model = als.fit(spark.read.schema("user_id int, book_idx int, rating float").parquet(table))
    return factor_table(model.userFactors, model.itemFactors)


def factor_table(user_factors: DataFrame, book_factors: DataFrame) -> DataFrame:
    """Combine ``id, features`` tables of both sides into one factor table."""
    return (
        user_factors.select(F.lit("user").alias("side"), "id", "features")
        .unionByName(book_factors.select(F.lit("book").alias("side"), "id", "features"))
    )


def _formula_vector(id_col: str, shift: int, last) -> F.Column:
    i = F.col(id_col).cast("long")
    comps = [((i * (k + shift) + k) % p % 5) / 4.0 for k, p in enumerate(FORMULA_PRIMES)]
    return F.array(*[c.cast("float") for c in comps + [last]])


def fixed_factor_model(users: DataFrame, books: DataFrame) -> DataFrame:
    """A rank-10 stand-in model defined by formula, so later steps can be checked exactly.

    user[k] = ((u (k+2) + k) mod p[k] mod 5) / 4, user[9] = 1;
    book[k] = ((b (k+3) + k) mod p[k] mod 5) / 4, book[9] = b / 524288.
    """
    user_vec = _formula_vector("user_id", 2, F.lit(1.0))
    book_vec = _formula_vector("book_idx", 3, F.col("book_idx").cast("double") / FORMULA_LAST_SCALE)
    return factor_table(
        users.select(F.col("user_id").alias("id"), user_vec.alias("features")),
        books.select(F.col("book_idx").alias("id"), book_vec.alias("features")),
    )


def user_vectors(factors: DataFrame) -> DataFrame:
    return factors.where(F.col("side") == "user").select(F.col("id").alias("user_id"), F.col("features").alias("u"))


def book_vectors(factors: DataFrame) -> DataFrame:
    return factors.where(F.col("side") == "book").select(F.col("id").alias("book_idx"), F.col("features").alias("b"))


def solve_user_vectors(encoded: DataFrame, factors: DataFrame, rank: int = 10, reg: float = 0.1) -> DataFrame:
    """``user_id, n_ratings, features``: each user's best vector for the given book vectors.

    It solves (V'V + reg n I) u = V'r over the user's n ratings r and their books' vectors V,
    as a step of ALS does. The products are summed by component where all ratings of a user
    have come together, so a task holds the sums of its own users only.
    """
    rows, columns = np.triu_indices(rank)
    b = [F.col("b")[i].cast("double") for i in range(rank)]

    @F.pandas_udf("array<float>")
    def solve(n: pd.Series, products: pd.Series, weighted: pd.Series) -> pd.Series:
        left = np.zeros((len(n), rank, rank))
        left[:, rows, columns] = left[:, columns, rows] = np.stack(products)
        left += reg * n.to_numpy()[:, None, None] * np.eye(rank)
        return pd.Series(list(np.linalg.solve(left, np.stack(weighted)[:, :, None])[:, :, 0]))

    vectors = book_vectors(factors).hint("shuffle_hash")
    rated = encoded.join(vectors, "book_idx").select("user_id", "rating", "b").repartition("user_id")
    sums = rated.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.array(*[F.sum(b[i] * b[j]) for i, j in zip(rows.tolist(), columns.tolist(), strict=True)]).alias("products"),
        F.array(*[F.sum(x * F.col("rating")) for x in b]).alias("weighted"))
    return sums.select("user_id", "n_ratings", solve("n_ratings", "products", "weighted").alias("features"))


def score_rows(rows: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``prediction`` to rows with ``user_id, book_idx``; rows without vectors drop out."""
    return (
        rows.join(user_vectors(factors), "user_id")
        .join(book_vectors(factors), "book_idx")
        .withColumn("prediction", dot(F.col("u"), F.col("b")))
        .drop("u", "b")
    )


def predict_pairs(encoded: DataFrame, factors: DataFrame) -> DataFrame:
    """``user_id, book_idx, prediction`` for every distinct rated pair, not clipped."""
    pairs = encoded.select("user_id", "book_idx").distinct()
    return score_rows(pairs, factors).select("user_id", "book_idx", "prediction")


def join_actual_predicted(encoded: DataFrame, factors: DataFrame, predicted: DataFrame | None = None) -> DataFrame:
    """Every rating row with its pair's prediction: a pair rated k times gives k rows.

    The prediction depends only on the pair, so scoring each rating row directly equals
    joining the rows to the distinct-pair predictions, with one shuffle fewer. If those are
    at hand as ``predicted``, they are joined, which moves no vectors.
    """
    if predicted is not None:
        return encoded.join(predicted, ["user_id", "book_idx"]).select("user_id", "book_idx", "rating", "prediction")
    return score_rows(encoded.select("user_id", "book_idx", "rating"), factors).select(
        "user_id", "book_idx", "rating", "prediction"
    )


def training_mse(joined: DataFrame) -> DataFrame:
    """One row ``n, mse`` over rating/prediction rows; ``mse`` is NULL with no rows."""
    return joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"),
    )


def mse_with_repeated_pairs(joined: DataFrame) -> DataFrame:
    """Training error when each rating row is predicted once and joined back on the pair.

    A pair rated k times then yields k x k rows: each of its ratings with each of its
    k equal predictions. The sums are taken per pair, without producing those rows:
    the pair contributes k^2 rows and k times its squared-error sum.
    """
    per_pair = joined.groupBy("user_id", "book_idx").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("sse"),
    )
    totals = per_pair.agg(
        F.coalesce(F.sum(F.col("k") * F.col("k")), F.lit(0)).cast("long").alias("n"),
        F.sum(F.col("k") * F.col("sse")).alias("weighted"),
    )
    return totals.select("n", F.when(F.col("n") > 0, F.col("weighted") / F.col("n")).alias("mse"))
