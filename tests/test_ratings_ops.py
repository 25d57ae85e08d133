import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import factors, indexing, validation

# Made-up ratings with hand-computed expectations.
RATINGS = [("alice", 101, 5), ("bob", 102, 4), ("alice", 103, 1), ("bob", 101, 4), ("alice", 101, 3), ("carol", 101, 2)]


@pytest.fixture()
def small(spark):
    valid = spark.createDataFrame(RATINGS, "user_no string, book_id long, rating int")
    users = indexing.build_user_index(valid)
    books = indexing.build_book_index(valid)
    return valid, users, books


def test_dense_ids(small):
    _, users, books = small
    assert {r.user_no: r.user_id for r in users.collect()} == {"alice": 0, "bob": 1, "carol": 2}
    assert {r.book_id: r.book_idx for r in books.collect()} == {101: 0, 102: 1, 103: 2}


def test_ids_do_not_depend_on_partitioning_or_repeats(spark):
    keys = [f"{i:03d}" for i in range(200)] + [str(i) for i in range(200)] + ["Abc", "abc", " 7", "7 "]
    a = spark.createDataFrame([(k,) for k in keys], "user_no string")
    b = spark.createDataFrame([(k,) for k in reversed(keys * 3)], "user_no string").repartition(7)
    ia = {r.user_no: r.user_id for r in indexing.number_rows(a.distinct(), [F.col("user_no")], "user_id", num_partitions=1).collect()}
    ib = {r.user_no: r.user_id for r in indexing.build_user_index(b).collect()}
    assert ia == ib
    assert sorted(ia.values()) == list(range(len(set(keys))))
    assert [k for k, _ in sorted(ia.items(), key=lambda kv: kv[1])] == sorted(set(keys), key=lambda s: s.encode())


def test_extend_keeps_existing_ids(spark):
    old = spark.createDataFrame([("b",), ("d",)], "user_no string")
    index = indexing.build_user_index(old)
    new = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "user_no string")
    ext = {r.user_no: r.user_id for r in indexing.extend_user_index(index, new).collect()}
    assert ext == {"b": 0, "d": 1, "a": 2, "c": 3, "e": 4}


def test_encode_and_decode_round_trip(small):
    valid, users, books = small
    enc = indexing.encode_ratings(valid, users, books)
    assert enc.count() == len(RATINGS)
    dec = sorted(tuple(r) for r in indexing.decode_users(enc, users, books).collect())
    assert dec == sorted(RATINGS)


def _rank2_model(spark):
    user = spark.createDataFrame([(0, [1.0, 0.5]), (1, [0.5, 2.0])], "id int, features array<float>")
    book = spark.createDataFrame([(0, [4.0, 1.0]), (1, [2.0, 2.0]), (2, [1.0, 0.5])], "id int, features array<float>")
    return factors.factor_table(user, book)


def test_training_error_with_and_without_repeated_pairs(spark, small):
    valid, users, books = small
    enc = indexing.encode_ratings(valid, users, books)
    joined = factors.join_actual_predicted(enc, _rank2_model(spark))
    n, mse = factors.training_mse(joined).first()
    assert (n, round(mse, 6)) == (5, 0.7125)
    n, mse = factors.mse_with_repeated_pairs(joined).first()
    assert (n, round(mse, 6)) == (7, 0.866071)
    pairs = factors.predict_pairs(enc, _rank2_model(spark))
    assert pairs.count() == 4


def test_empty_training_error(spark):
    empty = spark.createDataFrame([], "user_id int, book_idx int, rating int, prediction double")
    assert tuple(factors.training_mse(empty).first()) == (0, None)
    assert tuple(factors.mse_with_repeated_pairs(empty).first()) == (0, None)


def test_fixed_model_formula(spark):
    users = spark.createDataFrame([(0,), (5,), (2**31 - 1,)], "user_id int")
    books = spark.createDataFrame([(0,), (7,), (30000,)], "book_idx int")
    got = {(r.side, r.id): r.features for r in factors.fixed_factor_model(users, books).collect()}
    primes = factors.FORMULA_PRIMES
    for u in (0, 5, 2**31 - 1):
        want = [((u * (k + 2) + k) % p % 5) / 4 for k, p in enumerate(primes)] + [1.0]
        assert got[("user", u)] == pytest.approx(want)
    for b in (0, 7, 30000):
        want = [((b * (k + 3) + k) % p % 5) / 4 for k, p in enumerate(primes)] + [b / 524288]
        assert got[("book", b)] == pytest.approx(want, rel=1e-7)


def test_als_user_vectors_solve_their_normal_equations(spark, sf_small):
    from shelfwise.plans.ratings import encode_ratings

    enc = encode_ratings(spark, sf_small)
    model = factors.train_als(enc)
    vecs = {(r.side, r.id): np.array(r.features, dtype=np.float64) for r in model.collect()}
    by_user = {}
    for r in enc.collect():
        by_user.setdefault(r.user_id, []).append((r.book_idx, r.rating))
    worst = 0.0
    for uid, rows in by_user.items():
        V = np.stack([vecs[("book", b)] for b, _ in rows])
        r = np.array([x for _, x in rows], dtype=np.float64)
        lhs = (V.T @ V + 0.1 * len(rows) * np.eye(V.shape[1])) @ vecs[("user", uid)]
        worst = max(worst, float(np.max(np.abs(lhs - V.T @ r))))
    assert worst < 1e-4


def test_validation_splits_every_row_once(spark):
    rows = [("u", 1, 5), (None, 1, 5), ("", None, 9), ("u", None, 5), ("u", 1, 0), ("u", 1, None), ("u", 1, 6)]
    df = spark.createDataFrame(rows, "user_no string, book_id long, rating int").select(
        "*", F.lit(None).cast("timestamp").alias("rated_at"), F.current_timestamp().alias("ingested_at"),
        F.lit("web").alias("channel"))
    assert validation.valid_ratings(df).count() == 1
    reasons = [r.reason for r in validation.quarantined_ratings(df).orderBy("rating").collect()]
    assert sorted(reasons) == sorted(["missing_user", "missing_user", "missing_book", "bad_rating", "bad_rating", "bad_rating"])


def test_checked_ratings_table_in_one_pass(spark, tmp_dir):
    rows = [("u", 1, 5), (None, 1, 5), ("u", 1, 0)]
    df = spark.createDataFrame(rows, "user_no string, book_id long, rating int").select(
        "*", F.lit(None).cast("timestamp").alias("rated_at"), F.current_timestamp().alias("ingested_at"),
        F.lit("web").alias("channel"))
    validation.write_checked_ratings(df, f"{tmp_dir}/checked")
    assert validation.read_checked_valid(spark, f"{tmp_dir}/checked").count() == 1
    assert validation.read_checked_quarantine(spark, f"{tmp_dir}/checked").count() == 2


def test_training_lets_go_of_earlier_iterations(spark):
    """What an iteration shuffled stays on disk for as long as the model depends on it."""
    rows = spark.createDataFrame([(u, b, 1 + (u + b) % 5) for u in range(12) for b in range(6)], "user_id int, book_idx int, rating int")
    few, many = (factors.train_als(rows, rank=2, blocks=2, max_iter=n).rdd.toDebugString().count(b"CoGroupedRDD") for n in (4, 10))
    assert few == many


def test_a_task_sums_up_only_its_own_users(spark):
    encoded = spark.createDataFrame([(0, 0, 5), (0, 1, 3), (1, 0, 4)], "user_id int, book_idx int, rating int")
    model = spark.createDataFrame([("book", i, [float(i + 1)] * 10) for i in range(2)], "side string, id int, features array<float>")
    solved = factors.solve_user_vectors(encoded, model)
    # The plan lists the last step first: no shuffle follows the first sums.
    later = solved._jdf.queryExecution().executedPlan().toString().split("partial_sum")[0]
    assert "Exchange" not in later
    assert {r.user_id: r.n_ratings for r in solved.collect()} == {0: 2, 1: 1}


def test_a_fit_computes_its_ratings_only_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(rating):
        seen.add(1)
        return rating

    # Ratings made up for the test.
    encoded = spark.range(60).select(
        (F.col("id") % 7).cast("int").alias("user_id"), (F.col("id") % 11).cast("int").alias("book_idx"), counted(F.col("id") % 5 + 1).alias("rating")).repartition(3)
    factors.train_als(encoded, max_iter=1).count()
    assert seen.value == 60


def test_ratings_join_predictions_made_before(spark, small):
    enc, model = indexing.encode_ratings(*small), _rank2_model(spark)
    model = model.unionByName(spark.createDataFrame([("user", 2, [1.0, 1.0])], model.schema))
    joined = factors.join_actual_predicted(enc, model, factors.predict_pairs(enc, model))
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, factors.join_actual_predicted(enc, model).collect()))
    assert joined.count() == len(RATINGS)
