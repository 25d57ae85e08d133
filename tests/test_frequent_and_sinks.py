import math
import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from shelfwise.operators import keywords as kw
from shelfwise.operators.frequent import approx_keyword_frequencies, summarised
from shelfwise.sources import landing
from shelfwise.sources.sinks import append_rating_lines, write_keyword_list
from shelfwise.sources.vocabulary import vocabulary_from_lines


def test_bounded_error_guarantees(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    docs = [(i, " ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(400)], k=12))) for i in range(3000)]
    df = spark.createDataFrame(docs, "id long, t string").repartition(6)
    idf, n = kw.fit_idf(df, "t")
    keywords = kw.extract_keywords(df, idf, n, ["id"], "t")
    exact = {r.term: r.freq for r in kw.keyword_frequencies(keywords).collect()}
    error = 0.01
    approx = {r.term: r.freq_estimate for r in approx_keyword_frequencies(keywords, n, error=error).collect()}
    for term, f in exact.items():
        if f >= 2 * error * n:
            assert term in approx
        if f < error * n:
            assert term not in approx
    for term, est in approx.items():
        assert abs(est - exact[term]) <= error * n


def test_default_error_holds_with_fixed_memory():
    rng = random.Random(8)
    n_docs, exact = 60_000, Counter()
    most = math.ceil(10 / 0.0005)

    def batches():
        for _ in range(n_docs * 10 // 20_000):
            some = [f"w{int(rng.paretovariate(0.5)) if i % 2 else rng.randrange(400_000)}" for i in range(20_000)]
            exact.update(some)
            yield pd.Series(some)

    found = next(summarised(batches(), most))
    assert len(exact) > 2 * most >= len(found)
    for term, n in exact.items():
        assert 0 <= n - found.get(term, 0) <= 0.0005 * n_docs


def test_rating_lines_round_trip(spark, tmp_dir):
    # Derived ratings made up for the test, with keys that differ only by leading zeros.
    rows = [("u1", 10, 5), ("007", 2**40, 1), ("7", 3, 4), (None, 4, 5), ("x", None, 1)]
    df = spark.createDataFrame(rows, "user_no string, book_id long, rating int")
    append_rating_lines(df, f"{tmp_dir}/derived")
    append_rating_lines(df, f"{tmp_dir}/derived")
    good, bad = landing.rating_lines(landing.read_text_lines(spark, f"{tmp_dir}/derived"))
    got = sorted(tuple(r) for r in good.select("user_no", "book_id", "rating").collect())
    assert got == sorted([("u1", 10, 5), ("007", 2**40, 1), ("7", 3, 4)] * 2)
    assert bad.count() == 0


def test_keyword_list_reads_back_as_top_vocabulary(spark, tmp_dir):
    freqs = spark.createDataFrame([(f"t{i:02d}", (i * 7) % 5 + 1) for i in range(40)], "term string, freq long")
    write_keyword_list(freqs.repartition(4), f"{tmp_dir}/list")
    write_keyword_list(freqs, f"{tmp_dir}/list")
    lines = landing.read_text_lines(spark, f"{tmp_dir}/list")
    ordered = lines.select(F.concat(F.col("file_name"), F.lit("#"), F.lpad(F.col("line_no").cast("string"), 12, "0")).alias("o"), "line")
    numbered = ordered.orderBy("o").withColumn("line_no", F.monotonically_increasing_id())
    back = {r.term: r.term_id for r in vocabulary_from_lines(numbered, size=10).collect()}
    want = {r.term: r.term_id for r in kw.top_vocabulary(freqs, size=10).collect()}
    assert back == want
