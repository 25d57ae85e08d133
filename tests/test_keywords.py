import math

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.text import tokens
from shelfwise.operators import keywords as kw


def test_tokens_split_words_and_han_pairs(spark):
    df = spark.createDataFrame([("这本书很好看, Good 书",), ("ÀB x 42 ＧＯＯＤ",), (None,), ("",)], "t string")
    got = [sorted(r[0]) for r in df.select(tokens(F.col("t"))).collect()]
    assert got[0] == sorted(["这本", "本书", "书很", "很好", "好看", "good"])
    assert got[1] == sorted(["àb", "ｇｏｏｄ"])
    assert got[2] == [] and got[3] == []


def test_keywords_by_tf_idf_with_ties_by_term(spark):
    docs = spark.createDataFrame([(1, "aa aa bb"), (2, "bb cc"), (3, "bb x"), (4, None)], "id long, t string")
    idf, n = kw.fit_idf(docs, "t")
    assert n == 4
    got = {(r.id, r.term): r.weight for r in kw.extract_keywords(docs, idf, n, ["id"], "t", top_k=1).collect()}
    assert set(got) == {(1, "aa"), (2, "cc"), (3, "bb")}
    assert got[(1, "aa")] == pytest.approx(2 * (math.log(5 / 2) + 1))
    assert got[(2, "cc")] == pytest.approx(math.log(5 / 2) + 1)
    assert got[(3, "bb")] == pytest.approx(math.log(5 / 4) + 1)


def test_upper_case_gives_same_keywords(spark):
    docs = spark.createDataFrame([(1, "Plot TWIST plot"), (2, "plot twist plot")], "id long, t string")
    idf, n = kw.fit_idf(docs, "t")
    rows = kw.extract_keywords(docs, idf, n, ["id"], "t").collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.id, []).append((r.rank, r.term, round(r.weight, 9)))
    assert sorted(by_doc[1]) == sorted(by_doc[2])


def test_vocabulary_joins(spark):
    keywords = spark.createDataFrame(
        [(1, 1, "a", 1.0), (1, 2, "b", 1.0), (2, 1, "c", 1.0), (3, 1, "a", 1.0)], "id long, rank int, term string, weight double")
    vocab = spark.createDataFrame([("a", 0), ("z", 1)], "term string, term_id int")
    docs = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id long")
    assert sorted(tuple(r) for r in kw.vectorize(keywords, vocab, ["id"]).collect()) == [(1, "a", 0, 1), (3, "a", 0, 1)]
    assert sorted(tuple(r) for r in kw.out_of_vocabulary(keywords, vocab).collect()) == [("b", 1), ("c", 1)]
    assert sorted(tuple(r) for r in kw.without_known_terms(docs, keywords, vocab, ["id"]).collect()) == [(2, 1), (4, 0)]
    freqs = kw.keyword_frequencies(keywords)
    assert {r.term: r.term_id for r in kw.top_vocabulary(freqs, size=2).collect()} == {"a": 0, "b": 1}


def test_terms_of_all_documents_are_looked_up_without_sorting_them(spark):
    docs = spark.createDataFrame([(1, "good plot good"), (2, "plot twist"), (3, None)], "id long, body string")
    idf, n_docs = kw.fit_idf(docs, "body")
    found = kw.extract_keywords(docs, idf.checkpoint(), n_docs, ["id"], "body")
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.select("id", "rank", "term").orderBy("id", "rank").collect()] == [
        (1, 1, "good"), (1, 2, "plot"), (2, 1, "twist"), (2, 2, "plot")]


def test_a_task_ranks_no_more_documents_as_their_number_grows(spark):
    docs = spark.createDataFrame([(1, "good plot good"), (2, "plot twist")], "id long, body string")
    idf, _ = kw.fit_idf(docs, "body")
    found = kw.extract_keywords(docs, idf, 30 * kw.DOCS_PER_TASK, ["id"], "body")
    assert found.rdd.getNumPartitions() == 30
    assert found.count() == 4


def test_many_documents_are_spread_however_many_shuffle_partitions_there_are(spark):
    docs = spark.createDataFrame([(1, "good plot good"), (2, "plot twist")], "id long, body string")
    idf, _ = kw.fit_idf(docs, "body")
    # Six tasks are more than the cores, but fewer than the session's eight shuffle partitions.
    found = kw.extract_keywords(docs, idf, 6 * kw.DOCS_PER_TASK, ["id"], "body")
    assert found.rdd.getNumPartitions() == 6
    assert found.count() == 4
