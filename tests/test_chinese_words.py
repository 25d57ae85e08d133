"""Learnt Chinese words and texts split into them; the texts are made up for the test."""

import itertools
import random

from shelfwise.operators import chinese_words
from shelfwise.plans import reviews
from shelfwise.sources import landing
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql


def test_words_equal_their_sql(spark, tables):
    assert_same_rows(rows_of_spark(reviews.learn_chinese_words(spark, tables)), rows_of_sql(duck(tables), reviews.CHINESE_WORDS_SQL))


def test_whole_words_are_learnt_and_used(spark):
    rng = random.Random(1)
    words = ["图书馆", "喜欢", "故事", "作者", "老师", "朋友", "电影", "音乐", "咖啡", "城市", "火车", "雨伞"]
    filler = "的了在是我有和人这中大为上个国"
    texts = ["".join(rng.choice(filler) + rng.choice(words) + rng.choice(filler) for _ in range(3)) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, ""), (902, "GOOD 图书馆。故事 x 了\n喜 欢")], "id long, t string")
    learnt = chinese_words.learn_words(docs, "t")
    found = {r.word: r.n_docs for r in learnt.collect()}
    assert set(words) <= set(found) and found["图书馆"] == sum("图书馆" in t for t in texts) + 1
    assert not {"图书", "书馆"} & set(found)
    tokens = {r.id: r.tokens for r in chinese_words.with_word_tokens(docs, ["id"], "t", learnt).collect()}
    assert tokens[900] == tokens[901] == []
    assert tokens[902] == ["good", "图书馆", "故事"]


def test_splits_are_the_best_of_all():
    rng = random.Random(2)
    for _ in range(300):
        words = {"".join(rng.choices("ab", k=rng.randint(2, 4))): rng.randint(1, 3) for _ in range(6)}
        run = "".join(rng.choices("ab", k=rng.randint(1, 9)))
        ways = []
        for cuts in itertools.product([0, 1], repeat=len(run) - 1):
            ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(run)]
            pieces = [run[a:b] for a, b in zip([0, *ends], ends)]
            if all(len(p) == 1 or p in words for p in pieces):
                ways.append((-len(pieces), sum(words.get(p, 0) for p in pieces if len(p) > 1), [len(p) for p in pieces], pieces))
        assert chinese_words.split_run(run, words) == max(ways)[3]


def test_best_rating_method_rates_all_unrated_reviews(spark, sf_small, tmp_dir):
    found = reviews.run_choose_rating_method(spark, sf_small, f"{tmp_dir}/lines").collect()
    assert [(r.vocabulary, r.method) for r in found] == list(itertools.product(["edited", "frequent", "words"], ["class", "score"]))
    n_test, unrated = duck(sf_small).sql(
        "SELECT count(*) FILTER (review_id % 5 = 0 AND stars BETWEEN 1 AND 5), count(*) FILTER (stars IS NULL) FROM reviews").fetchall()[0]
    assert {r.n_test for r in found} == {n_test}
    assert [r.mse for r in found if r.chosen] == [min(r.mse for r in found)]
    good, bad = landing.rating_lines(landing.read_text_lines(spark, f"{tmp_dir}/lines"))
    assert good.count() == unrated and bad.count() == 0


def test_word_keywords_ignore_latin_case(spark):
    docs = spark.createDataFrame([(1, "Great PLOT 故事"), (2, "great plot 故事")], "review_id long, t string")
    words = spark.createDataFrame([("故事", 5)], "word string, n_docs long")
    tokens = {r.review_id: r.tokens for r in chinese_words.with_word_tokens(docs, ["review_id"], "t", words).collect()}
    assert tokens[1] == tokens[2] == ["great", "plot", "故事"]


def test_counted_strings_are_never_broadcast(spark):
    """Their number is unknown when the joins are planned, and can be far beyond what a driver holds."""
    docs = spark.createDataFrame([(i, "图书很好看") for i in range(6)], "id int, body string")  # made up for the test
    words = chinese_words.learn_words(docs, "body")
    split = chinese_words.with_word_tokens(docs, ["id"], "body", words)
    for plan in (words, split):
        joins = [line for line in plan._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line and "[id#" not in line]
        assert joins and not [line for line in joins if "Broadcast" in line]
