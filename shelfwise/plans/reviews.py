"""Jobs over the written reviews: keywords, vocabulary, the Naive Bayes text model and
the star ratings it derives for reviews that came without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import tokens
from shelfwise.operators import chinese_words, factors, indexing
from shelfwise.operators import keywords as kw
from shelfwise.operators import naive_bayes as nb
from shelfwise.operators.text_model import TextModel, fit_text_model
from shelfwise.plans.ratings import valid_ratings
from shelfwise.session import scratch_path
from shelfwise.sources.sinks import publish_ratings
from shelfwise.sources.tables import read_table
from shelfwise.sources.vocabulary import read_list_lines, vocabulary_from_lines

KEYS = ["review_id"]
TEXT = "body"

# --- Plain SQL statements of the same results -------------------------------------
# Tokens: runs of 2+ non-Han letters and overlapping Han pairs of the lower-cased text.
_TOKENS_SQL = r"""list_concat(
      regexp_extract_all(lower({text}), '[^\P{{L}}\p{{Han}}]{{2,}}'),
      flatten(list_transform(regexp_extract_all(lower({text}), '\p{{Han}}+'),
              lambda r: list_transform(range(1, length(r)), lambda i: substr(r, i, 2)))))"""


def _keyword_ctes(corpus: str, docs: str, key: str, text: str) -> str:
    """CTEs ``idf`` (over ``corpus``) and ``kw`` (keywords of ``docs``)."""
    tok = _TOKENS_SQL.format(text=text)
    return f"""
corpus_toks AS (SELECT {key} AS k, {tok} AS t FROM ({corpus})),
n_docs AS (SELECT count(*) AS n FROM corpus_toks),
df AS (SELECT term, count(*) AS df FROM (SELECT DISTINCT k, unnest(t) AS term FROM corpus_toks) GROUP BY term),
idf AS (SELECT term, df, ln((n + 1.0) / (df + 1.0)) + 1 AS idf FROM df, n_docs),
doc_toks AS (SELECT {key} AS k, {tok} AS t FROM ({docs})),
tf AS (SELECT k, term, count(*) AS tf FROM (SELECT k, unnest(t) AS term FROM doc_toks) GROUP BY k, term),
weighted AS (SELECT k, term, tf * coalesce(idf, ln(n + 1.0) + 1) AS weight FROM tf LEFT JOIN idf USING (term), n_docs),
kw AS (
  SELECT k, CAST(row_number() OVER (PARTITION BY k ORDER BY round(weight, 9) DESC, term) AS INTEGER) AS rank,
         term, weight
  FROM weighted QUALIFY rank <= 10
)"""


_EDITED_VOCABULARY_CTE = r"""
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM (
    SELECT DISTINCT regexp_extract(line, '[^()'',]+', 0) AS term
    FROM (SELECT line FROM edited_vocabulary ORDER BY line_no LIMIT 1000)
  ) WHERE term <> '' AND NOT regexp_matches(term, '^\s*$')
)"""

_FREQUENCY_VOCABULARY_CTE = r"""
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM (
    SELECT term FROM (SELECT term, count(*) AS freq FROM train_kw GROUP BY term)
    ORDER BY freq DESC, term LIMIT 1000
  )
)"""


def _model_ctes(train: str, vocab_cte: str) -> str:
    """CTEs ``train`` (k, label), ``vocab`` and ``model`` given keywords ``kw``."""
    return f"""
train AS ({train}),
train_kw AS (SELECT kw.k, kw.term, train.label FROM kw JOIN train USING (k)),
{vocab_cte},
counts AS (
  SELECT term, sum(label) AS n1, sum(1 - label) AS n0 FROM train_kw JOIN vocab USING (term) GROUP BY term
),
tab AS (SELECT term, term_id, coalesce(n0, 0) AS n0, coalesce(n1, 0) AS n1 FROM vocab LEFT JOIN counts USING (term)),
prior AS (SELECT avg(label) AS p FROM train),
model AS (
  SELECT term, term_id, ln((n0 + 1.0) / (sum(n0) OVER () + 2)) AS log_p0,
         ln((n1 + 1.0) / (sum(n1) OVER () + 2)) AS log_p1, p AS prior1
  FROM tab, prior
)"""


def _classify_cte(unrated: str) -> str:
    return f"""
unrated AS ({unrated}),
sums AS (
  SELECT k, sum(log_p0) AS s0, sum(log_p1) AS s1 FROM kw JOIN model USING (term)
  WHERE k IN (SELECT k FROM unrated) GROUP BY k
),
cls AS (
  SELECT u.k,
    coalesce(s0, 0) + CASE WHEN p < 1 THEN ln(1 - p) ELSE '-inf'::DOUBLE END AS score0,
    coalesce(s1, 0) + CASE WHEN p > 0 THEN ln(p) ELSE '-inf'::DOUBLE END AS score1
  FROM unrated u LEFT JOIN sums USING (k), prior
)"""


_ALL = "SELECT review_id, body FROM reviews"
_RATED = "SELECT review_id, body FROM reviews WHERE stars IS NOT NULL"
_UNRATED_DOCS = "SELECT review_id AS k FROM reviews WHERE stars IS NULL"
_TRAIN = "SELECT review_id AS k, CASE WHEN stars = 5 THEN 1 ELSE 0 END AS label FROM reviews WHERE stars IS NOT NULL"
_KW_ALL = _keyword_ctes(_ALL, _ALL, "review_id", "body")
_KW_RATED = _keyword_ctes(_ALL, _RATED, "review_id", "body")
_NB = _KW_ALL + "," + _model_ctes(_TRAIN, _EDITED_VOCABULARY_CTE) + "," + _classify_cte(_UNRATED_DOCS)
_NB_FREQ = _KW_ALL + "," + _model_ctes(_TRAIN, _FREQUENCY_VOCABULARY_CTE) + "," + _classify_cte(_UNRATED_DOCS)

KEYWORD_IDF_SQL = f"WITH {_KW_ALL} SELECT term, df, idf FROM idf"
KEYWORDS_SQL = f"WITH {_KW_ALL} SELECT k AS review_id, rank, term, weight FROM kw"
DISTINCT_VOCABULARY_SQL = f"WITH {_KW_RATED} SELECT DISTINCT term FROM kw"
KEYWORD_FREQUENCIES_SQL = f"WITH {_KW_RATED} SELECT term, count(*) AS freq FROM kw GROUP BY term"
TOP_VOCABULARY_SQL = f"""WITH {_KW_RATED},
top AS (SELECT term FROM (SELECT term, count(*) AS freq FROM kw GROUP BY term) ORDER BY freq DESC, term LIMIT 1000)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM top"""
KEYWORD_LIST_SQL = f"""WITH {_KW_RATED},
f AS (SELECT term, count(*) AS freq FROM kw GROUP BY term)
SELECT row_number() OVER (ORDER BY freq DESC, term) AS line_no, '(''' || term || ''', ' || freq || ')' AS line FROM f"""
EDITED_VOCABULARY_SQL = f"WITH {_EDITED_VOCABULARY_CTE} SELECT term, term_id FROM vocab"
VECTORIZED_KEYWORDS_SQL = f"""WITH {_KW_ALL}, {_EDITED_VOCABULARY_CTE}
SELECT k AS review_id, term, term_id, count(*) AS n FROM kw JOIN vocab USING (term) GROUP BY ALL"""
OUT_OF_VOCABULARY_SQL = f"""WITH {_KW_ALL}, {_EDITED_VOCABULARY_CTE}
SELECT term, count(*) AS n FROM kw WHERE term NOT IN (SELECT term FROM vocab) GROUP BY term"""
WITHOUT_KNOWN_TERMS_SQL = f"""WITH {_KW_ALL}, {_EDITED_VOCABULARY_CTE}
SELECT r.review_id, CAST(count(kw.term) AS INTEGER) AS n_keywords
FROM reviews r LEFT JOIN kw ON kw.k = r.review_id
WHERE r.stars IS NULL
GROUP BY r.review_id
HAVING count(kw.term) FILTER (WHERE kw.term IN (SELECT term FROM vocab)) = 0"""
BINARIZED_SQL = "SELECT review_id, CASE WHEN stars = 5 THEN 1 ELSE 0 END AS label FROM reviews WHERE stars IS NOT NULL"
NAIVE_BAYES_MODEL_SQL = f"WITH {_NB} SELECT term, term_id, log_p0, log_p1, prior1 FROM model"
CLASSIFIED_REVIEWS_SQL = f"""WITH {_NB}
SELECT k AS review_id, score0, score1, CASE WHEN score1 > score0 THEN 1 ELSE 0 END AS class FROM cls"""
CLASS_RATINGS_SQL = f"""WITH {_NB}
SELECT k AS review_id, CASE WHEN score1 > score0 THEN 5 ELSE 1 END AS rating FROM cls"""
SENTIMENT_SCORES_SQL = f"""WITH {_NB}
SELECT k AS review_id, 1.0 / (1.0 + exp(score0 - score1)) AS score FROM cls"""
_BUCKET = """CASE WHEN score IS NULL OR isnan(score) OR score > 1 THEN NULL WHEN score <= 0.2 THEN 1
  WHEN score <= 0.4 THEN 2 WHEN score <= 0.6 THEN 3 WHEN score <= 0.8 THEN 4 ELSE 5 END"""
SCORE_RATINGS_SQL = f"""WITH {_NB}, s AS (SELECT k, 1.0 / (1.0 + exp(score0 - score1)) AS score FROM cls)
SELECT k AS review_id, score, {_BUCKET} AS rating FROM s"""
DERIVED_RATINGS_SQL = f"""WITH {_NB}
SELECT r.review_id, r.user_no, r.book_id, CASE WHEN score1 > score0 THEN 5 ELSE 1 END AS rating
FROM cls JOIN reviews r ON r.review_id = cls.k"""
SENTIMENT_RATINGS_SQL = f"""WITH {_NB}, s AS (SELECT k, 1.0 / (1.0 + exp(score0 - score1)) AS score FROM cls)
SELECT r.review_id, r.user_no, r.book_id, score, {_BUCKET} AS rating FROM s JOIN reviews r ON r.review_id = s.k"""
FREQUENCY_VOCABULARY_RATINGS_SQL = f"""WITH {_NB_FREQ}
SELECT r.review_id, r.user_no, r.book_id, CASE WHEN score1 > score0 THEN 5 ELSE 1 END AS rating
FROM cls JOIN reviews r ON r.review_id = cls.k"""
_HOLDOUT = (
    _KW_ALL + ","
    + _model_ctes(_TRAIN + " AND review_id % 5 <> 0", _EDITED_VOCABULARY_CTE) + ","
    + _classify_cte("SELECT review_id AS k FROM reviews WHERE stars IS NOT NULL AND review_id % 5 = 0")
)
HOLDOUT_ACCURACY_SQL = f"""WITH {_HOLDOUT},
judged AS (
  SELECT CASE WHEN score1 > score0 THEN 1 ELSE 0 END AS c, CASE WHEN r.stars = 5 THEN 1 ELSE 0 END AS y
  FROM cls JOIN reviews r ON r.review_id = cls.k
)
SELECT count(*) AS n_test, count(*) FILTER (WHERE c = y) AS n_correct,
       (count(*) FILTER (WHERE c = y)) / count(*) AS accuracy,
       count(*) FILTER (WHERE c = 1 AND y = 1) AS true_pos,
       count(*) FILTER (WHERE c = 1 AND y = 0) AS false_pos,
       count(*) FILTER (WHERE c = 0 AND y = 1) AS false_neg
FROM judged"""
MERGED_RATINGS_SQL = f"""WITH {_NB},
derived AS (
  SELECT r.user_no, r.book_id, CASE WHEN score1 > score0 THEN 5 ELSE 1 END AS rating
  FROM cls JOIN reviews r ON r.review_id = cls.k
),
valid AS (
  SELECT user_no, book_id, rating FROM book_ratings
  WHERE user_no IS NOT NULL AND user_no <> '' AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT user_no, book_id, rating, 'rated' AS source FROM valid
UNION ALL
SELECT user_no, book_id, rating, 'derived' AS source FROM derived d
WHERE user_no IS NOT NULL AND book_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.user_no = d.user_no AND v.book_id = d.book_id)"""
RATING_LINES_SQL = f"""WITH {_NB}
SELECT r.user_no || ',' || r.book_id || ',' || CASE WHEN score1 > score0 THEN 5 ELSE 1 END AS line
FROM cls JOIN reviews r ON r.review_id = cls.k WHERE r.user_no IS NOT NULL AND r.book_id IS NOT NULL"""


# Strings of 1 to 5 Han characters by the number of reviews that hold them, and the words among them.
CHINESE_WORDS_SQL = r"""
WITH grams AS (
  SELECT DISTINCT review_id, unnest(flatten(list_transform(regexp_extract_all(body, '\p{Han}+'), lambda r:
    flatten(list_transform(range(1, 6), lambda n: list_transform(range(1, length(r) - n + 2), lambda i: substr(r, i, n))))))) AS x
  FROM reviews
),
counts AS (SELECT x, count(*) AS n FROM grams GROUP BY x),
words AS (SELECT x AS word, n FROM counts WHERE n >= 5 AND length(x) BETWEEN 2 AND 4)
SELECT word, n AS n_reviews FROM words w
WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.x[2:] = w.word AND 2 * c.n > w.n)
  AND NOT EXISTS (SELECT 1 FROM counts c WHERE c.x[:-2] = w.word AND 2 * c.n > w.n)
  AND NOT EXISTS (
    SELECT 1 FROM range(1, 4) r(i) JOIN counts a ON a.x = w.word[:i] JOIN counts b ON b.x = w.word[i + 1:]
    WHERE i < length(w.word) AND w.n * (SELECT count(*) FROM reviews) < 2 * a.n * b.n)
"""


# --- Jobs ---------------------------------------------------------------------------
def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def _rated(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("stars").isNotNull())


def _unrated(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("stars").isNull())


def edited_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary read from the hand-edited keyword list (first 1000 lines)."""
    return vocabulary_from_lines(read_table(spark, tables_dir, "edited_vocabulary"))


def _idf(reviews: DataFrame):
    idf, n_docs = kw.fit_idf(reviews, TEXT)
    return idf, n_docs


def fit_keyword_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDF of review tokens, fitted once on rated and unrated reviews together."""
    return _idf(_reviews(spark, tables_dir))[0]


def _keywords(reviews: DataFrame, docs: DataFrame, carry=()) -> DataFrame:
    idf, n_docs = _idf(reviews)
    return kw.extract_keywords(docs, idf, n_docs, KEYS, TEXT, carry=carry)


def extract_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keywords of largest TF-IDF weight of every review."""
    reviews = _reviews(spark, tables_dir)
    return _keywords(reviews, reviews)


def learn_chinese_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Chinese words of the reviews, learnt from all of them, with how many reviews hold each."""
    return chinese_words.learn_words(_reviews(spark, tables_dir), TEXT).withColumnRenamed("n_docs", "n_reviews")


def tokenised_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reviews with the ``tokens`` of their bodies, Chinese text split into whole learnt words."""
    reviews = _reviews(spark, tables_dir)
    words = chinese_words.learn_words(reviews, TEXT)
    path = scratch_path(spark, "tokenised-reviews")
    chinese_words.with_word_tokens(reviews, KEYS, TEXT, words).drop(TEXT).write.parquet(path)
    return spark.read.parquet(path)


def extract_word_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keywords of largest TF-IDF weight of every review, with whole Chinese words."""
    reviews = tokenised_reviews(spark, tables_dir)
    idf, n_docs = kw.fit_idf(reviews, "tokens", split=kw.as_given)
    return kw.extract_keywords(reviews, idf, n_docs, KEYS, "tokens", split=kw.as_given)


def _rated_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = _reviews(spark, tables_dir)
    return _keywords(reviews, _rated(reviews))


def distinct_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct keyword of rated reviews."""
    return kw.distinct_vocabulary(_rated_keywords(spark, tables_dir))


def keyword_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rated reviews carry each keyword, both classes together."""
    return kw.keyword_frequencies(_rated_keywords(spark, tables_dir))


def top_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1000 most frequent keywords of rated reviews, for when no edited list exists."""
    return kw.top_vocabulary(keyword_frequencies(spark, tables_dir))


def export_keyword_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked ``('term', freq)`` list a person edits into the vocabulary, written and read back."""
    written = scratch_path(spark, "keyword-list")
    run_export_keyword_frequencies(spark, tables_dir, written)
    return read_list_lines(spark, written).withColumn("line_no", F.col("line_no").cast("long"))


def vectorize_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse vocabulary counts of every review's keywords."""
    return kw.vectorize(extract_keywords(spark, tables_dir), edited_vocabulary(spark, tables_dir), KEYS)


def out_of_vocabulary_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords the edited vocabulary lacks, with how many reviews use each."""
    return kw.out_of_vocabulary(extract_keywords(spark, tables_dir), edited_vocabulary(spark, tables_dir))


def reviews_without_known_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrated reviews that only the class prior can decide."""
    reviews = _reviews(spark, tables_dir)
    unrated = _unrated(reviews)
    return kw.without_known_terms(unrated, _keywords(reviews, unrated), edited_vocabulary(spark, tables_dir), KEYS)


def _labelled(reviews: DataFrame) -> DataFrame:
    return _rated(reviews).withColumn("label", nb.label(F.col("stars")))


def binarize_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training labels of rated reviews: 1 for five stars, else 0."""
    return _labelled(_reviews(spark, tables_dir)).select("review_id", "label")


def review_text_model(spark: SparkSession, tables_dir: str, vocabulary: str = "edited",
                      training: DataFrame | None = None) -> TextModel:
    """The text model: IDF on all reviews, Naive Bayes on the labelled rated reviews.

    ``vocabulary`` is ``edited`` (the hand-edited list) or ``frequency`` (the 1000 most
    frequent training keywords).
    """
    reviews = _reviews(spark, tables_dir)
    train = _labelled(reviews) if training is None else training
    vocab = edited_vocabulary(spark, tables_dir) if vocabulary == "edited" else None
    return fit_text_model(reviews, train, KEYS, TEXT, vocabulary=vocab)


def train_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class prior and per-term log-likelihoods over the edited vocabulary."""
    return review_text_model(spark, tables_dir).likelihoods


def _classified(spark: SparkSession, tables_dir: str, vocabulary: str = "edited") -> DataFrame:
    model = review_text_model(spark, tables_dir, vocabulary)
    return model.classify(_unrated(_reviews(spark, tables_dir)), KEYS, TEXT)


def classify_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class scores and class of every unrated review."""
    return _classified(spark, tables_dir).select("review_id", "score0", "score1", "class")


def class_to_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five stars for positive, one star for negative reviews."""
    return _classified(spark, tables_dir).select("review_id", nb.class_to_rating(F.col("class")).alias("rating"))


def sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positivity between 0 and 1 of every unrated review (posterior of class 1)."""
    return _classified(spark, tables_dir).select(
        "review_id", nb.sentiment(F.col("score0"), F.col("score1")).alias("score")
    )


def score_to_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positivity scores bucketed into 1-5 stars."""
    return sentiment_scores(spark, tables_dir).select(
        "review_id", "score", nb.score_to_rating(F.col("score")).alias("rating")
    )


def bayes_ratings(spark: SparkSession, tables_dir: str, vocabulary: str = "edited") -> DataFrame:
    """5 or 1 stars for every unrated review, by its class."""
    model = review_text_model(spark, tables_dir, vocabulary)
    cls = model.classify(_unrated(_reviews(spark, tables_dir)), KEYS, TEXT, carry=["user_no", "book_id"])
    return cls.select("review_id", "user_no", "book_id", nb.class_to_rating(F.col("class")).alias("rating"))


def rate_reviews_by_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived ratings, 5 or 1 stars for every unrated review, whose rating lines are appended too."""
    return run_rate_reviews_by_naive_bayes(spark, tables_dir, scratch_path(spark, "rating-lines"))


def rate_reviews_with_frequency_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same when no edited list exists: the 1000 most frequent keywords."""
    return run_rate_reviews_with_frequency_vocabulary(spark, tables_dir, scratch_path(spark, "rating-lines"))


def rate_reviews_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived 1-5 star ratings from positivity, whose lines are appended and their number reported."""
    return publish_ratings(sentiment_ratings(spark, tables_dir), scratch_path(spark, "rating-lines"))[0]


def sentiment_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-5 stars for every unrated review from its positivity; NULL for an invalid score."""
    model = review_text_model(spark, tables_dir)
    cls = model.classify(_unrated(_reviews(spark, tables_dir)), KEYS, TEXT, carry=["user_no", "book_id"])
    scored = cls.withColumn("score", nb.sentiment(F.col("score0"), F.col("score1")))
    return scored.select("review_id", "user_no", "book_id", "score", nb.score_to_rating(F.col("score")).alias("rating"))


def naive_bayes_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the classifier on rated reviews whose id is divisible by 5.

    The model is trained on the other rated reviews; the IDF stays fitted on all.
    """
    reviews = _reviews(spark, tables_dir)
    labelled = _labelled(reviews)
    held_out = (F.col("review_id") % 5) == 0
    model = review_text_model(spark, tables_dir, training=labelled.where(~held_out))
    test = labelled.where(held_out)
    judged = model.classify(test, KEYS, TEXT, carry=["label"])
    c, y = F.col("class"), F.col("label")
    return judged.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(c == y, 1)).alias("n_correct"),
        F.try_divide(F.count(F.when(c == y, 1)).cast("double"), F.count(F.lit(1))).alias("accuracy"),
        F.count(F.when((c == 1) & (y == 1), 1)).alias("true_pos"),
        F.count(F.when((c == 1) & (y == 0), 1)).alias("false_pos"),
        F.count(F.when((c == 0) & (y == 1), 1)).alias("false_neg"),
    )


def run_choose_rating_method(spark: SparkSession, tables_dir: str, derived_dir: str) -> DataFrame:
    """Measure six ways of rating reviews against readers' own stars, and rate the unrated ones by the best.

    Three vocabularies (the edited list, the most frequent keywords, and those with whole
    Chinese words) meet two methods (1 or 5 stars by class, 1 to 5 by positivity). Each is
    trained on four fifths of the reviews with stars and tested on the rest. The best way is
    trained again on all of them; its rating lines are appended to ``derived_dir``. Returns
    ``vocabulary, method, n_test, n_equal, mse, chosen``.
    """
    plain, whole = _reviews(spark, tables_dir), tokenised_reviews(spark, tables_dir)
    ways = {
        "edited": (plain, TEXT, tokens, edited_vocabulary(spark, tables_dir)),
        "frequent": (plain, TEXT, tokens, None), "words": (whole, "tokens", kw.as_given, None)}
    methods = {
        "class": nb.class_to_rating(F.col("class")), "score": nb.score_to_rating(nb.sentiment(F.col("score0"), F.col("score1")))}

    def fitted(name: str, training) -> TextModel:
        reviews, text, split, vocabulary = ways[name]
        return fit_text_model(reviews, _labelled(reviews).where(training), KEYS, text, vocabulary=vocabulary, split=split)

    held_out, found = F.col("review_id") % 5 == 0, []
    for name, (reviews, text, _, _) in ways.items():
        test = reviews.where(held_out & F.col("stars").between(1, 5))
        rated = fitted(name, ~held_out).classify(test, KEYS, text, carry=["stars"])
        sums = [f(rating) for rating in methods.values() for f in (
            lambda r: F.count(F.when(r == F.col("stars"), 1)), lambda r: F.avg(F.pow(r - F.col("stars"), 2)))]
        n, *measured = rated.agg(F.count(F.lit(1)), *sums).first()
        found += [(name, method, n, measured[2 * i], measured[2 * i + 1]) for i, method in enumerate(methods)]
    best = min(found, key=lambda row: (row[4] or 0.0, row[:2]))
    reviews, text, _, _ = ways[best[0]]
    rated = fitted(best[0], F.lit(True)).classify(_unrated(reviews), KEYS, text, carry=["user_no", "book_id"])
    publish_ratings(rated.select("user_no", "book_id", methods[best[1]].alias("rating")), derived_dir)
    return spark.createDataFrame(
        [(*row, row is best and row[2] > 0) for row in found],
        "vocabulary string, method string, n_test bigint, n_equal bigint, mse double, chosen boolean")


def choose_rating_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close six ways of rating reviews come to readers' stars; the best one rates the unrated reviews."""
    return run_choose_rating_method(spark, tables_dir, scratch_path(spark, "rating-lines"))


def save_and_load_text_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the text model as one directory, load it in a new session, return its likelihoods."""
    path = scratch_path(spark, "text-model")
    review_text_model(spark, tables_dir).save(path)
    return TextModel.load(spark.newSession(), path).likelihoods


def merge_derived(valid: DataFrame, derived: DataFrame) -> DataFrame:
    """Valid ratings plus derived ones for pairs without a valid rating (a real rating wins)."""
    real = valid.select("user_no", "book_id", "rating", F.lit("rated").alias("source"))
    kept = (
        derived.where(F.col("user_no").isNotNull() & F.col("book_id").isNotNull())
        .select("user_no", "book_id", "rating")
        .join(valid.select("user_no", "book_id"), ["user_no", "book_id"], "left_anti")
        .select("user_no", "book_id", "rating", F.lit("derived").alias("source"))
    )
    return real.unionByName(kept)


def merged_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rating plus review-derived ratings of unrated pairs."""
    return merge_derived(valid_ratings(spark, tables_dir), bayes_ratings(spark, tables_dir))


def merge_derived_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training ratings table, to which real and review-derived ratings are appended."""
    training = scratch_path(spark, "training-ratings")
    run_merge_derived_ratings(spark, tables_dir, training)
    return spark.read.parquet(training)


def train_on_merged(merged: DataFrame):
    """(factor table, user index, book index) of ALS fitted on merged ratings."""
    users = indexing.build_user_index(merged)
    books = indexing.build_book_index(merged)
    encoded = indexing.encode_ratings(merged, users, books)
    return factors.train_als(encoded), users, books


def train_on_merged_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALS factors fitted on real plus review-derived ratings, from the saved model."""
    training, model = scratch_path(spark, "training-ratings"), scratch_path(spark, "factor-model")
    run_train_on_merged_ratings(spark, tables_dir, training, model)
    return spark.read.parquet(f"{model}/factors")


def write_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user,book,rating`` lines of the derived ratings, as the rating reader takes them."""
    lines = scratch_path(spark, "rating-lines")
    run_rate_reviews_by_naive_bayes(spark, tables_dir, lines)
    return spark.read.text(lines, lineSep="\n").toDF("line")


# --- Jobs that write their outputs ---------------------------------------------------
def run_rate_reviews_by_naive_bayes(spark: SparkSession, tables_dir: str, derived_dir: str) -> DataFrame:
    """Rate unrated reviews and append them as rating lines to ``derived_dir``."""
    return publish_ratings(bayes_ratings(spark, tables_dir), derived_dir)[0]


def run_rate_reviews_by_sentiment(spark: SparkSession, tables_dir: str, derived_dir: str) -> int:
    """Append sentiment-derived rating lines; returns the number of converted reviews."""
    return publish_ratings(sentiment_ratings(spark, tables_dir), derived_dir)[1]


def run_train_on_merged_ratings(spark: SparkSession, tables_dir: str, training_dir: str, model_dir: str) -> None:
    """Write the current merge to ``training_dir``, fit ALS on it and save model and indexes together.

    Every run takes new folders, so a derived rating never outlives a real one for its pair.
    """
    from shelfwise.plans.ratings import save_factor_model

    merged_ratings(spark, tables_dir).write.mode("errorifexists").parquet(training_dir)
    save_factor_model(*train_on_merged(spark.read.parquet(training_dir)), model_dir)


def approx_keyword_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword frequencies of rated reviews within 0.0005 x (rated reviews) of the truth."""
    from shelfwise.operators.frequent import approx_keyword_frequencies as approx

    reviews = _reviews(spark, tables_dir)
    rated = _rated(reviews)
    return approx(_keywords(reviews, rated), rated.count())


def run_export_keyword_frequencies(spark: SparkSession, tables_dir: str, list_dir: str) -> None:
    """Replace the keyword list at ``list_dir`` with the ranked counts of rated reviews."""
    from shelfwise.sources.sinks import write_keyword_list

    write_keyword_list(keyword_frequencies(spark, tables_dir), list_dir)


def run_rate_reviews_with_frequency_vocabulary(spark: SparkSession, tables_dir: str, derived_dir: str) -> DataFrame:
    """Rate unrated reviews with the frequency vocabulary; append rating lines."""
    return publish_ratings(bayes_ratings(spark, tables_dir, vocabulary="frequency"), derived_dir)[0]


def run_merge_derived_ratings(spark: SparkSession, tables_dir: str, training_dir: str) -> None:
    """Append the merged real and derived ratings to the training ratings table."""
    merged_ratings(spark, tables_dir).write.mode("append").parquet(training_dir)


def titled_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's top 300 books with title and author, from ALS fitted on real plus
    review-derived ratings: the whole flow from unrated comments to a readable list.

    Titles come from the current catalog (latest revision per book); a book missing
    from the catalog keeps its row with NULL title and author.
    """
    from shelfwise.operators import latest, retrieval

    model, users, books = train_on_merged(merged_ratings(spark, tables_dir))
    top = retrieval.named_top_books(model.checkpoint(eager=True), users, books)
    catalog = latest.current_catalog(read_table(spark, tables_dir, "books")).select("book_id", "title", "author")
    # All users' lists are far longer than the catalog, so only the catalog is held in memory, part by part.
    return top.join(catalog.hint("shuffle_hash"), "book_id", "left").select("user_no", "rank", "book_id", "title", "author", "score")
