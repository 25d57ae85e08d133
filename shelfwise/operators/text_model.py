"""The text model: IDF, vocabulary, term likelihoods and class prior, kept together.

Scoring a document depends only on the saved model, never on the batch it arrives
in: its keywords use the stored IDF (unseen terms score with df = 0).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from shelfwise.functions.text import tokens
from shelfwise.operators import keywords as kw
from shelfwise.operators import naive_bayes as nb
from shelfwise.session import path_exists

_PARTS = ("idf", "vocabulary", "likelihoods", "meta")


@dataclass
class TextModel:
    idf: DataFrame
    n_docs: int
    vocabulary: DataFrame
    likelihoods: DataFrame
    prior1: float
    top_k: int = kw.TOP_K
    n_terms: int = 0
    #: How a text column is split into tokens. It is not saved with the model.
    split: Callable[[Column], Column] = tokens

    def keywords(self, docs: DataFrame, keys: Sequence[str], text: str, carry: Sequence[str] = ()) -> DataFrame:
        return kw.extract_keywords(docs, self.idf, self.n_docs, keys, text, self.top_k, carry, self.split)

    def classify(self, docs: DataFrame, keys: Sequence[str], text: str, carry: Sequence[str] = ()) -> DataFrame:
        """``keys..., carry..., score0, score1, class`` for every document."""
        return nb.classify(docs, self.keywords(docs, keys, text), self.likelihoods, self.prior1, keys, carry,
                           broadcast=self.n_terms <= nb.BROADCAST_TERMS)

    def save(self, path: str, overwrite: bool = False) -> None:
        """Write the model as one directory; an existing one is kept unless ``overwrite``."""
        spark = self.idf.sparkSession
        if not overwrite and path_exists(spark, path):
            raise FileExistsError(f"text model directory already exists: {path}")
        mode = "overwrite" if overwrite else "errorifexists"
        self.idf.write.mode(mode).parquet(f"{path}/idf")
        self.vocabulary.write.mode(mode).parquet(f"{path}/vocabulary")
        self.likelihoods.write.mode(mode).parquet(f"{path}/likelihoods")
        spark.createDataFrame(
            [(self.n_docs, self.prior1, self.top_k, self.n_terms)], "n_docs long, prior1 double, top_k int, n_terms long"
        ).coalesce(1).write.mode(mode).json(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TextModel":
        meta = spark.read.schema("n_docs long, prior1 double, top_k int, n_terms long").json(f"{path}/meta").first()
        return TextModel(
            idf=spark.read.parquet(f"{path}/idf"),
            n_docs=meta["n_docs"],
            vocabulary=spark.read.parquet(f"{path}/vocabulary"),
            likelihoods=spark.read.parquet(f"{path}/likelihoods"),
            prior1=meta["prior1"],
            top_k=meta["top_k"],
            n_terms=meta["n_terms"],
        )


def fit_text_model(corpus: DataFrame, training: DataFrame, keys: Sequence[str], text: str,
                   vocabulary: DataFrame | None = None, top_k: int = kw.TOP_K,
                   vocabulary_size: int = kw.VOCABULARY_SIZE, split: Callable[[Column], Column] = tokens) -> TextModel:
    """Fit IDF on ``corpus`` and Naive Bayes on ``training`` (which has a ``label``).

    Without a ``vocabulary`` the ``vocabulary_size`` most frequent training keywords
    are used. The IDF and the likelihoods are checkpointed to the shared folder: both
    are reused, and the IDF would otherwise be refitted from the whole corpus.
    """
    prior1 = nb.class_prior(training.select("label"))
    idf, n_docs = kw.fit_idf(corpus, text, split)
    idf = idf.checkpoint(eager=True)
    train_kw = kw.extract_keywords(training, idf, n_docs, keys, text, top_k, carry=["label"], split=split)
    if vocabulary is None:
        vocabulary = kw.top_vocabulary(kw.keyword_frequencies(train_kw), vocabulary_size)
    vocabulary = vocabulary.checkpoint(eager=True)
    n_terms = vocabulary.count()
    likelihoods = nb.train(train_kw, vocabulary, prior1, broadcast=n_terms <= nb.BROADCAST_TERMS)
    return TextModel(idf, n_docs, vocabulary, likelihoods.checkpoint(eager=True), prior1, top_k, n_terms, split)
