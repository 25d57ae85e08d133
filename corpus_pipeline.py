"""From raw documents to training sequences: filter, deduplicate, sanitise and pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last return
the columns of ``documents``. ``run`` writes each stage's result to the shared scratch folder
and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import line_dedup, near_dedup, packing, plans, sanitise, toxicity
from shelfwise.llm.rows import written
from shelfwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not likely toxic, by a model learnt from the labelled ones."""
    model = plans.toxicity_model(spark, tables_dir)
    # Columns go by number past the scorer, so their names don't matter.
    names = [f"c{i}" for i in range(len(docs.columns))]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)]).alias("doc"), "text")
    kept = toxicity.toxicity(keyed, model, id_col="doc").where("score < 0.5")
    return kept.select(*[F.col(f"doc.{n}").alias(c) for c, n in zip(docs.columns, names)])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one has; emptied ones go."""
    left = line_dedup.without_repeated_lines(docs)
    return left.where("removed_lines = 0 or trim(text) != ''").drop("removed_lines")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    # Rows are numbered by their content, so that null and repeated ids are told apart.
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    gone = near_dedup.near_groups(keyed.select("_row", "text"), id_col="_row").where("not kept").select("_row").distinct()
    return keyed.join(gone, "_row", "left_anti").drop("_row")


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data, and terms that reveal it, replaced by their kind."""
    return sanitise.redacted(docs, sanitise.personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of the documents that are left."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
