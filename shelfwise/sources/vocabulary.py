"""The keyword list a person edits: reading it back into a vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import is_blank

# A term is the first maximal run of characters other than parentheses, apostrophe
# and comma, so "('plot', 31)", "plot,31" and "plot" all give "plot".
TERM_RUN = r"[^()',]+"


def number_terms(terms: DataFrame) -> DataFrame:
    """``term, term_id``: distinct terms numbered from 0 in binary order.

    Only used on vocabularies bounded by a size limit, so one ordered partition is fine.
    """
    return terms.select("term").distinct().withColumn(
        "term_id", (F.row_number().over(Window.orderBy("term")) - 1).cast("int")
    )


def vocabulary_from_lines(lines: DataFrame, size: int = 1000) -> DataFrame:
    """Vocabulary from the first ``size`` lines (by ``line_no``) of an edited list.

    Blank and repeated lines count towards the limit; a line whose first run is only
    white space (a leading space) or that has no run gives no term. Terms are kept
    exactly and repeated terms count once.
    """
    first = lines.orderBy("line_no").limit(size)
    term = F.regexp_extract(F.col("line"), TERM_RUN, 0)
    terms = first.select(term.alias("term")).where((F.col("term") != "") & ~is_blank(F.col("term")))
    return number_terms(terms)


def read_list_lines(spark, path: str) -> DataFrame:
    """``line_no, line`` of a keyword list written as text files, numbered from 1 in
    file-name order and then line order (as a list split into part files is read)."""
    from shelfwise.operators.indexing import number_rows
    from shelfwise.sources.landing import read_text_lines

    lines = read_text_lines(spark, path)
    numbered = number_rows(lines, [F.col("file_name"), F.col("line_no").alias("_line")], "_n", start=1)
    return numbered.select(F.col("_n").alias("line_no"), "line")
