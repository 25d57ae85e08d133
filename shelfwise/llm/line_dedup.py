"""Repeated runs of lines: fingerprints find them, and the first copy of each stays.

Everything here is a DataFrame operation, so texts stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.rows import row_key, settled, written


def word_count(line: Column) -> Column:
    """Parts between spaces; 0 for a blank line."""
    line = F.trim(line)
    return F.when(line == "", 0).otherwise(F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1)


def fingerprints(lines: DataFrame, run_words: int, gram_words: int) -> DataFrame:
    """Hashed runs of every document: ``gram``, ``id``, ``doc`` and ``at``, the line where each begins.

    A gram is the shortest run of lines from a line on with ``gram_words`` words. In each
    shortest run with ``run_words`` words, the gram with the smallest hash is selected. The
    choice depends on nothing outside the run, so equal runs select equal grams.

    An earlier text may hold such a gram without the run around it. So each shortest run with
    ``run_words`` words that starts or ends at a line is hashed as a whole too. These runs
    cover every line of a longer one.
    """
    in_doc = Window.partitionBy("doc").orderBy("at")
    placed = lines.withColumn("upto", F.sum("words").over(in_doc)).withColumn("before", F.col("upto") - F.col("words")).withColumn(
        "all", F.sum("words").over(Window.partitionBy("doc")))
    ahead = lambda words: Window.partitionBy("doc").orderBy("before").rangeBetween(0, words)
    behind = Window.partitionBy("doc").orderBy("upto").rangeBetween(1 - run_words, 0)
    grams = placed.withColumn("gram", F.when(
        F.col("all") - F.col("before") >= gram_words, F.xxhash64(F.collect_list("check").over(ahead(gram_words - 1)))))
    whole = lambda window: F.xxhash64(F.collect_list("code").over(window)).alias("gram")
    fits = F.col("all") - F.col("before") >= run_words
    found = F.array(
        F.when(fits, F.min(F.struct("gram", "at")).over(ahead(run_words - gram_words))),
        F.when(fits, F.struct(whole(ahead(run_words - 1)), "at")),
        F.when(F.col("upto") >= run_words, F.struct(whole(behind), F.min("at").over(behind).alias("at"))))
    return (
        grams.select("id", "doc", found.alias("found")).select("id", "doc", F.explode("found").alias("found"))
        .where("found is not null").select("found.gram", "id", "doc", "found.at").distinct()
    )


def same_ahead(a: Column, b: Column) -> Column:
    """How many elements the arrays have in common from their beginning."""
    n = F.least(F.size(a), F.size(b))
    differs = F.array_position(F.zip_with(F.slice(a, 1, n), F.slice(b, 1, n), lambda x, y: x == y), False)
    return F.when(differs == 0, n).otherwise(differs.cast("int") - 1)


def repeated_runs(docs: DataFrame, id_col: str, text_col: str, run_words: int, gram_words: int) -> DataFrame:
    """``doc`` (a row key) and ``runs``, the first and last line number of each repeated run."""
    numbered = docs.select(
        row_key(id_col, text_col).alias("doc"), F.col(id_col).alias("id"),
        F.split(F.col(text_col), "\n").alias("parts"),
    ).select("doc", "id", F.posexplode("parts").alias("line", "content")).select("doc", "id", "line", word_count(F.col("content")).alias("words"), F.xxhash64("content").alias("code"), F.hash("content").alias("check"))
    by_doc = Window.partitionBy("doc").orderBy("line")
    lines = written(
        numbered.where("words > 0").repartition("doc").dropDuplicates(["doc", "line"])
        .withColumn("at", F.row_number().over(by_doc)), "lines")
    grams = written(fingerprints(lines, run_words, gram_words), "grams")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "doc", "at")
    first = grams.groupBy("gram").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    matches = (
        grams.join(first, "gram").where("doc != first.doc or at != first.at")
        .select("doc", "at", F.col("first.doc").alias("source"), F.col("first.at").alias("from"))
    )
    # Matches of neighbouring lines with neighbouring lines extend to the same run: the first is enough.
    along = Window.partitionBy("doc").orderBy("source", F.col("at") - F.col("from"), "at")
    last = F.lag(F.struct("source", (F.col("at") - F.col("from")).alias("shift"), "at")).over(along)
    matches = matches.withColumn("last", last).where(
        "last is null or last.source != source or last.shift != at - from or last.at < at - 1").drop("last")
    arrays = lines.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("at", "line", "code"))).alias("lines")).select(
        "doc", F.col("lines.line").alias("numbers"), F.col("lines.code").alias("codes"))
    sources = arrays.select(F.col("doc").alias("source"), F.col("codes").alias("theirs"))
    ahead = same_ahead(F.slice("codes", F.col("at"), F.size("codes")), F.slice("theirs", F.col("from"), F.size("theirs")))
    behind = same_ahead(F.reverse(F.slice("codes", F.lit(1), F.col("at") - 1)), F.reverse(F.slice("theirs", F.lit(1), F.col("from") - 1)))
    number = lambda at: F.get("numbers", at - 1)
    runs = (
        matches.join(sources, "source").join(arrays, "doc").where(ahead > 0)
        .select("doc", F.struct(number(F.col("at") - behind).alias("start"), number(F.col("at") + ahead - 1).alias("end")).alias("run"))
        .distinct())
    return runs.groupBy("doc").agg(F.collect_list("run").alias("runs"))


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_words: int = 40, gram_words: int = 15,
) -> DataFrame:
    """Deletes from each text the runs of lines that an earlier text, or line, already has.

    Earlier means a smaller id, then a smaller line number. Every repeated run of whole lines
    with ``run_words`` words or more is found, shorter ones of at least ``gram_words`` words
    perhaps. A match is extended line by line in both directions before it is deleted, and a
    deleted line always equals an earlier one, so one copy of every line stays.

    Returns the columns of ``docs``, with the new text, and ``removed_lines``. A text of which
    nothing is left becomes empty. Blank lines count only within a run. Null texts stay null.
    Repeated rows (equal id and text) are treated as one and get the same text. A fingerprint
    that very many texts share is joined with its first place only; that place holds all of a
    run that was hashed as a whole.
    """
    runs = settled(docs.sparkSession, lambda: repeated_runs(docs, id_col, text_col, run_words, gram_words), "runs")
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_key(id_col, text_col).alias("doc"))
    in_run = lambda i: F.exists("runs", lambda run: (run.start <= i) & (i <= run.end))
    lines = F.split(F.col(f"row.{text_col}"), "\n")
    left = F.when(F.col("runs").isNotNull(), F.filter(lines, lambda line, i: ~in_run(i)))
    # Texts are shuffled at every size, since the runs are too many to broadcast in a large corpus.
    changed = held.join(runs.hint("merge"), "doc", "left").select(
        "row", F.when(F.col("runs").isNotNull(), F.size(lines)).alias("before"), left.alias("left"))
    text = F.when(F.col("left").isNull(), F.col(f"row.{text_col}")).otherwise(F.array_join("left", "\n"))
    return changed.select(
        *[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns],
        F.when(F.col("left").isNull(), 0).otherwise(F.col("before") - F.size("left")).alias("removed_lines"))
