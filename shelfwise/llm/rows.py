"""Steps that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import delete_folder, scratch_path


#: The scratch tables of every :func:`discarded` step under way, innermost last.
STEPS: ContextVar[tuple[list[str], ...]] = ContextVar("steps", default=())


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared scratch folder and reads it back.

    What follows then depends on files that every executor sees, not on the steps before.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    if steps := STEPS.get():
        steps[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def discarded(spark: SparkSession) -> Iterator[None]:
    """Deletes the scratch tables written in the block once it has ended well."""
    outer, made = STEPS.get(), []
    STEPS.set((*outer, made))
    try:
        yield
    finally:
        STEPS.set(outer)
    for path in made:
        delete_folder(spark, path)


def settled(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Writes what ``make`` returns, then deletes the scratch tables that it wrote on the way."""
    outer = STEPS.get()
    with discarded(spark):
        df = make()
        STEPS.set(outer)
        return written(df, name)


def row_key(id_col: str, text_col: str) -> Column:
    """128 bits that only rows with the same id and text share; nulls differ from empty texts."""
    part = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-"))
    return F.unhex(F.md5(F.concat(part(id_col), F.lit("\n"), part(text_col))))
