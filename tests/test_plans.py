"""Plan invariants: core jobs stay inside the JVM and read only the columns they need."""

import pytest
from shelfwise.plans import reviews
from shelfwise.sources import landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_input_partitioning(spark, sf_small):
    from shelfwise.operators import keywords as kw

    table = spark.read.parquet(f"{sf_small}/reviews.parquet")
    shuffled = table.repartition(7, "votes")
    idf_a, n_a = kw.fit_idf(table, "body")
    idf_b, n_b = kw.fit_idf(shuffled, "body")
    a = kw.extract_keywords(table, idf_a, n_a, ["review_id"], "body").select("review_id", "rank", "term")
    b = kw.extract_keywords(shuffled, idf_b, n_b, ["review_id"], "body").select("review_id", "rank", "term")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))

    lines = spark.read.parquet(f"{sf_small}/landing_lines.parquet").where("feed = 'catalog'")
    one = landing.catalog_lines(lines.coalesce(1))[0]
    many = landing.catalog_lines(lines.repartition(5))[0]
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
