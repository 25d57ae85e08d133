"""Source divergences against plain SQL, on the tables and on odd rows."""

import duckdb
import pytest

from shelfwise.llm import plans, source_audit
from tests.compare import assert_same_rows, rows_of_spark, rows_of_sql

SCHEMA = "doc_id bigint, text string, lang string, source string, n bigint, total int"


def in_sql(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return rows_of_sql(con, source_audit.DIVERGENCE_SQL)


def test_query_equals_its_sql(spark, tables):
    assert_same_rows(rows_of_spark(plans.audit_sources(spark, tables)), in_sql(f"{tables}/documents.parquet"))


@pytest.mark.parametrize("n", [0, 60])
def test_odd_rows_and_many_small_slices(spark, tmp_dir, n):
    texts = ["Ab ab É-é x", None, "", " \n1", "ab " * 3000, "ÀB àb ab", "x y z 2 Ab"]
    rows = [(i // 2, texts[i % 7], [None, "en", ""][i % 3], [None, "", "s", "t"][i % 4], 1, 2) for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.withColumn("doc_id", docs.doc_id * 0 + docs.n).selectExpr(
        "row_number() over (order by text, lang, source) AS doc_id", "text", "lang", "source").write.parquet(f"{tmp_dir}/documents")
    assert_same_rows(rows_of_spark(source_audit.divergences(docs)), in_sql(f"{tmp_dir}/documents/*.parquet"))


def test_small_units_and_partial_sums_give_the_same(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").selectExpr("coalesce(text, '') text", "lang", "source")
    terms = source_audit.kept_terms(docs, 3)
    groups = terms.selectExpr("lang", "explode(sources) s").groupBy("lang", "s.source").agg({"s.n": "sum"}).toDF("lang", "source", "total")
    langs = terms.groupBy("lang").agg({"term": "count", "in_lang": "sum"}).toDF("lang", "kept", "lang_total").selectExpr("lang", "kept - 1 kept", "lang_total")
    whole = source_audit.pair_divergences(terms, groups, langs)
    parts = source_audit.pair_divergences(terms, groups, langs, slice_terms=50, width=3)
    assert_same_rows(rows_of_spark(parts), rows_of_spark(whole))
    few = source_audit.counted(docs, most_terms=5).groupBy("lang", "source", "term").agg({"n": "sum", "docs": "sum"})
    all_ = source_audit.counted(docs).groupBy("lang", "source", "term").agg({"n": "sum", "docs": "sum"})
    assert_same_rows(rows_of_spark(few), rows_of_spark(all_))
