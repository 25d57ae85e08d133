from shelfwise.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"validate_book_ratings", "extract_keywords", "ingest_catalog_lines", "rank_books_for_users"} <= names
    assert not any(n.startswith("run_") for n in names)


def test_run_a_job_to_parquet(spark, sf_small, tmp_dir):
    main(["upsert_book_catalog", sf_small, f"{tmp_dir}/catalog"])
    out = spark.read.parquet(f"{tmp_dir}/catalog")
    assert out.count() == out.select("book_id").distinct().count() > 0
