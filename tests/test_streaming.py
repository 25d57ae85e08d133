import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators import keywords as kw
from shelfwise.operators.validation import valid_ratings
from shelfwise.streaming import lines as line_stream
from shelfwise.streaming import ratings as rating_stream
from shelfwise.streaming import reviews as review_stream

SCHEMA = "user_no string, book_id long, rating int, rated_at timestamp, ingested_at timestamp, channel string"


def _ratings(spark):
    # Ratings made up for the test: repeats, a re-rating, invalid rows and a late row.
    t = dt.datetime(2020, 1, 1)
    h = dt.timedelta(hours=1)
    rows = [
        ("u", 1, 5, t, t, "web"), ("u", 1, 5, t, t, "web"),            # exact repeat
        ("u", 1, 3, t + h, t + 2 * h, "app"),                           # re-rating
        ("v", 2, 4, None, t + 3 * h, "web"), ("", 2, 4, t, t + 3 * h, "web"),
        ("w", None, 4, t, t + 4 * h, "web"), ("w", 3, 9, t, t + 5 * h, "legacy"),
        ("u", 1, 4, t - 90 * 24 * h, t + 30 * 24 * h, "import"),        # late, older rating
        ("v", 2, 4, None, t + 3 * h, "web"),                            # repeat in a later file
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _land(df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_ingest_ratings_exactly_once_across_restart(spark, tmp_dir):
    data = _ratings(spark)
    src, table, quarantine, ckpt = (f"{tmp_dir}/{n}" for n in ("src", "table", "quarantine", "ckpt"))
    _land(data.limit(4), src, 2)
    q = rating_stream.ingest_ratings(rating_stream.rating_file_stream(spark, src, 1), table, quarantine, ckpt)
    q.awaitTermination()
    _land(data.subtract(data.limit(4)).unionByName(data.limit(2)), src, 3)
    q = rating_stream.ingest_ratings(rating_stream.rating_file_stream(spark, src, 1), table, quarantine, ckpt)
    q.awaitTermination()
    got = sorted(map(tuple, rating_stream.read_ingested_ratings(spark, table).collect()), key=str)
    want = sorted(map(tuple, valid_ratings(data).distinct().collect()), key=str)
    assert got == want


def test_a_feed_delivered_again_is_not_broadcast(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(rating_stream, "BROADCAST_REPEATS", 1)
    hinted, hint = [], F.broadcast
    monkeypatch.setattr(F, "broadcast", lambda df: hinted.append(df) or hint(df))
    data = _ratings(spark)
    src, table, quarantine, ckpt = (f"{tmp_dir}/{n}" for n in ("src", "table", "quarantine", "ckpt"))
    for _ in range(2):
        _land(data, src, 1)
        rating_stream.ingest_ratings(rating_stream.rating_file_stream(spark, src, 1), table, quarantine, ckpt).awaitTermination()
    got = sorted(map(tuple, rating_stream.read_ingested_ratings(spark, table).collect()), key=str)
    assert got == sorted(map(tuple, valid_ratings(data).distinct().collect()), key=str)
    assert not hinted


def test_rating_text_files_processed_once(spark, tmp_dir):
    src, good, bad, ckpt = (f"{tmp_dir}/{n}" for n in ("src", "good", "bad", "ckpt"))
    import os

    os.makedirs(src)
    with open(f"{src}/batch-000.txt", "w", newline="") as fh:
        fh.write("a,1,5\r\nb,x,4\n")
    q = line_stream.ingest_rating_lines(line_stream.text_file_stream(spark, src), good, bad, ckpt, feed=None)
    q.awaitTermination()
    with open(f"{src}/batch-001.txt", "w", newline="") as fh:
        fh.write("c,2,3\n\n")
    q = line_stream.ingest_rating_lines(line_stream.text_file_stream(spark, src), good, bad, ckpt, feed=None)
    q.awaitTermination()
    rows, quarantined = line_stream.read_ingested_lines(spark, good, bad)
    assert sorted((r.user_no, r.book_id, r.rating) for r in rows.collect()) == [("a", 1, 5), ("c", 2, 3)]
    assert sorted(r.line for r in quarantined.collect()) == ["", "b,x,4"]


def test_keyword_counts_stream_equals_batch(spark, tmp_dir):
    rows = [(i, "u", 1, 5 if i % 2 else None, f"good plot {'twist' * (i % 3)} story{i % 4}",
             dt.datetime(2020, 1, 1) + dt.timedelta(days=i), "en", 0) for i in range(30)]
    reviews = spark.createDataFrame(rows, "review_id long, user_no string, book_id long, stars int, body string, "
                                          "posted_at timestamp, lang string, votes int")
    idf, n = kw.fit_idf(reviews, "body")
    idf = idf.checkpoint(eager=True)
    src, counts, ckpt = (f"{tmp_dir}/{n_}" for n_ in ("src", "counts", "ckpt"))
    for chunk in (reviews.where("review_id < 12"), reviews.where("review_id >= 12")):
        _land(chunk, src, 2)
        q = review_stream.count_keywords(review_stream.review_file_stream(spark, src, 1), idf, n, counts, ckpt)
        q.awaitTermination()
    got = {r.term: r.freq for r in review_stream.read_keyword_frequencies(spark, counts).collect()}
    rated = reviews.where(F.col("stars").isNotNull())
    want = {r.term: r.freq for r in kw.keyword_frequencies(kw.extract_keywords(rated, idf, n, ["review_id"], "body")).collect()}
    assert got == want


def test_compacted_current_ratings_equal_the_merged_log(spark, tmp_dir):
    data = _ratings(spark)
    src, log, ckpt, out = (f"{tmp_dir}/{n}" for n in ("src", "log", "ckpt", "out"))
    _land(data, src, 3)
    rating_stream.upsert_current_ratings(rating_stream.rating_file_stream(spark, src, 1), log, ckpt).awaitTermination()
    rating_stream.compact_current_ratings(spark, log, out)
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    assert got == sorted(map(tuple, rating_stream.read_current_ratings(spark, log).collect()), key=str)
