from shelfwise.sources import landing
from shelfwise.sources.vocabulary import vocabulary_from_lines

LINES = "file_name string, line_no long, line string"


def lines(spark, texts):
    """Landed lines made up for the tests, numbered from 1 in one file."""
    return spark.createDataFrame([("f.txt", i + 1, t) for i, t in enumerate(texts)], LINES)


def test_rating_lines_keep_parsable_and_quarantine_rest(spark):
    df = lines(spark, ["u,1,5", " 7 ,2, 5", "u,1", "u,1,4.0", "u,b12,3", "u,+3,05,extra", "", "u,1,3\r",
                       "u,99999999999999999999,1", "u,1,99999999999"])
    good, bad = landing.rating_lines(df)
    got = sorted(tuple(r) for r in good.select("line_no", "user_no", "book_id", "rating").collect())
    assert got == [(1, "u", 1, 5), (2, " 7 ", 2, 5), (6, "u", 3, 5), (8, "u", 1, 3)]
    assert sorted(r.line_no for r in bad.collect()) == [3, 4, 5, 7, 9, 10]


def test_rated_comment_lines(spark):
    df = lines(spark, ["u##*##1##*##none##*##text", " u ##*##05##*## 5##*##  hello  ", "u##*##1##*##5",
                       "u##*##1##*##5##*##a##*##b", "u##*##x##*##5##*##"])
    rows, bad = landing.rated_comment_lines(df)
    got = {r.line_no: (r.user_no, r.book_id, r.rating, r.comment) for r in rows.collect()}
    assert got[1] == ("u", 1, None, "text")
    assert got[2] == (" u ", 5, 5, "  hello")
    assert got[4] == ("u", 1, 5, "a")
    assert got[5] == ("u", None, 5, "")
    assert [r.line_no for r in bad.collect()] == [3]


def test_unrated_comment_lines(spark):
    df = lines(spark, ["u##*##1##*##a##*##b", "u##*##1##*##", "u##*##1", "u##*##b1##*##t", "u##*##2##*## padded \r"])
    rows, bad = landing.unrated_comment_lines(df)
    got = {r.line_no: (r.user_no, r.book_id, r.comment) for r in rows.collect()}
    assert got == {1: ("u", 1, "a"), 2: ("u", 1, ""), 5: ("u", 2, " padded ")}
    assert {r.line_no: r.reason for r in bad.collect()} == {3: "short", 4: "bad_book"}


def test_catalog_last_line_wins_in_file_order(spark):
    df = spark.createDataFrame(
        [("a.txt", 1, "1,Old"), ("a.txt", 2, "2,x,y"), ("b.txt", 1, "1,New,tag"), ("a.txt", 3, "3"),
         ("a.txt", 4, "b1,z"), ("a.txt", 10, "2,later\r")], LINES)
    catalog, bad = landing.catalog_lines(df)
    assert {r.book_id: r.attrs for r in catalog.collect()} == {1: ["New", "tag"], 2: ["later"], 3: []}
    assert [r.line for r in bad.collect()] == ["b1,z"]


def test_edited_vocabulary_rules(spark):
    texts = ["('aa', 3)", "('aa', 2)", "('bb', 1)", "cc,4", "dd", " ('ee', 1)", "", "('Ff x', 2)"]
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_no int, line string")
    assert {r.term: r.term_id for r in vocabulary_from_lines(df, size=2).collect()} == {"aa": 0}
    full = {r.term: r.term_id for r in vocabulary_from_lines(df).collect()}
    assert full == {"Ff x": 0, "aa": 1, "bb": 2, "cc": 3, "dd": 4}


def test_text_files_keep_line_numbers_and_carriage_returns(spark, tmp_dir):
    with open(f"{tmp_dir}/batch.txt", "w", newline="") as fh:
        fh.write("a,1,5\r\nb,2,4\n\nc,3,1\rx\n")
    got = sorted((r.line_no, r.line) for r in landing.read_text_lines(spark, tmp_dir).collect())
    assert got == [(1, "a,1,5\r"), (2, "b,2,4"), (3, ""), (4, "c,3,1\rx")]


def test_large_text_files_are_numbered_across_splits(spark, tmp_dir):
    want = []
    for name, n in (("a.txt", 500), ("b.txt", 3), ("c.txt", 0)):
        lines = [f"{i} " + "x" * (i * 7 % 40) + ("\r" if i % 3 else "") if i % 11 else "" for i in range(n)]
        want += [(name, i + 1, line) for i, line in enumerate(lines)]
        with open(f"{tmp_dir}/{name}", "w", newline="") as file:
            file.write("".join(line + "\n" for line in lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = landing.read_text_lines(spark, tmp_dir)
        assert spark.read.text(tmp_dir, lineSep="\n").rdd.getNumPartitions() > 5
        assert sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.line) for r in lines.collect()) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
