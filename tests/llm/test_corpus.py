"""Each corpus operator against a brute-force version, on small rows with odd ones among them."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm import (
    bpe, components, exact_dedup, line_dedup, near_dedup, packing, plans, sanitise, secret_scan, sharding, toxicity, vector_search)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def table(spark, texts, more=""):
    rows = [(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), *(7 for c in more.split(",") if c)) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA + more)


def words(n, seed):
    return " ".join(random.Random(seed).choices(["ka", "mo", "ti", "re", "sul", "pan", "dor", "wex", "lim"], k=n))


LONG = words(20_000, 1)
#: A null text, empty and blank ones, repeated rows, a very long text and a null id.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (5, LONG), (None, "no id"), (6, "é😀 ONE"), (7, "One")]
CLASHES = ", key int, row int, digest int, runs int, bits int, spans int, held int, place int"


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_operators_return_every_odd_row(spark, rows):
    docs, n = table(spark, rows, CLASHES), len(rows)
    text = F.col("text")
    model = toxicity.Model(np.zeros(toxicity.LETTERS**3), -1.0)
    coder = bpe.ByteBpe()
    assert exact_dedup.exact_groups(docs).count() == n
    assert near_dedup.near_groups(docs).count() == n
    assert sharding.shard(docs, 1000).count() == n
    assert toxicity.toxicity(docs, model).count() == n
    personal = sanitise.personal_data(docs)
    assert personal.count() == n
    for same in (sanitise.redacted(docs, personal), line_dedup.without_repeated_lines(docs).drop("removed_lines")):
        assert same.columns == docs.columns
        assert sorted(same.collect(), key=str) == sorted(docs.collect(), key=str)
    found = docs.select(text, secret_scan.secrets(text, [0.0] * secret_scan.LETTERS**2).alias("s"), bpe.encoded(coder, text).alias("ids"))
    back = found.select("text", F.size("s").alias("n"), bpe.decoded(coder, F.col("ids")).alias("back")).collect()
    assert all(r.n == 0 and r.back == (r.text or "") for r in back)
    held = defaultdict(str)
    for made in packing.pack(docs, 500).collect():
        for i, start, piece in sorted(zip(made.doc_ids, made.starts, made.texts), key=str):
            held[i, start] += piece
    assert sum(map(len, held.values())) == sum(len(t or "") for _, t in rows)


def test_vector_search_equals_a_full_scan(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-99, 99, (300, 8))
    x[50:120] = x[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1, 2])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    found = vector_search.top_k(vectors, vectors.where("vec_id % 25 = 0"), 5, block_rows=64, query_rows=4).collect()
    want = set()
    for q in range(0, 300, 25):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(best)}
    assert {tuple(r) for r in found if r.query_id < 900} == want


def test_non_finite_vectors_take_no_part(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,)]
    made = spark.createDataFrame(rows, "v array<float>").select(vector_search.scaled_integers(F.col("v")).alias("v"))
    assert [r.v for r in made.collect()] == [[128, -1], None, None, None, None]


def test_secrets_by_format_and_by_model(spark):
    # Made-up credentials for the test.
    rng = random.Random(5)
    draw = lambda n: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=n))
    labelled = [(draw(24), True) for _ in range(300)] + [(w.replace(" ", "_"), False) for w in (words(6, i) for i in range(300))]
    ratios = secret_scan.train(spark.createDataFrame(labelled, "string string, random boolean"))
    new = draw(24)
    cases = {
        'the Token = "abcdefghijkl" x': "assign:4:25", "token=short": "", "AKIAABCDEFGHIJKLMN": "access:0:18",
        "secret: mytoken = kamotiresulpandorwex": "", "é 0123456789abcdef!": "hex:2:18", f"see {new} now": f"random:4:{4 + len(new)}",
        words(6, 999).replace(" ", "_"): "",
    }
    docs = spark.createDataFrame([(t,) for t in cases], "text string")
    found = docs.select("text", secret_scan.described(secret_scan.secrets(F.col("text"), ratios)).alias("s"))
    assert {r.text: r.s for r in found.collect()} == cases


def test_shards_fit_and_split_only_where_needed(spark):
    docs = table(spark, [(i % 40, "x" * (i % 7 + 1) * 10) for i in range(600)] + [(999, "y" * 5000)])
    rows = sharding.shard(docs, 2000).collect()
    size = defaultdict(int)
    for r in rows:
        size[r.shard] += r.bytes
    assert len(rows) == 601 and [r.bytes for r in rows if r.oversized] == [5000]
    assert all(n <= 2000 or n == 5000 for n in size.values())
    for a in size:
        assert not any(b != a and b.startswith(a) for b in size)
        if a:
            assert sum(n for s, n in size.items() if s.startswith(a[:-1])) > 2000
    assert {r.shard for r in sharding.shard(docs, 10**9).collect()} == {""}


def test_bpe_equals_the_library():
    import os
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng, coder = random.Random(2), bpe.ByteBpe()
    pool = [*map(chr, range(256)), " ", "　", "٣", "中", "😀", "́", "<|endoftext|>", "'s", " the", "  ", "aaaa"]
    texts = ["".join(rng.choices(pool, k=rng.randrange(30))) for _ in range(1500)] + [LONG, "a" * 3000, "the " * 50]
    made = coder.encode(texts)
    assert [m.tolist() for m in made] == [e.ids for e in theirs.encode_batch(texts, add_special_tokens=False)]
    assert [coder.decode(m) for m in made] == texts


def test_later_runs_of_lines_go_and_one_copy_stays(spark):
    block = [words(12, i) for i in range(5)]
    own = [words(15, 100 + i) for i in range(6)]
    docs = table(spark, [
        (1, "\n".join([own[0], *block, own[1]])), (2, "\n".join([own[2], *block, own[3]])),
        (3, "\n".join([own[4], block[0], own[5]])), (4, "\n".join([*block, "", *block]))])
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs, run_words=40, gram_words=15).collect()}
    assert left[1] == docs.where("doc_id = 1").first().text
    assert left[2] == "\n".join([own[2], own[3]])
    assert left[3] == "\n".join([own[4], block[0], own[5]])
    assert left[4].strip() == ""


def test_repeated_runs_go_though_an_earlier_text_holds_a_part(spark):
    rng, texts = random.Random(6), []
    for case in range(60):
        line = lambda n: " ".join(f"c{case}w{rng.randrange(10**6)}" for _ in range(n))
        passage = [line(20) for _ in range(3)]
        texts += [[line(20), passage[1], line(20)], [line(9), *passage, line(9)], [line(5), *passage]]
        long = [line(rng.randrange(1, 25)) for _ in range(20)]
        edited = [*long[:9], line(20), *long[10:]]
        texts += [long, edited, edited]
    docs = table(spark, [(i, "\n".join(t)) for i, t in enumerate(texts)])
    left = {r.doc_id: set(r.text.split("\n")) for r in line_dedup.without_repeated_lines(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        runs = [tuple(text[a:b]) for a in range(len(text)) for b in range(a + 1, len(text) + 1) if len(" ".join(text[a:b]).split()) >= 40]
        assert not left[i] & {line for run in runs if run in seen for line in run}
        seen.update(runs)
    assert set().union(*left.values()) - {""} == {line for text in texts for line in text}


def test_identifiers_and_terms_that_reveal_them(spark):
    # Made-up people and addresses for the test.
    texts = [(i, f"{words(8, i)} Zebulon wrote from z.b@mail.example.org {words(8, 50 + i)}") for i in range(6)]
    texts += [(10 + i, words(60, 200 + i)) for i in range(30)]
    texts += [(90, "at 10.0.0.256, 10.0.0.1 or +1 (555) 010-9999"), (91, "card 4111 1111 1111 1111, not 4111 1111 1111 1112")]
    docs = table(spark, texts)
    found = sanitise.personal_data(docs, reach=30)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    for i, text in texts[:6]:
        at = text.index("Zebulon")
        assert (4, at, at + 7) in spans[i] and any(k == 0 for k, _, _ in spans[i])
    assert all(spans[i] == [] for i, _ in texts[6:36])
    assert [k for k, _, _ in spans[90]] == [1, 3] and [k for k, _, _ in spans[91]] == [2]
    clean = {r.doc_id: r.text for r in sanitise.redacted(docs, found).collect()}
    assert "[revealing]" in clean[0] and "[email]" in clean[0] and "Zebulon" not in clean[0]
    assert clean[91] == "card [card], not 4111 1111 1111 1112"


def test_revealing_terms_go_wherever_they_stand(spark):
    # Made-up people and addresses for the test.
    texts = [(i, f"Zebulon {words(30, i)} Zebulon wrote from z.b@mail.example.org {words(30, 50 + i)} ZEBULON") for i in range(20)]
    texts += [(30, f"{words(9, 30)} zebulon {words(9, 31)}")] + [(100 + i, words(60, 200 + i)) for i in range(180)]
    docs = table(spark, texts)
    clean = {r.doc_id: r.text for r in sanitise.redacted(docs, sanitise.personal_data(docs)).collect()}
    assert not any("zebulon" in text.lower() for text in clean.values())
    assert clean[0].count("[revealing]") >= 3 and clean[30].count("[revealing]") == 1
    assert all(clean[i] == text for i, text in texts[21:])


def test_long_runs_without_a_match_are_scanned_quickly():
    assert sanitise.identifiers("a" * 300_000 + "9" * 300_000) == []


def test_near_groups_equal_all_pairs(spark):
    rng, texts = random.Random(4), []
    for base in range(6):
        start = words(120, base).split()
        for _ in range(40):
            copy = list(start)
            for _ in range(rng.randrange(9)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    docs = [*enumerate(texts), (500, texts[0].upper()), (501, "a b"), (502, "A  B"), (503, ""), (504, None)]
    sets = {i: set(near_dedup.shingles(t, 4).tolist()) for i, t in docs}
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    rows = near_dedup.near_groups(table(spark, docs), words=4).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(5, 9), (9, 7), (3, 3)], "a bigint, b bigint")
    made = {r.node: r.component for r in components.components(edges).collect()}
    assert made == {i: 100 for i in range(100, 161)} | {5: 5, 7: 5, 9: 5, 3: 3}


def test_bins_are_tight_and_free_of_conflicts():
    rng = random.Random(6)
    items = [(rng.randrange(1, 90), rng.choice("aaabcdefgh"), rng.randrange(150)) for _ in range(400)]
    bins = packing.best_fit(*zip(*items), capacity=100)
    assert sorted(i for b in bins for i in b) == list(range(400))
    for b in bins:
        assert sum(items[i][0] for i in b) <= 100
        assert len({items[i][1] for i in b}) == len({items[i][2] for i in b}) == len(b)
    assert sorted(map(sorted, packing.best_fit([60, 50, 40], "abc", "xyz", 100))) == [[0, 2], [1]]


def test_near_copies_are_packed_apart(spark, tmp_dir):
    texts = [(i, f"{words(60, i // 3)} end{i}") for i in range(30)] + [(40, " "), (41, None)]
    table(spark, texts).write.parquet(f"{tmp_dir}/documents.parquet")
    made = [r.doc_ids for r in plans.pack_documents(spark, tmp_dir).collect()]
    assert sorted(i for ids in made for i in ids) == [*range(30), 40]
    assert all(len({i // 3 for i in ids}) == len(ids) for ids in made) and max(map(len, made)) > 1


def test_exact_groups_when_hashes_collide(spark):
    texts = [(1, "Same"), (2, "sAME"), (3, "other"), (4, "OTHER"), (5, "É"), (6, "é"), (7, None), (8, "")]
    weak = lambda text: F.lit(b"x")
    for digest in (exact_dedup.folded_md5, weak):
        made = exact_dedup.exact_groups(table(spark, texts), order=F.bitwise_not("doc_id"), digest=digest).collect()
        assert {r.doc.doc_id: (r.keep_id, r.group_size) for r in made} == {
            1: (2, 2), 2: (2, 2), 3: (4, 2), 4: (4, 2), 5: (5, 1), 6: (6, 1), 7: (8, 2), 8: (8, 2)}
        assert {r.doc.doc_id for r in made if r.kept} == {2, 4, 5, 6, 8}


def test_toxicity_finds_held_out_and_disguised_insults(spark):
    # Made-up sentences for the test.
    insults = ["idiot", "moron", "loser"]
    rng = random.Random(8)
    rows = [(f"{words(20, i)} {rng.choice(insults) if i % 4 == 0 else 'ka'} {words(20, 900 + i)}", int(i % 4 == 0)) for i in range(500)]
    model = toxicity.train(spark.createDataFrame(rows[:400], "text string, label int"), landmarks=24)
    score = lambda t: model.score(np.array(model.margin(t)))
    assert np.mean([(score(t) >= 0.5) == label for t, label in rows[400:]]) > 0.97
    assert all(score(f"{words(9, 1)} {w} {words(9, 2)}") >= 0.5 for w in ("IDIOT!", "id-iot", "moxron"))
    spelled = ("i d i o t", "i..d..i..o..t", "M - O - R - O - N", "l***o***s***e***r")
    assert all(score(f"{words(9, 1)} {w} {words(9, 2)}") >= 0.5 for w in spelled)
    assert score(f"{words(9, 1)} k a m o {words(9, 2)}") < 0.5
    gapped = [score(f"{words(9, 1)} {w} {words(9, 2)}") for w in ("idxxiot", "moxxron", "loxxser")]
    assert min(gapped) >= 0.5, gapped
    assert score("") < 0.5 and score(None) < 0.5


def test_margins_equal_a_count_of_all_subsequences():
    rng = np.random.default_rng(4)
    model = toxicity.Model(rng.normal(size=toxicity.LETTERS**3), 0.25)

    def of_word(word):
        x, total, size = toxicity.codes(word), 0.0, 0.0
        for i, j, k in itertools.combinations(range(len(x)), 3):
            if k - i <= toxicity.SPAN:
                factor = toxicity.DECAY ** (k - i - 2)
                total += factor * model.weights[(x[i] * toxicity.LETTERS + x[j]) * toxicity.LETTERS + x[k]]
                size += factor**2
        return total / size**0.5 + model.bias

    for text in ("ka", "mo ti ka", "ka ka\tka", "Über-Größe 漢字 a1b2 " + "long" * 20, " \n one\u3000two  "):
        best = sorted({w.lower(): of_word(w) for w in text.split()}.values())[-2:]
        assert model.margin(text) == pytest.approx(np.mean(([-1.0] + best)[-2:]))
    assert model.margin(None) == model.margin(" ") == -1


def test_support_vectors_reach_the_least_loss(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4)).astype(np.float16)
    toxic, clean = (x[:, 0] > 0.5) * rng.integers(0, 4, 300).astype(float), rng.integers(0, 3, 300).astype(float)
    rows = [(float(t), float(c), bytearray(v.tobytes())) for t, c, v in zip(toxic, clean, x)]
    examples = spark.createDataFrame(rows, "toxic double, clean double, vector binary").repartition(5)
    w = toxicity.support_vectors(examples, 4, 1.0)

    def loss(w):
        margin = x.astype(float) @ w[:-1] + w[-1]
        return w[:-1] @ w[:-1] + toxic @ np.maximum(1 - margin, 0) ** 2 + clean @ np.maximum(1 + margin, 0) ** 2

    assert all(loss(w) <= loss(w + step) for step in rng.normal(size=(200, 5)) * 0.01)


def test_a_text_labelled_very_often_is_learnt_from_once(spark, monkeypatch):
    # Made-up sentences for the test.
    rows = [(f"{words(9, i)} {'idiot' if i % 4 == 0 else 'ka'}", int(i % 4 == 0)) for i in range(80)] + [("ka mo idiot", 1)] * 300
    scored, margins = [], toxicity.margins
    monkeypatch.setattr(toxicity, "margins", lambda texts, *more: scored.append(texts.count()) or margins(texts, *more))
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"), most_texts=100, landmarks=24)
    assert scored == [81]
    assert model.score(np.array(model.margin("mo idiot ti"))) >= 0.5 > model.score(np.array(model.margin("mo ka ti")))


def test_stages_run_in_turn(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    before = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        fewer = stage(spark, docs, sf_small)
        assert fewer.columns == before and 0 < fewer.count() <= docs.count(), name
    made = corpus_pipeline.run(spark, sf_small)
    assert made.count() > 0 and made.agg(F.max("size")).first()[0] <= 8192
