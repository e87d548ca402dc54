"""Text operators against plain-Python versions, on texts made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lograft.llm import language, mixing, packing, passages, personal, reputation, sharding, text_dedup, tokens

SCHEMA = "doc_id long, text string, size string, keys int, part int, kind string"
ODD = [(901, None), (902, ""), (903, " \n"), (904, "x"), (905, "y " * 30000), (905, "y " * 30000), (None, "no id " * 60)]


def table(spark, rows):
    """Documents with columns whose names clash with those the operators use."""
    return spark.createDataFrame([(*r, "s", 1, 2, "k") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [" ".join(word() for _ in range(rng.randint(3, 200))) for _ in range(60)]
    near = [" ".join([*t.split()[:-1], "changed"]) for t in texts[:20]]
    passage = " ".join(word() for _ in range(70))
    shared = [f"{t} {passage} {word()}" for t in texts[20:40]]
    return [*enumerate([*texts, *near, *texts[:10], *shared, "la la " * 40, "la la " * 90]), *ODD]


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def test_near_duplicates_equal_brute_force(spark, rows):
    got = {r.doc_id: r.class_id for r in text_dedup.near_duplicates(table(spark, rows)).collect()}
    bags = {}
    for i, t in rows:
        w = words(t)
        bags[i] = Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter()
    root = {i: i for i in bags}
    for _ in range(4):
        for a in bags:
            for b in bags:
                if None not in (a, b) and bags[a] and sum((bags[a] & bags[b]).values()) >= 0.8 * sum((bags[a] | bags[b]).values()):
                    root[a] = root[b] = min(root[a], root[b])
    assert got == root
    assert text_dedup.near_duplicates(table(spark, rows).limit(0)).count() == 0


def test_links_in_a_large_family_of_similar_texts_are_found(spark):
    rng = random.Random(6)
    part = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12))
    slots = [[part() for _ in range(3 if k % 2 else 1)] for k in range(16)]
    picks = sorted({tuple(rng.randrange(len(s)) for s in slots) for _ in range(400)}, key=lambda p: rng.random())
    # Texts that differ in one part are 0.84 alike, in two 0.71.
    root = list(range(len(picks)))
    near = [(a, b) for a in root for b in range(a) if sum(x != y for x, y in zip(picks[a], picks[b], strict=True)) == 1]
    for _ in picks:
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    df = spark.createDataFrame([(i, " ".join(s[k] for s, k in zip(slots, p, strict=True))) for i, p in enumerate(picks)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in text_dedup.near_duplicates(df).collect()}
    assert [got[i] for i in range(len(picks))] == root


def hidden_pairs(spark):
    """Texts 0.72 alike that each have one partner at 0.83, so partners seldom stand together in a bucket."""
    rng = random.Random(8)
    part = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    common = part(124)
    pairs = [part(10) for _ in range(300)]
    rows = [(i, f"{common} {pairs[i % 300]} {part(13)}") for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_every_pair_hidden_in_a_large_bucket_is_found(spark):
    got = {r.doc_id: r.class_id for r in text_dedup.near_duplicates(hidden_pairs(spark)).collect()}
    assert got == {i: i % 300 for i in range(600)}


def test_the_pipeline_keeps_one_text_of_every_hidden_pair(spark):
    kept = corpus_pipeline.without_duplicates(spark, hidden_pairs(spark), "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(300))


def test_all_texts_of_different_groups_meet_in_cells(spark):
    group = dict(enumerate([0] * 6 + [6, 7, 7, 9])) | {k + 100: g + 100 for k, g in enumerate([0] * 6 + [6, 7, 7, 9])}
    size = lambda doc: 100 if doc < 100 else text_dedup.SIDE // 3
    rows = [(key, doc, g, size(doc)) for key, first in ((1, 0), (2, 100), (3, 0)) for doc, g in group.items() if first <= doc < first + 10]
    cells = text_dedup._cells(spark.createDataFrame(rows, "key long, doc long, group long, size long")).collect()
    sides = {(r.key, r.i, r.j): ([], []) for r in cells}
    for r in cells:
        sides[r.key, r.i, r.j][r.is_left].append(r.doc)
    met = {frozenset((a, b)) for right, left in sides.values() for a in left for b in right if group[a] != group[b]}
    assert met == {frozenset((a, b)) for a in group for b in group if group[a] != group[b] and size(a) == size(b)}
    # Two buckets hold the same short texts; one of them is a single cell with each text once a side.
    assert sum(r.doc < 100 for r in cells) == 10 + 4


def test_all_similarities_equal_those_of_pairs(rows):
    texts = [t for i, t in rows if i is not None and t and t.strip()]
    left, right = texts[::3], texts[1::2]
    pairs = text_dedup.bag_similarity([a for a in left for _ in right], right * len(left))
    assert (text_dedup.all_similarities(left, right).ravel() == pairs).all() and (pairs > 0.5).any()


def test_repeated_passages_equal_brute_force(spark, rows):
    got = passages.remove_repeated_passages(table(spark, rows)).collect()
    first = {}
    for i, t in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for k in range(len(words(t)) - 49):
            first.setdefault(tuple(words(t)[k : k + 50]), i)
    text_of = dict(rows)
    assert len(got) == len(rows) and sum(r.n_removed for r in got) > 1000
    for r in got:
        w = words(text_of[r.doc_id])
        gone = {j for k in range(len(w) - 49) if r.doc_id is not None and first[tuple(w[k : k + 50])] < r.doc_id for j in range(k, k + 50)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
        assert r.kept_text == (kept if gone else None)


def test_shards_are_contiguous_and_even(spark, rows):
    got = sharding.balanced_shards(table(spark, rows[:-4]), shards=4).collect()
    assert len(got) == len(rows) - 4 and all(r.size == len((dict(rows)[r.doc_id] or "").encode()) + 1 for r in got)
    total, largest = sum(r.size for r in got), max(r.size for r in got)
    for s in range(4):
        mine = [r for r in got if r.shard == s]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r.size for r in mine) - total / 4) <= largest
    assert all(r.text_crc32 == zlib.crc32((dict(rows)[r.doc_id] or "").encode()) for r in got)
    assert sharding.balanced_shards(table(spark, rows).limit(0)).count() == 0


def test_words_that_differ_in_case_or_a_last_mark_are_tokenised_once():
    ours = tokens.WordTokenizer(tokens.default_tokenizer())
    ours.encode(pa.array(["Garden garden. GARDEN, (garden) été Été! ÉTÉ"]))
    assert set(ours.known) == {b"garden", b"(garden)", "été".encode()}


def test_a_large_vocabulary_is_tokenised_once(monkeypatch):
    ours, learned = tokens.WordTokenizer(tokens.default_tokenizer()), []
    learn = ours._learn
    monkeypatch.setattr(ours, "_learn", lambda fresh, simple: (learned.append(len(fresh)), learn(fresh, simple)))
    letter = "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join(a + b + c + d for b in letter for c in letter for d in letter) for a in letter[:14]]
    for text in [*texts, *texts]:
        ours.encode(pa.array([text]))
    assert sum(learned) == 14 * 26**3


def test_ids_equal_those_of_the_tokenizer():
    ours = tokens.WordTokenizer(tokens.default_tokenizer())
    letters = " ".join(f"{chr(c)}a. b{chr(c)}, {chr(c)}" for c in range(0xA1, 0x250) if c != 0xAD)
    texts = [letters, letters.upper(), None, "", " \n", "Ωmega. ΣΑΣ ΟΔΟΣ, e\u0301te\u0301! x.. . .a It's don't. \u212aelvin a1b2", letters]
    got = ours.encode(pa.array(texts))
    assert [g.tolist() for g in got] == [ours.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    broken = pa.array([b"ab\x80 \xc3. ab\xff. fine."]).view(pa.string())  # made up: bytes that are no UTF-8
    assert len(ours.encode(broken)[0]) > 4 and len(ours.encode(broken.slice(0, 0))) == 0


@pytest.mark.parametrize("limits", [{}, {"max_tokens": 64, "max_segments": 3, "max_loss_tokens": 40}])
def test_packing_places_every_id_once(spark, rows, limits):
    special = ["x<|endoftext|>y <|startoftext|> z", "İ. Straße, ÉTÉ! don't 日本語。 12ab3 ...", "q" * 5000 + " end."]
    rows = [*rows[:-3], *enumerate(special, 700)]
    df = table(spark, rows).withColumn("prompt", F.when(F.col("doc_id") % 2 == 0, "say this:"))
    got = packing.pack_examples(df, tokens.default_tokenizer(), prompt_col="prompt", **limits).collect()
    encode = Tokenizer.from_file(tokens.default_tokenizer()).encode
    plain = lambda t: b"".join(i.to_bytes(4, "little") for i in encode(t or "", add_special_tokens=False).ids)
    ids = {i: plain("say this:" if i % 2 == 0 else "") + plain(t) + (2).to_bytes(4, "little") for i, t in rows}
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append(r)
    assert {i: b"".join(b for _, b in sorted(p)) for i, p in pieces.items()} == ids
    for s in sequences.values():
        s.sort(key=lambda r: r.offset)
        n = sum(r.length for r in s)
        assert n & (n - 1) == 0 and n <= limits.get("max_tokens", 4096) and len(s) <= limits.get("max_segments", 1024)
        assert sum(r.loss_tokens for r in s) <= limits.get("max_loss_tokens", 4096)
        assert [r.offset for r in s] == [sum(x.length for x in s[:k]) for k in range(len(s))]


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    vocabulary = {"aa": ["kato", "mira", "sol", "tenu"], "bb": ["strng", "vlk", "prst", "zmrd"]}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=rng.randint(2, 40))), lang) for i in range(200) for lang in vocabulary]
    df = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 ++", None), (902, "привет как дела", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(df.where("doc_id % 2 = 0"))
    got = language.identify_languages(df, model, carry=["lang"]).collect()
    assert all(r.lang == r.lang_pred and not r.rejected for r in got if r.doc_id < 900)
    odd = {r.doc_id: (r.lang_pred, r.rejected) for r in got if r.doc_id >= 900}
    assert odd[900] == odd[901] == ("und", True) and odd[902][1]
    marks = spark.createDataFrame([(1, "² ½ ① Ⅷ"), (2, "kato ½")], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify_languages(marks, model).orderBy("doc_id").collect()] == ["und", "aa"]
    empty = language.fit_languages(df.limit(0))
    assert {r.lang_pred for r in language.identify_languages(df, empty).collect()} == {"und"}


@pytest.mark.parametrize("unknown", ["de", "en", "es"])
def test_texts_of_an_unlearned_language_are_rejected(spark, data_root, unknown):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    taught = F.col("doc_id") % 2 == 0
    model = language.fit_languages(docs.where(taught & (F.col("lang") != unknown)))
    new = docs.where(~taught & F.col("lang").isNotNull() & (F.length("text") > 100))
    got = language.identify_languages(new, model, carry=["lang"]).groupBy(F.col("lang") == unknown).agg(F.avg(F.col("rejected").cast("int")))
    share = dict(got.collect())
    assert share[True] >= 0.9 and share[False] <= 0.02


def test_personal_data_formats(spark):
    texts = [
        "mail jo.d@ex-a.example.com now", "1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111 1111 1111 or 4111111111111112", "+1 (017) 555-7713.",
        "é😀 a@b.cc_x@d.ee", None, "", "plain words", "write jo (at) example (dot) com", "9" * 50000,
    ]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in personal.find_personal_data(df).collect()}
    spans = {i: [(s.kind, s.start, s.end) for s in r.plain_spans] for i, r in got.items()}
    assert spans == {
        0: [("email", 5, 26)], 1: [("ip", 0, 7), ("ip", 8, 15)], 2: [("card", 0, 19)], 3: [("phone", 0, 17)],
        4: [("email", 3, 9), ("email", 9, 16)], 5: [], 6: [], 7: [], 8: [], 9: [],
    }
    assert all(set(r.plain_spans) <= set(r.spans) for r in got.values())
    assert [got[i].redacted_text for i in (0, 5, 6, 7)] == ["mail <email> now", None, "", "plain words"]


def test_rates_meet_the_target(spark):
    rng = random.Random(2)
    kinds = {"good": "sun tree river hill", "bad": "spam junk scam fraud"}
    rows = [(i * 2 + k, " ".join(rng.choices(kinds[n].split(), k=20)), n) for i in range(200) for k, n in enumerate(kinds)]
    df = spark.createDataFrame([*rows, (900, None, None), (None, "sun", None)], "doc_id long, text string, domain string")
    taught = df.where("doc_id < 200")
    got = mixing.mix_documents(df, taught, {"good": 0.8, "bad": 0.2}).collect()
    held = [sum(r.tokens * r.rate * r.posterior[k] for r in got) for k in (0, 1)]
    assert len(got) == len(rows) + 2 and abs(held[0] / sum(held) - 0.8) < 0.02
    assert all(0 <= r.rate <= 1 and r.copies in (0, 1) for r in got)
    assert {r.rate for r in mixing.mix_documents(df, taught.limit(0), {"good": 0.8, "bad": 0.2}).collect()} == {1.0}


@pytest.mark.parametrize("toxic", [4, 20, 200])
def test_rare_toxic_text_leaves_all_clean_text(spark, tmp_path, toxic):
    rng = random.Random(3)
    plain, bad = "sun tree river hill road lake".split(), "junk scam fraud".split()  # made up for the test
    rows = [(i, " ".join(rng.choices(plain, k=30) + rng.choices(bad if i < toxic else plain, k=10))) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    df.select("doc_id", (F.col("doc_id") < toxic).cast("int").alias("toxic")).write.parquet(str(tmp_path / "labels.parquet"))
    kept = [r.doc_id for r in corpus_pipeline.clean_mixture(spark, df, str(tmp_path)).collect()]
    assert sorted(kept) == list(range(toxic, 800))


def test_urls_follow_rules_then_reputation(spark):
    outcomes = [("spam.example.org", 1)] * 60 + [("fine.example.org", 0)] * 60 + [("new.example.com", None), (None, 1)]
    pages = [
        (1, "http://SPAM.example.org/x?q#f"), (2, "https://fine.example.org"), (3, "http://spam.example.org/ok/1"), (4, None), (5, "no url"),
        (6, "http://a.b.net/"), (7, "http://a.b.net"), (8, "ftp://x?y://z/"),
    ]
    rules = [("net/", "block"), ("example.org/ok/", "allow")]
    df = reputation.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "host string, bad int"), rules)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in df.collect()}
    assert got == {
        1: ("spam.example.org", "/x", None, "block"), 2: ("fine.example.org", "", None, "allow"), 3: ("spam.example.org", "/ok/1", "example.org/ok/", "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("a.b.net", "/", "net/", "block"), 7: ("a.b.net", "", None, "allow"), 8: ("x", "", None, "allow"),
    }
