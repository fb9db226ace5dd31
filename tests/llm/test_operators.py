"""Training-data operators against brute force over small built rows, odd ones included."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from deskpulse.llm import bpe, fingerprints, language, lines, packing, passages, quality, secrets, similarity, urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string"


def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 3 else "en", "s", len(t or ""), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, shared passages, nulls, blanks and one long text."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeghio") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    text = lambda n: "\n".join(" ".join(draw.choice(words) for _ in range(12)) for _ in range(n))
    base = [text(draw.randint(1, 9)) for _ in range(25)]
    near = [re.sub(r"^\S+", "changed", t) for t in base[:8]]
    return base + near + base[:4] + [base[0] + "\n" + base[9], None, "", " \n ", "one", "one two", "ONE two", "é" * 300, text(400)]


def test_quality_ledger(spark, texts):
    ledger = quality.rule_ledger(documents(spark, texts)).cache()
    got = {r["doc_id"]: r for r in quality.apply_policy(ledger).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(words), sum(map(len, words)))
        assert got[i]["kept"] == (got[i]["fail_bits"] == 0)
    for r in quality.ablation(ledger).collect():
        bit = quality.rule_bits((r["rule"],))
        assert r["failed"] == sum(bool(g["fail_bits"] & bit) for g in got.values())
        assert r["returned_without"] == sum(g["fail_bits"] == bit for g in got.values())
    assert quality.rule_ledger(documents(spark, [])).count() == 0


def test_quality_measures_match_plain_counts(spark, texts):
    odd = ["a b c a b c x", "same line\nother\nsame line\n \nsame line ", "# $ % & | < > * #!", "word " * 60, " ".join(map(str, range(49))), "\x0b a\xa0b \x1c é"]
    rows = texts + odd
    got = {r["doc_id"]: r for r in quality.rule_ledger(documents(spark, rows)).collect()}
    base = quality.rule_bits(quality.POLICIES["base"])
    for i, text in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, t in enumerate(triples) if triples.count(t) > 1 for j in range(3)} if len(words) < 2000 else None
        assert got[i]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text)) and got[i]["n_dup_lines"] == len(seen) - len(set(seen))
        if repeated is not None:
            assert got[i]["n_repeat_words"] == len(repeated)
        assert bool(got[i]["fail_bits"] & base) == (len(words) < 50 or 100 * got[i]["n_repeat_words"] > 50 * len(words))


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_components(spark, texts):
    sets = [shingles(t) for t in texts]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = similarity.similar_components(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), label[i]) for i in range(len(sets))}
    assert similarity.similar_components(documents(spark, [])).count() == 0


def test_every_link_counts(spark, monkeypatch):
    monkeypatch.setattr(similarity, "COUNT_ROWS", 7)  # several blocks
    words = [f"w{i}" for i in range(60)]
    rows = [" ".join(words[:i] + ["new"] + words[i + 1 :]) for i in range(0, 60, 2)] + [" ".join(words), " ".join(words), "x y z"]
    sets = [shingles(t) for t in rows]
    links = lambda a: sum(100 * len(a & b) >= 80 * len(a | b) for b in {frozenset(s) for s in sets} - {frozenset(a)})
    got = {r["doc_id"]: r["n_links"] for r in similarity.similar_components(documents(spark, rows)).collect()}
    assert got == {i: links(s) for i, s in enumerate(sets)} and max(got.values()) == 30


def test_near_lines_go(spark):
    rows = ["a b c d e f\nshort one", "a b c X e f\nshort one", "b c d e f\nnew line of six whole words", None, "", "A  b c d e f\nX Y c d e f"]
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in lines.remove_repeated_lines(documents(spark, rows)).collect()}
    assert got == {0: (rows[0], 0), 1: ("", 2), 2: ("new line of six whole words", 1), 3: (None, 0), 4: ("", 0), 5: ("X Y c d e f", 1)}
    assert lines.remove_repeated_lines(documents(spark, [])).count() == 0


def test_short_and_unspaced_lines(spark):
    long = "这家商店每天早上九点开门晚上十点关门周末也照常营业"
    rows = ["Contents\nChapter 1\n" + long + "\n\n", "contents\nChapter 2\n" + long + "\n\n", long[::-1] + "\n" + long + " 欢迎",
            "Donaudampfschifffahrtsgesellschaft Kapitän", "Donaudampfschifffahrtsgesellschaft Matrose", "Kapitän Rindfleischetikettierungsgesetz"]
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in lines.remove_repeated_lines(documents(spark, rows)).collect()}
    assert got == {0: (rows[0], 0), 1: ("Chapter 2\n\n", 2), 2: (long[::-1], 1), 3: (rows[3], 0), 4: ("", 1), 5: (rows[5], 0)}


def test_fingerprint_sums(spark):
    row = documents(spark, ["first paragraph\nsecond one\n"]).select(
        fingerprints.fingerprint(F.col("text")).alias("a"),
        fingerprints.fingerprint(F.lit("second one\nfirst paragraph\n")).alias("b"),
        fingerprints.fingerprint(F.lit("first paragraph\n")).alias("c"),
        fingerprints.fingerprint(F.lit(None).cast("string")).alias("none"))
    row = row.select("*", fingerprints.inserted(F.col("c"), F.lit("second one\n")).alias("d"),
                     fingerprints.deleted(F.col("a"), F.lit("second one\n")).alias("e"), fingerprints.likeness(F.col("a"), F.col("b")).alias("same")).first()
    assert row["a"] == row["b"] == row["d"] and row["c"] == row["e"] and row["same"] == 1.0 and not any(row["none"])


@pytest.mark.parametrize("first, second", [("one", "two"), ("one\n", "two"), ("one\n", "two\n"), ("one. And a long sentence, that goes on. End", "é\n\nz")])
def test_fingerprints_ignore_the_order_of_paragraphs(spark, first, second):
    texts = [first, first.rstrip("\n") + "\n" + second, second.rstrip("\n") + "\n" + first, second]
    one, both, turned, other = (r[0] for r in documents(spark, texts).orderBy("doc_id").select(fingerprints.fingerprint(F.col("text"))).collect())
    assert both == turned == [x + y for x, y in zip(one, other)] and one != other


def test_urls(spark):
    pages = spark.createDataFrame([(1, "https://WWW.shop.example.com/en/x?q"), (2, None), (3, "no scheme"), (4, "http://a.org"),
                                   (5, "http://free-casino-slots.org/en/")], "page_id long, url string")
    rules = {"com/": "allow", "example.com/en/": "block"}
    got = {r["page_id"]: tuple(r)[1:] for r in urls.judge_urls(pages, rules, urls.train(urls.default_labels(spark))).collect()}
    assert got[1] == ("www.shop.example.com", "/en/x", "example.com/en/", "block")
    assert got[2][:3] == got[3][:3] == ("", "", None)
    assert got[4] == ("a.org", "", None, "allow") and got[5][3] == "block"


def test_secrets(spark):
    # invented credentials
    rows = ['é token: "abcdef12" x', "AKIA" + "Q7" * 9, "key 9fK2mQ8xZ4vB7nL1pR6tW3yD5 end", None, "", "no secrets but averyveryverylongwordindeed"]
    found = secrets.find_secrets(documents(spark, rows))
    got = found.orderBy("doc_id").select(secrets.spell_spans(F.col("spans")), secrets.masked(F.col("text"), F.col("spans")), "source").collect()
    assert [tuple(r) for r in got] == [("assign:2:18", 'é [secret]" x', "s"), ("access:0:22", "[secret]", "s"),
                                       ("entropy:4:29", "key [secret] end", "s"), ("", None, "s"), ("", "", "s"), ("", rows[5], "s")]


def test_url_safe_tokens(spark):
    # invented credentials
    rows = ["x 9fK2mQ8x-Z4vB7nL1_pR6tW3yD5 y", "x Ab3-9fK2mQ8xZ4vB7nL1pR6tW3yD5_q7 y", "how-to-install-python-3-on-windows-10"]
    found = secrets.find_secrets(documents(spark, rows)).orderBy("doc_id")
    assert [r[0] for r in found.select(secrets.masked(F.col("text"), F.col("spans"))).collect()] == ["x [secret] y", "x [secret] y", rows[2]]


def test_allowed_parts_do_not_clear_a_key(spark):
    # invented credentials
    rows = ["x 9fK2mQ8xZ4vB7nL1pR6tW3yD5AAAAAAAAAB7uJ y", "x exampleKey9fK2mQ8x7Z y"]
    found = secrets.find_secrets(documents(spark, rows)).orderBy("doc_id")
    assert [r[0] for r in found.select(secrets.masked(F.col("text"), F.col("spans"))).collect()] == ["x [secret] y", rows[1]]


def test_languages(spark):
    rows = [(i, t, l) for i, (t, l) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("123 !", None)] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"] > 0.5) for r in language.identify_language(docs, language.train(docs)).collect()}
    assert all(got[i] == (("und", False) if t is None or l is None else (l, True)) for i, t, l in rows)
    none = language.identify_language(docs, language.train(docs.where("false")))
    assert none.where("lang_pred <> 'und'").count() == 0


def test_held_out_languages(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.pmod("doc_id", F.lit(3)) == 0
    judged = language.identify_language(docs.where(held_out), language.train(docs.where(~held_out)))
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_passages(spark, texts):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i : i + 200]] = seen.get(d[i : i + 200], 0) + 1
    got = {r["doc_id"]: bytes(r["kept"]) for r in passages.remove_repeated_passages(documents(spark, texts)).collect()}
    for k, d in enumerate(data):
        gone = set()
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        assert got[k] == bytes(b for i, b in enumerate(d) if i not in gone)
    assert passages.remove_repeated_passages(documents(spark, [])).count() == 0


ODD = ["<|endoftext|>Ab <|EndOfText|>", "ΟΔΟΣ İ ß", "a\x1cb\x85c\xa0d", "don't I'LL", "１2½ é́", None, "", " \n"]


def test_encoding_equals_the_library(spark, texts):
    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    rows = texts + ODD
    got = {r["doc_id"]: r for r in bpe.encode_documents(documents(spark, rows), path).collect()}
    for i, text in enumerate(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i]["ids"], got[i]["decoded"]) == (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))


def test_packing(spark, texts):
    path = bpe.vocabulary_path()
    rows = texts + ODD
    pieces = packing.pack_documents(documents(spark, rows), path, capacity=256).collect()
    tokens = {i: len(bpe.Encoder(path).encode(t or "")) + 1 for i, t in enumerate(rows)}
    for key, start, total in (("doc_id", "start", tokens), ("sequence_id", "offset", None)):
        ends = {}
        for p in sorted(pieces, key=lambda p: (p[key], p[start])):
            assert p[start] == ends.get(p[key], 0)
            ends[p[key]] = p[start] + p["length"]
        assert ends == total if total else max(ends.values()) <= 256
    assert packing.pack_documents(documents(spark, []), path).count() == 0


def test_first_fit_matches_a_plain_scan():
    draw = random.Random(1)
    lengths = [draw.randint(1, 100) for _ in range(300)]
    room, expected = [100] * 300, {}
    for i in sorted(range(300), key=lambda i: -lengths[i]):
        b = next(b for b in range(300) if room[b] >= lengths[i])
        expected[i] = (b, 100 - room[b])
        room[b] -= lengths[i]
    assert packing.first_fit_decreasing(lengths, 100) == [expected[i] for i in range(300)]


def test_pipeline_stages_keep_the_columns(spark, texts):
    docs = documents(spark, texts).drop("spans")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), out.schema)
    assert 0 < docs.count() < len(texts)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= docs.count()


def test_unlabelled_documents_stay(spark):
    docs = documents(spark, ["some text", "123 !", None]).withColumn("lang", F.lit(None).cast("string"))
    assert [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [0]


def test_missing_and_repeated_ids(spark):
    rows = [(None, "one two three"), (None, "four five six"), (1, "seven eight"), (1, "seven eight"), (2, "seven eight"), (3, "nine")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[2], rows[5]], key=str)
