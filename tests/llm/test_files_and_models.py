"""Round trips of written files, and models on held-out rows."""

import hashlib
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dunning.llm.language_id import identify_language, train_language_model
from dunning.llm.quality_classifier import quality_score, train_quality_model
from dunning.llm.token_files import compress, expand, expansion_lengths, read_token_index, write_token_files
from dunning.llm.tokenizing import encoder
from dunning.llm.url_filter import LABELLED_URLS, RULES, filter_urls
from dunning.llm.web_archive import read_archives, write_archives


def test_archived_pages_come_back(spark, scratch):
    # Made-up pages with copies, odd URLs and empty payloads.
    body = "<p>é" * 60
    pages = [(7, "https://a.test/\r\nX: y", body), (3, None, body), (9, "u", body), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", body), (8, "u", "")]
    pages += [(100 + i, f"https://a.test/{i}", f"<html>{i} {'lorem ipsum ' * (i * 7)}</html>") for i in range(60)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("payload", F.lit("clash"))
    rows = read_archives(write_archives(df.repartition(3), f"{scratch}/archives")).collect()
    assert len(rows) == len(pages)
    html = {p[0]: (p[2] or "").encode() for p in pages}
    for r in rows:
        full = html[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(full), hashlib.sha256(full).hexdigest())
        assert r.refers_to == (3 if full == body.encode() and r.page_id != 3 else None)
        assert r.record_type == ("response" if r.refers_to is None else "revisit")
        assert bytes(r.payload) == (full if r.refers_to is None else b"")
    assert read_archives(write_archives(df.limit(0), f"{scratch}/none")).count() == 0


def test_pairs_expand_to_the_same_ids():
    rng = np.random.default_rng(1)
    for n_ids in (300, 65_000):
        ids = rng.choice([1, 2, 3, 7, 299], 20_000, p=[0.4, 0.3, 0.2, 0.05, 0.05]).astype("<u2")
        ends = np.append(np.unique(rng.integers(1, len(ids), 300)), len(ids))
        symbols, new_ends, rules = compress(ids, ends, n_ids)
        lengths = expansion_lengths(rules, n_ids)
        assert len(symbols) < len(ids) / 2
        assert (expand(symbols, rules, lengths, n_ids) == ids).all()
        # Any document can be decoded alone.
        for i in (0, 5, len(ends) - 1):
            a, b = (new_ends[i - 1] if i else 0), new_ends[i]
            assert (expand(symbols[a:b], rules, lengths, n_ids) == ids[ends[i - 1] if i else 0 : ends[i]]).all()


def test_words_encode_as_in_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng, parts = random.Random(2), ["a", " ", "  ", "\n", "\t", "Word", "é", "\u3000", "\xa0", "'s", "12", "!!", "\x1c", "中文"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u2").tolist() for x in encoder(path).encode(texts)] == [x.ids for x in whole]


def test_token_files_come_back(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {5: "Some text.", 1: None, 3: "", 2: "and and and " * 50, 9: "é"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_index(write_token_files(df, scratch, path)).collect()}
    start, whole = 0, Tokenizer.from_file(path)
    for doc in sorted(texts):
        ids = np.array([*whole.encode(texts[doc] or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[doc] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert read_token_index(write_token_files(df.limit(0), scratch, path)).count() == 0


def test_url_rules_and_model(spark):
    cases = {
        "https://a.NET/x": ("a.net", "/x", "net/", "block"),
        "http://www.example.net/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "x://b.org/fr/#a://c": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, None),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    labelled = spark.createDataFrame(LABELLED_URLS, "url string, label int")
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: r for r in filter_urls(pages, labelled, RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    new = ["https://mega-casino.test/bonus", "https://www.library-news.test/en/articles"]
    judged = filter_urls(spark.createDataFrame(list(enumerate(new)), "page_id long, url string"), labelled, RULES)
    assert [r.verdict for r in judged.orderBy("page_id").collect()] == ["block", "allow"]


def _sentences(rng, words, n):
    return [" ".join(rng.choice(words) for _ in range(rng.randint(20, 60))) for _ in range(n)]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(4)  # made-up words; bad texts shout or repeat themselves
    words = ["the", "house", "was", "quiet", "and", "river", "slowly", "green", "of", "morning"]
    good = _sentences(rng, words, 200)
    bad = [t.upper().replace(" ", "!! ") for t in _sentences(rng, words, 100)] + [f"{rng.choice(words)} " * 40 for _ in range(100)]
    rows = [(i, t, int(i < 200)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, label int")
    model = train_quality_model(docs.drop("label"), docs.where("doc_id % 4 <> 0").select("doc_id", "label"))
    scored = docs.select("doc_id", "label", quality_score(model, F.col("text")).alias("score")).collect()
    held = [r for r in scored if r.doc_id % 4 == 0 and r.label is not None]
    assert np.mean([(r.score >= 0.5) == r.label for r in held]) > 0.95
    assert len(scored) == 402 and all(0 <= r.score <= 1 for r in scored)
    untrained = train_quality_model(docs.limit(0), docs.select("doc_id", "label").limit(0))
    assert docs.select(quality_score(untrained, F.col("text")).alias("s")).distinct().collect()[0].s == 0.5


def test_language_on_held_out_texts(spark):
    rng = random.Random(5)
    known = {"en": "the house with which they thought through weather", "de": "der schnee zwischen über nicht straße ich und", "fr": "être où les beaux oiseaux était français près"}
    rows = [(t, lang) for lang, words in known.items() for t in _sentences(rng, words.split(), 150)]
    rows = [(i, t.upper() if i % 9 == 0 else t, lang) for i, (t, lang) in enumerate(rows)]
    odd = [(900, None, None), (901, "12 !!", None), (902, "the house " * 3000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_language(docs, train_language_model(docs.where("doc_id % 4 <> 0"))).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i % 4 == 0]) > 0.95
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[902].lang_pred == "en"
    assert identify_language(docs.limit(0), train_language_model(docs.limit(0))).count() == 0
