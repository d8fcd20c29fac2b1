"""Text operators against brute force, on small rows with odd ones among them."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dunning.llm.decontamination import find_benchmark_passages
from dunning.llm.host_quality import host_failure_rates, judge_by_host
from dunning.llm.near_duplicates import near_duplicates
from dunning.llm.packing import bucket_widths, pack_by_length
from dunning.llm.repeated_passages import remove_repeated_passages

# An extra column whose name clashes with columns that the operators add.
SCHEMA = "doc_id long, text string, source string, n_words string, words string"


def _texts():
    """Made-up texts: copies, edited copies, shared passages, and empty, blank, short and long ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 5)))
    passage = [word() for _ in range(50)]
    texts = [None, "", " \n\t ", "one", "One", "two words", "two  words", "a a a a a a a a", "x " * 3000]
    for i in range(40):
        words = [word() for _ in range(rng.randint(5, 150))]
        texts.append(" ".join(words))
        if i % 4 == 0:
            texts += [" ".join(words)] * 2
        if i % 3 == 0:
            words[len(words) // 2] = "edited"
            texts.append("\n".join(words))
        if i % 5 == 0:
            texts.append(" ".join([*words[:9], *passage, *words[9:]]))
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"host{i % 3}" if i % 7 else None, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize(("block", "settings"), [(1000, ((4, 80), (5, 80), (2, 60))), (2, ((2, 60),))])
def test_near_duplicates_equal_all_pairs(docs, monkeypatch, block, settings):
    monkeypatch.setattr("dunning.llm.near_duplicates.BLOCK", block)
    monkeypatch.setattr("dunning.llm.near_duplicates.REPRESENTATIVES", 1)
    for width, percent in settings:
        sets = []
        for text in TEXTS:
            w = _words((text or "").lower())
            sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
        component = list(range(len(sets)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    low, high = sorted((component[i], component[j]))
                    component = [low if c == high else c for c in component]
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width, percent).collect()}
        assert got == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("group_leaves", [5000, 1])
def test_repeated_passages_equal_brute_force(docs, monkeypatch, group_leaves):
    monkeypatch.setattr("dunning.llm.repeated_passages.GROUP_LEAVES", group_leaves)
    for width in (3, 35):
        all_words = [_words(t) for t in TEXTS]
        uses = Counter(tuple(w[i : i + width]) for w in all_words for i in range(len(w) - width + 1))
        got = {r.doc_id: r for r in remove_repeated_passages(docs, width).collect()}
        assert len(got) == len(TEXTS)
        for i, w in enumerate(all_words):
            gone = {k for s in range(len(w) - width + 1) if uses[tuple(w[s : s + width])] > 1 for k in range(s, s + width)}
            assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
            assert _words(got[i].text) == [x for k, x in enumerate(w) if k not in gone]
            if not gone:
                assert got[i].text == (TEXTS[i] or "")


def test_benchmark_passages_equal_brute_force(spark, docs):
    items = [(1, TEXTS[9]), (2, "One"), (3, None), (4, ""), (5, TEXTS[20]), (5, "two words"), (None, "one"), (10, TEXTS[9]), (5, "ONE"), (7, TEXTS[30]), (7, TEXTS[31])]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    windows = []
    for item, text in items:
        w = pattern.findall((text or "").translate(fold))
        size = min(10, len(w))
        windows += [(item, w[i : i + size]) for i in range(len(w) - size + 1) if size]
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("n_words", F.lit("clash"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in find_benchmark_passages(docs, table).collect()}
    for i, text in enumerate(TEXTS):
        w, hit, found = pattern.findall((text or "").translate(fold)), set(), set()
        for item, window in windows:
            for s in range(len(w) - len(window) + 1):
                if w[s : s + len(window)] == window:
                    hit |= set(range(s, s + len(window)))
                    found |= {str(item)} - {"None"}
        assert got[i] == (len(w), len(hit), sorted(found), bool(hit))
    with pytest.raises(ValueError):
        find_benchmark_passages(docs, table, window=20)


def test_text_measures_equal_brute_force(docs):
    got = {r.doc_id: r for r in judge_by_host(docs).collect()}
    for i, text in enumerate(TEXTS):
        w = _words(text)
        uses = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        again = {k + j for k in range(len(w) - 2) if uses[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if _words(x)]
        expected = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == expected
        assert got[i].base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w))


def test_small_hosts_are_judged_by_the_others(spark):
    # Made-up hosts: one always fails, one hardly ever, one has a single failed document.
    rows = [("bad", True)] * 200 + [("good", False)] * 198 + [("good", True)] * 2 + [("new", True), (None, True)]
    rows += [(f"other{i}", i % 10 == 0) for i in range(60)]
    rates = {r.host: r.failure_rate for r in host_failure_rates(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert rates["bad"] > 0.9 and rates["good"] < 0.1 and rates["new"] < rates["bad"] and None not in rates


def test_bad_hosts_lose_their_good_documents(spark):
    # Made-up documents: all hosts have good ones; "bad" has mostly short ones, "new" a short one beside a good one.
    good, short = " ".join(f"word{i}" for i in range(60)), "too short | $"
    rows = [("bad", short)] * 80 + [("bad", good)] * 20 + [("new", short), ("new", good), (None, good), (None, short)]
    rows += [(f"host{i}", short if j == 0 else good) for i in range(12) for j in range(12)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    got = {r.doc_id: r for r in judge_by_host(docs).collect()}
    assert len(got) == len(rows)
    for i, (host, text) in enumerate(rows):
        assert got[i].kept == (text == good and host != "bad"), (host, text)
        assert got[i].n_symbols == (2 if text == short else 0)


def test_buckets_have_the_least_padding():
    import itertools

    import numpy as np

    lengths = [1, 2, 3, 7, 8, 20, 21, 22, 50]
    counts = [5, 1, 4, 2, 2, 9, 1, 1, 3]
    got = bucket_widths(np.array(lengths), np.array(counts), np.array(lengths) * counts, 3)
    padding = lambda widths: sum(c * (min(w for w in widths if w >= n) - n) for n, c in zip(lengths, counts))
    assert padding(got) == min(padding([*x, 50]) for x in itertools.combinations(lengths[:-1], 2))


def test_batches_keep_to_the_budget(docs):
    rows = pack_by_length(docs, buckets=4, budget=500).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    batches = Counter((r.width, r.batch) for r in rows)
    assert all(n == 1 or n * width <= 500 for (width, _), n in batches.items())
    assert len({(r.width, r.batch, r.slot) for r in rows}) == len(rows)
    assert all(r.n_tokens == len(_words(TEXTS[r.doc_id])) + 1 <= r.width for r in rows)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
    assert judge_by_host(none).count() == 0
    assert pack_by_length(none).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(none, items).count() == 0
    assert find_benchmark_passages(docs, items).where("contaminated").count() == 0


def test_digest_of_kept_words(spark, scratch):
    from dunning.llm.repeated_passages import without_repeated_passages

    spark.createDataFrame([(1, " a\tb\n\nc "), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in without_repeated_passages(spark, scratch).collect()}
    assert got == {1: hashlib.sha256(b"a b c").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
