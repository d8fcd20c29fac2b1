"""Token alignment, shards and periodic runs against brute force, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dunning.llm import sharding
from dunning.llm.periodic_runs import collapse_periodic_runs, periodic_runs, run_digest
from dunning.llm.token_alignment import align_tokens

# An extra column whose name clashes with columns that the operators add.
SCHEMA = "doc_id long, text string, block string"
ODD = [
    None, "", " ", "  ", "\n", " lead", "trail ", "a  b", "x▁y z", "<|endoftext|> <s> hi <0x41>", "tab\tx \ty", "a\x1cb \x1c c",
    "\x00 \x00", "é ́x 漢字 漢", "it's 's 'll don 't", "same text", "same text", "same text", " two  spaces \n\n x ", "\U0001f642 \U0001f642\U0001f642 a",
]


def _token_bytes(a, b, text):
    """Each tokenizer's ids with their bytes, where these give back the text."""
    letters = {}
    for byte in range(256):
        if not (0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xAC or byte >= 0xAE):
            letters[chr(256 + len(letters))] = byte
    in_a = [(i, bytes(letters.get(c, ord(c) & 255) for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    in_b = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        in_b.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    return (in_a, in_b) if all(b"".join(x for _, x in t) == whole for t in (in_a, in_b)) else ([], [])


def _owners(tokens):
    """For each byte, the number of the token that holds it."""
    return [n for n, (_, raw) in enumerate(tokens) for _ in raw]


def test_alignment_equals_bytewise_comparison(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    rng = random.Random(2)
    texts = ODD + [" ".join("".join(rng.choice("abcdefghß") for _ in range(rng.randint(1, 9))) for _ in range(60)) for _ in range(20)]
    links, expected, held = [], [], Counter()
    for text in texts:
        in_a, in_b = _token_bytes(a, b, text) if text else ([], [])
        touching = sorted(set(zip(_owners(in_a), _owners(in_b))))
        links.append([(in_a[i][0], in_b[j][0]) for i, j in touching])
        held.update(set(links[-1]))
        groups, done_a, done_b, size_a, size_b = [], 0, 0, np.cumsum([len(x) for _, x in in_a]), np.cumsum([len(x) for _, x in in_b])
        for end in sorted(set(size_a.tolist()) & set(size_b.tolist())):
            i, j = int(np.searchsorted(size_a, end)) + 1, int(np.searchsorted(size_b, end)) + 1
            groups.append(",".join(str(x) for x, _ in in_a[done_a:i]) + "|" + ",".join(str(x) for x, _ in in_b[done_b:j]))
            done_a, done_b = i, j
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected.append((len(in_a), len(in_b), len(groups), len(links[-1]), digest))
    highest = {}
    for (x, _), n in held.items():
        highest[x] = max(n, highest.get(x, 0))

    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    measures, counts = align_tokens(docs, *files)
    got = {r.doc_id: r for r in measures.collect()}
    assert len(got) == len(texts)
    for i, r in got.items():
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == expected[i], texts[i]
        assert r.n_best == sum(held[x] == highest[x[0]] for x in links[i])
        assert r.count_sum == sum(held[x] for x in links[i])
    assert {(r.id_a, r.id_b): (r.documents, r.best) for r in counts.collect()} == {x: (n, n == highest[x[0]]) for x, n in held.items()}
    empty = align_tokens(docs.limit(0), *files)
    assert [x.count() for x in empty] == [0, 0]


@pytest.mark.parametrize("part_bytes", [1 << 28, 3000])
def test_shards_hold_equal_bytes_without_gaps(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(sharding, "PART_BYTES", part_bytes)
    rng = random.Random(4)
    # A third of the rows are copies of one text; some have no text or no id.
    rows = [(i, "copy of one text" if i % 3 == 0 else "ß" * rng.randint(0, 60), "clash") for i in range(6000)]
    rows += [(None, "no id", "clash")] * 5 + [(7000 + i, None, "clash") for i in range(5)] + [(8000, "twice", "clash")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(7)
    got = sharding.shard_by_bytes(docs).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((i or -1, t or "") for i, t, _ in rows)
    size, slots = Counter(), {}
    for r in got:
        size[r.shard] += len((r.text or "").encode()) + 1
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(size) == set(range(8)) and max(size.values()) - min(size.values()) <= 2 * 121
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.shard_by_bytes(docs.limit(0)).count() == 0
    alone = sharding.shard_by_bytes(docs.where("doc_id = 1")).collect()
    assert [r.slot for r in alone] == [0]


def _runs(words, least, times):
    """All runs by trying each period from the shortest; a run of a multiple of its smallest period does not count."""
    found, taken = [], set()
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[p:] == stretch[: length - p] for p in range(1, period))
            if end > start and length >= max(least, times * period) and not smaller and (start, period) not in taken:
                found.append((start, length, period))
                taken.add((start, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _periodic_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(1, 90))]
    start, period = rng.randrange(len(words)), rng.randint(1, 9)
    for i in range(start, len(words)):
        words[i] = words[start + (i - start) % period]
    if rng.random() < 0.5:
        words[rng.randrange(len(words))] = 99
    return words


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(500):
        words, least, times = _periodic_words(rng), rng.choice([5, 12, 24]), rng.choice([3, 4])
        assert periodic_runs(np.array(words, np.uint64), least, times) == _runs(words, least, times)


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "one", "a " * 5000] + [" \t".join(f"w{x}" for x in _periodic_words(rng)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    collapsed = collapse_periodic_runs(docs)
    digests = {r.doc_id: r for r in run_digest(collapsed).collect()}
    for r in collapsed.collect():
        words = (texts[r.doc_id] or "").split()
        runs = [(0, 5000, 1)] if len(words) == 5000 else _runs(words, 24, 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [(x.start, x.length, x.period) for x in r.runs] == runs
        assert (r.n_words, r.text) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
        most = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2])) if runs else (None,) * 3
        digest = digests[r.doc_id]
        assert (digest.n_runs, digest.start, digest.length, digest.period) == (len(runs), *most)
        assert digest.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
    assert collapse_periodic_runs(docs.limit(0)).count() == 0
    again = collapse_periodic_runs(docs.where(F.col("doc_id") == 4).union(docs.where(F.col("doc_id") == 4)))
    assert [r.text for r in again.collect()] == ["a", "a"]


def test_special_tokens_in_texts_are_encoded_as_the_library_does():
    from dunning.llm.tokenizing import TextEncoder

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, library = TextEncoder(path), Tokenizer.from_file(path)
    texts = ["one <|endoftext|> two", "<|endoftext|>", "plain words only", "cut <|endof text|>"]
    got = [np.frombuffer(x, encode.id_type).tolist() for x in encode.encode(texts)]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert library.token_to_id("<|endoftext|>") in got[0]
