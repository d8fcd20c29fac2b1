"""Align the tokens of two tokenizers over a corpus, once for each distinct text.

Both tokenizers cut a text into byte ranges. Where tokens of both end, a group
closes; tokens whose ranges overlap are linked. How many documents hold a linked
pair of ids is counted over the corpus, and each document is measured by these
counts.

Copies are counted first, so each distinct text is encoded once, and its links
count as often as it occurs. Texts are aligned in blocks. A block's pairs are
looked up together, so even a pair that every document holds is one row for
each block.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dunning.llm.tables import read_table
from dunning.llm.words import pieces
from dunning.operators.scan import stable

#: Bytes of text in a block; one longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: How byte-level BPE vocabularies of this kind split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PIECE_BYTE = re.compile(r"<0x([0-9A-F]{2})>")

ALIGNED = (
    "block long, digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, links array<int>"
)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1 stands for itself, the rest follows from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Strings:
    """Short byte strings, one for each id, that are put together for many ids at a time."""

    def __init__(self, strings: list[bytes]):
        self.length = np.array(list(map(len, strings)), np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strings of ``ids``, one after the other, and where each ends."""
        length = self.length[ids]
        ends = np.cumsum(length)
        return self.data[np.repeat(self.start[ids] - (ends - length), length) + np.arange(int(ends[-1]) if len(ends) else 0)], ends


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE file of the tokenizers library as an encoding that takes special tokens for ordinary text."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    vocabulary, split = saved["model"]["vocab"], saved["pre_tokenizer"] or {}
    merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in saved["model"]["merges"]]
    plain = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not saved["normalizer"]
    if not plain or merged != sorted(merged):
        raise ValueError(f"{path} is not a plain byte-level BPE whose ids follow its merges")
    letters = byte_letters()
    special = {token["content"] for token in saved["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


class Aligner:
    """Aligns texts between a byte-level BPE tokenizer, given a space and the text, and a sentencepiece model."""

    def __init__(self, byte_bpe: str, piece_model: str):
        self.a = byte_level_encoding(byte_bpe)
        self.b = SentencePieceProcessor(model_file=piece_model)
        self.n_a, self.n_b = self.a.n_vocab, self.b.vocab_size()
        known = {self.a.encode_single_token(token): token for token in self.a.token_byte_values()}
        self.bytes_a = Strings([known.get(i, b"") for i in range(self.n_a)])
        pieces_b = [self.b.id_to_piece(i) for i in range(self.n_b)]
        self.bytes_b = Strings(
            [
                bytes([int(_PIECE_BYTE.fullmatch(piece)[1], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()
                for i, piece in enumerate(pieces_b)
            ]
        )
        self.digits = Strings([b"%d," % i for i in range(max(self.n_a, self.n_b))])

    def align(self, texts: list[str]) -> tuple[list[int], dict[str, np.ndarray | list]]:
        """Align texts; returns which of them have tokens that give back their bytes, and columns for these."""
        kept, all_a, all_b, sizes = [], [], [], []
        for i, (text, ids_b) in enumerate(zip(texts, self.b.encode(texts, num_threads=1), strict=True)):
            whole = b" " + text.encode()
            a, b = np.array(self.a.encode_ordinary(" " + text), np.int64), np.array(ids_b, np.int64)
            if self.bytes_a.join(a)[0].tobytes() == whole == self.bytes_b.join(b)[0].tobytes():
                kept.append(i)
                all_a.append(a)
                all_b.append(b)
                sizes.append(len(whole))
        if not kept:
            return kept, {}
        a, b, last = np.concatenate(all_a), np.concatenate(all_b), np.cumsum(sizes)
        end_a, end_b = np.cumsum(self.bytes_a.length[a]), np.cumsum(self.bytes_b.length[b])

        # Every stretch between two neighbouring ends lies in one token of each kind: that is a link.
        is_a, is_b = np.zeros(last[-1] + 1, bool), np.zeros(last[-1] + 1, bool)
        is_a[end_a] = is_b[end_b] = True
        ends = np.flatnonzero(is_a | is_b)
        in_a, in_b = np.cumsum(is_a[ends]) - is_a[ends], np.cumsum(is_b[ends]) - is_b[ends]
        groups = ends[is_a[ends] & is_b[ends]]
        n_links = np.diff(np.searchsorted(ends, last, side="right"), prepend=0)
        text, n_pairs = np.repeat(np.arange(len(kept)), n_links), self.n_a * self.n_b
        keys, links = np.unique(text * n_pairs + a[in_a] * self.n_b + b[in_b], return_counts=True)
        return kept, {
            "n_a": np.array(list(map(len, all_a))),
            "n_b": np.array(list(map(len, all_b))),
            "n_groups": np.diff(np.searchsorted(groups, last, side="right"), prepend=0),
            "n_links": n_links,
            "groups_sha256": self._digests(a, b, np.searchsorted(end_a, groups) + 1, np.searchsorted(end_b, groups) + 1, np.searchsorted(groups, last)),
            "pairs": keys % n_pairs,
            "links": links.astype(np.int32),
            "distinct": np.bincount(keys // n_pairs, minlength=len(kept)),
        }

    def _digests(self, a: np.ndarray, b: np.ndarray, stop_a: np.ndarray, stop_b: np.ndarray, last: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written like ``a1,a2|b1;a3|b2,b3``.

        Group i ends before the tokens ``stop_a[i]`` and ``stop_b[i]``; ``last`` has each text's last group.
        """
        # A group's tokens of the first kind stand before those of the second.
        n_a, n_b = np.diff(stop_a, prepend=0), np.diff(stop_b, prepend=0)
        ids = np.empty(len(a) + len(b), np.int64)
        ids[np.arange(len(a)) + np.repeat(stop_b - n_b, n_a)] = a
        ids[np.arange(len(b)) + np.repeat(stop_a, n_b)] = b
        text, ends = self.digits.join(ids)
        closing = stop_a + stop_b
        text[ends[closing - n_b - 1] - 1] = ord("|")
        text[ends[closing - 1] - 1] = ord(";")
        stops = ends[closing[last] - 1].tolist()
        return [hashlib.sha256(text[start : stop - 1]).hexdigest() for start, stop in zip([0, *stops], stops)]


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligned(byte_bpe: str, piece_model: str):
    """Align texts; each row carries its block, its distinct pairs and how often each is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = byte_bpe, piece_model
        if key not in _aligners:
            _aligners[key] = Aligner(*key)
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for piece in pieces(batch):
                size = pc.sum(pc.binary_length(piece.column("text"))).as_py()
                if held and held + size > BLOCK_BYTES:
                    block, held = block + 1, 0
                held += size
                kept, columns = _aligners[key].align(piece.column("text").to_pylist())
                if kept:
                    lists = np.append(0, np.cumsum(columns.pop("distinct"))).astype(np.int32)
                    columns |= {name: pa.ListArray.from_arrays(lists, columns[name]) for name in ("pairs", "links")}
                    source = piece.select(["digest", "copies"]).take(pa.array(kept))
                    yield pa.record_batch({"block": np.full(len(kept), block), "digest": source["digest"], "copies": source["copies"], **columns})

    return run


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of each stretch of rows of one block, with the documents that hold them."""
    for batch in batches:
        block = batch.column("block").to_numpy()
        bounds = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
            if start == stop:
                continue
            part = batch.slice(start, stop - start)
            lists = part.column("pairs")
            times = np.repeat(part.column("copies").to_numpy(), pc.list_value_length(lists).to_numpy())
            pairs, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
            documents = np.zeros(len(pairs), np.int64)
            np.add.at(documents, place, times)
            yield pa.record_batch({"block": np.full(len(pairs), block[start]), "pair": pairs, "documents": documents})


def _measure(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of one block's links, text by text."""
    if not texts.num_rows:
        return pa.table({"digest": pa.array([], pa.binary()), "n_best": pa.array([], pa.int64()), "count_sum": pa.array([], pa.int64())})
    order = np.argsort(counts.column("pair").to_numpy())
    known = counts.column("pair").to_numpy()[order]
    documents = counts.column("documents").to_numpy()[order]
    best = counts.column("best").to_numpy()[order].astype(np.int64)
    lists, links = texts.column("pairs").combine_chunks(), texts.column("links").combine_chunks().flatten().to_numpy()
    at = np.searchsorted(known, lists.flatten().to_numpy())
    first = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))[:-1]
    return pa.table(
        {
            "digest": texts.column("digest"),
            "n_best": np.add.reduceat(links * best[at], first),
            "count_sum": np.add.reduceat(links * documents[at], first),
        }
    )


def align_tokens(docs: DataFrame, byte_bpe: str, piece_model: str) -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over ``docs``; returns measures for each row and counts for each pair of ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are not looked at, and
    rows may repeat. ``byte_bpe`` is a byte-level BPE file of the tokenizers
    library, which is given a space and the text; ``piece_model`` is a
    sentencepiece model that adds the space itself. Every executor must be able
    to read both. Special tokens written in a text are ordinary text.

    The measures are ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links to the partner that most documents give the
    first tokenizer's id, ties included), ``count_sum`` (documents that hold
    each link's pair, summed over the links) and ``groups_sha256``. NULL and
    empty texts, and those whose tokens do not give back the text's bytes, have
    zeros and an empty digest. The counts are ``id_a``, ``id_b``, ``documents``
    and ``best``. An empty table gives two empty results.
    """
    n_b = SentencePieceProcessor(model_file=piece_model).vocab_size()
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    distinct = docs.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).withColumn("digest", digest)
    aligned = stable(distinct.mapInArrow(_aligned(byte_bpe, piece_model), ALIGNED), "aligned")

    held = aligned.select("block", "copies", "pairs").mapInArrow(_block_pairs, "block long, pair long, documents long")
    held = stable(held.groupBy("block", "pair").agg(F.sum("documents").alias("documents")), "pairs")
    counted = held.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn("id_a", F.floor(F.col("pair") / n_b))
    highest = counted.groupBy("id_a").agg(F.max("documents").alias("most"))
    counts = stable(
        counted.join(highest, "id_a").select("pair", "id_a", "documents", (F.col("documents") == F.col("most")).alias("best")), "counts"
    )

    wanted = held.select("block", "pair").join(counts.select("pair", "documents", "best"), "pair")
    sums = (
        aligned.select("block", "digest", "pairs", "links")
        .groupBy("block")
        .cogroup(wanted.groupBy("block"))
        .applyInArrow(_measure, "digest binary, n_best long, count_sum long")
    )
    measures = aligned.drop("block", "copies", "pairs", "links").join(sums, "digest")
    zeros = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    by_row = docs.select("doc_id", digest.alias("digest")).join(measures, "digest", "left")
    return (
        by_row.select("doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in zeros], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")),
        counts.select(F.col("id_a"), F.pmod("pair", F.lit(n_b)).alias("id_b"), "documents", "best"),
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of all ``documents`` under the two tokenizers in the folder that TOKENIZER_DIR names."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    byte_bpe, piece_model = os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model")
    return align_tokens(read_table(spark, folder, "documents"), byte_bpe, piece_model)[0]
