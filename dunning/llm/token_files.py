"""Token ids of documents in compressed binary files, by batched Re-Pair.

A file holds the ids of consecutive documents. Pairs of ids that occur often are
replaced by new symbols, again and again; the pairs behind the symbols are the
file's rules. No symbol spans two documents, and the length of each symbol's
expansion is stored, so any document can be decoded alone.

Layout, all numbers little-endian: the magic, a line of JSON with the names,
types and sizes of the arrays, then the arrays ``rules`` (two symbols each),
``lengths`` (ids each rule expands to), ``doc_id``, ``n_tokens``, ``n_symbols``
(one per document) and ``symbols``.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunning.llm.files import create_file, open_file
from dunning.llm.tables import read_table
from dunning.llm.tokenizing import encoder
from dunning.llm.words import pieces
from dunning.operators.scan import stable, temporary_path

MAGIC = b"TOKENS01"
#: Ids after which a file is closed and the next one begun.
FILE_TOKENS = 1 << 22
ROUNDS, PAIRS_A_ROUND, LEAST_USES = 6, 2500, 24
#: Bits of the table that finds a pair's rule; a table of this size stays in the processor's cache.
_SLOTS = 18


def compress(ids: np.ndarray, ends: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs in rounds; ``ends`` are the documents' last positions plus one.

    Returns the symbols, the documents' new ends and the rules: symbol
    ``n_ids + i`` stands for the pair ``rules[i]``. Each round takes the most
    frequent pairs together; where two overlap, the left one wins.
    """
    kind, bits = ids.dtype, 8 * ids.dtype.itemsize
    wide = np.uint32 if bits == 16 else np.uint64
    room = (1 << bits) - n_ids
    rules = np.zeros((0, 2), kind)
    last = np.zeros(len(ids), dtype=bool)
    last[ends - 1] = True
    for _ in range(ROUNDS):
        if len(ids) < 2 or len(rules) >= room:
            break
        pairs = ids[:-1].astype(wide) << wide(bits) | ids[1:]
        inside = np.sort(pairs[~last[:-1]])
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(inside)), bool), inside[1:] != inside[:-1]]))
        uses = np.diff(np.append(first, len(inside)))
        often = np.flatnonzero(uses >= LEAST_USES)
        often = often[np.argsort(-uses[often], kind="stable")][: min(PAIRS_A_ROUND, room - len(rules))]
        if not len(often):
            break
        chosen = inside[first[often]]

        def slot(x: np.ndarray, wide: type = wide, bits: int = bits) -> np.ndarray:
            return (x * wide(0x9E3779B97F4A7C15 & ((1 << 2 * bits) - 1) | 1)) >> wide(2 * bits - _SLOTS)

        chosen = chosen[np.sort(np.unique(slot(chosen), return_index=True)[1])]  # one pair per slot
        table = np.zeros(1 << _SLOTS, np.int32)
        table[slot(chosen)] = np.arange(1, len(chosen) + 1)
        rule = table[slot(pairs)]
        at = np.flatnonzero(rule)
        at = at[(chosen[rule[at] - 1] == pairs[at]) & ~last[at]]
        # In a run of overlapping matches every other one is replaced.
        begins = np.ones(len(at), dtype=bool)
        begins[1:] = at[1:] != at[:-1] + 1
        run = np.flatnonzero(begins)
        place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
        at = at[place % 2 == 0]
        ids = ids.copy()
        ids[at] = (n_ids + len(rules) + rule[at] - 1).astype(kind)
        last[at] |= last[at + 1]
        keep = np.ones(len(ids), dtype=bool)
        keep[at + 1] = False
        ids, last = ids[keep], last[keep]
        mask = wide((1 << bits) - 1)
        rules = np.concatenate([rules, np.stack([chosen >> wide(bits), chosen & mask], axis=1).astype(kind)])
    return ids, np.flatnonzero(last) + 1, rules


def expansion_lengths(rules: np.ndarray, n_ids: int) -> np.ndarray:
    lengths = np.ones(n_ids + len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[n_ids + i] = lengths[a] + lengths[b]
    return lengths[n_ids:]


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that ``symbols`` stand for; any slice of a file's symbols can be given."""
    if not len(rules):
        return symbols
    size = np.concatenate([np.ones(n_ids, np.int64), lengths])
    start = np.concatenate([np.arange(n_ids), n_ids + np.cumsum(lengths) - lengths])
    phrases = np.empty(n_ids + int(lengths.sum()), symbols.dtype)
    phrases[:n_ids] = np.arange(n_ids)
    for i, (a, b) in enumerate(rules.tolist()):  # a rule only uses symbols made before it
        at, middle = start[n_ids + i], start[n_ids + i] + size[a]
        phrases[at:middle] = phrases[start[a] : start[a] + size[a]]
        phrases[middle : middle + size[b]] = phrases[start[b] : start[b] + size[b]]
    sizes = size[symbols]
    ends = np.cumsum(sizes)
    return phrases[np.repeat(start[symbols] - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)]


def write_file(folder: str, doc_ids: np.ndarray, ids: list[bytes], id_type: np.dtype, n_ids: int) -> str:
    n_tokens = np.array([len(x) for x in ids], np.int64) // id_type.itemsize
    symbols, ends, rules = compress(np.frombuffer(b"".join(ids), id_type), np.cumsum(n_tokens), n_ids)
    arrays = {
        "rules": rules.ravel(),
        "lengths": expansion_lengths(rules, n_ids),
        "doc_id": doc_ids,
        "n_tokens": n_tokens,
        "n_symbols": np.diff(ends, prepend=0),
        "symbols": symbols,
    }
    uri, out = create_file(folder, ".tokens")
    with out:
        head = {"n_ids": n_ids, "arrays": [[k, x.dtype.newbyteorder("<").str, len(x)] for k, x in arrays.items()]}
        out.write(MAGIC + json.dumps(head).encode() + b"\n")
        for x in arrays.values():
            out.write(x.astype(x.dtype.newbyteorder("<")).tobytes())
    return uri


def read_file(uri: str) -> tuple[dict[str, np.ndarray], int]:
    """A file's arrays, and how many ids the tokenizer has."""
    with open_file(uri) as file:
        data = file.read()
    if not data.startswith(MAGIC):
        raise ValueError(f"{uri} is not a token file")
    at = data.index(b"\n") + 1
    head, arrays = json.loads(data[len(MAGIC) : at]), {}
    for name, kind, n in head["arrays"]:
        arrays[name] = np.frombuffer(data, kind, n, at)
        at += arrays[name].nbytes
    return arrays, head["n_ids"]


def _write(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end, n_ids = np.array([end_id], encode.id_type).tobytes(), encode.tokenizer.get_vocab_size()
        doc_ids: list[int] = []
        ids: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            uri = write_file(folder, np.array(doc_ids, np.int64), ids, encode.id_type, n_ids)
            row = {"uri": [uri], "first_doc": [doc_ids[0]], "n_tokens": [held // encode.id_type.itemsize]}
            return pa.record_batch(row, pa.schema([("uri", pa.string()), ("first_doc", pa.int64()), ("n_tokens", pa.int64())]))

        for batch in batches:
            for piece in pieces(batch):
                new = [x + end for x in encode.encode([t or "" for t in piece.column("text").to_pylist()])]
                doc_ids += piece.column("doc_id").to_pylist()
                ids += new
                held += sum(map(len, new))
                if held >= FILE_TOKENS * encode.id_type.itemsize:
                    yield close()
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield close()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text, end it with ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``docs`` has ``doc_id`` and ``text``; other columns are not looked at, and
    rows without an id are left out. NULL is the empty text. ``folder`` is
    shared storage; ``tokenizer`` is a byte-level BPE file of the tokenizers
    library that every executor can read. Returns one row per file: ``uri``,
    ``first_doc``, ``n_tokens`` and ``start``, the number of ids in the files
    before it. Files of failed tasks may be left in the folder but are not in
    the result.
    """
    ordered = docs.select("doc_id", "text").where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stable(ordered.mapInArrow(_write(folder, tokenizer, end_id), "uri string, first_doc long, n_tokens long"), "files")
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("bigint")))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            arrays, n_ids = read_file(row["uri"])
            ids = expand(arrays["symbols"], arrays["rules"].reshape(-1, 2), arrays["lengths"], n_ids).astype("<u4")
            ends = np.cumsum(arrays["n_tokens"])
            starts = ends - arrays["n_tokens"]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.record_batch(
                {"doc_id": arrays["doc_id"], "start": row["start"] + starts, "n_tokens": arrays["n_tokens"], "ids_crc32": pa.array(sums, pa.int64())}
            )


def read_token_index(files: DataFrame) -> DataFrame:
    """Decode the files of :func:`write_token_files`: each document's place, length and checksum."""
    dealt = files.select("uri", "start").repartition(max(1, files.count()))
    return dealt.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``documents`` as token files and report each from what was written.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(read_table(spark, folder, "documents"), temporary_path(spark, "tokens"), tokenizer)
    return read_token_index(files)
