"""Remove passages that occur more than once in the corpus, by suffix trees in groups.

A passage of ``width`` words that occurs twice starts two suffixes with a common
path of that depth in the corpus's suffix tree. The tree is never built whole:

* Of the short word runs inside a window, the one with the smallest hash is its
  anchor. Equal windows have equal anchors, so suffixes are dealt by them.
  Neighbouring windows with one anchor travel together as one stretch of text,
  and equal stretches count as one leaf.
* An anchor seen once has no internal node under it and ends there. Groups that
  fit into memory get a subtree, whose internal nodes of at least ``width`` words
  are the repeats. In larger groups each suffix is dealt by a longer prefix, its
  whole window; such a group is one deep node, and only has to be counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.tables import read_table
from dunning.llm.words import Words, find_words, mix, pieces, shingles
from dunning.operators.scan import stable

#: Words of an anchor, at most; narrower windows use all their words.
ANCHOR = 6
#: Leaves under one anchor that a subtree may hold, about 2 MB of words.
GROUP_LEAVES = 5000
_ORDER_BITS = np.uint64(24)


def stretches(words: Words, width: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: text number, first word, number of windows, hashes of anchor and words."""
    short = min(ANCHOR, width)
    n = len(words.hash)
    windows, at = shingles(words, width)
    if not len(at):
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "windows", "anchor", "content")}
    grams = np.zeros(n, np.uint64)
    runs = words.hash[: n - short + 1].copy()
    for k in range(1, short):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words.hash[k : n - short + 1 + k]
    grams[: len(runs)] = mix(runs)
    # The smallest gram of each window; its place breaks ties, so equal windows agree.
    best = (grams >> _ORDER_BITS << _ORDER_BITS) | (np.arange(n, dtype=np.uint64) & np.uint64((1 << 24) - 1))
    reach, wanted = 1, width - short + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        best[:-step] = np.minimum(best[:-step], best[step:])
        reach += step
    low = np.uint64((1 << 24) - 1)
    anchor = at + ((best[at] & low) - (at.astype(np.uint64) & low) & low).astype(np.int64)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    # A stretch's content is the sum over its windows, each hashed with the anchor's place in it.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(windows + (anchor - at).astype(np.uint64)))])
    start = at[first]
    text = np.searchsorted(words.first, start, side="right") - 1
    return {
        "text": text,
        "start": start - words.first[text],
        "windows": count,
        "anchor": grams[anchor[first]].view(np.int64),
        "content": mix(total[first + count] - total[first]).view(np.int64),
    }


def _stretches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = stretches(find_words(piece.column("text")), width)
                ids = piece.column("doc_id").take(pa.array(found["text"]))
                span = found["start"] << 8 | found["windows"]  # fewer than 256 windows share an anchor
                yield pa.record_batch(
                    {"doc_id": ids, "span": span, "anchor": found["anchor"], "content": found["content"]}
                )

    return run


def _leaves(width: int):
    """The words of each leaf; in groups that are too large, one row per suffix with its window's hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = find_words(piece.column("text"))
                lists = piece.column("leaves")
                leaf = lists.flatten()
                counts = np.diff(lists.offsets.to_numpy())
                text = np.repeat(np.arange(piece.num_rows), counts)
                span = leaf.field("span").to_numpy()
                large = leaf.field("large").to_numpy(zero_copy_only=False)
                begin = words.first[text] + (span >> 8)
                ids = piece.column("doc_id").to_numpy()[text]

                lengths = (span & 255)[~large] + width - 1
                ends = np.cumsum(lengths)
                flat = np.repeat(begin[~large] - (ends - lengths), lengths) + np.arange(int(lengths.sum()))
                codes = pa.ListArray.from_arrays(
                    np.append(0, ends).astype(np.int32), (words.hash[flat] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                )
                yield pa.record_batch(
                    {"key": leaf.field("anchor").filter(pa.array(~large)), "doc_id": ids[~large], "span": span[~large], "words": codes}
                )
                if large.any():
                    windows, at = shingles(words, width)
                    many = (span & 255)[large]
                    ends = np.cumsum(many)
                    place = np.repeat(begin[large] - (ends - many), many) + np.arange(int(many.sum()))
                    own = np.repeat(words.first[text[large]], many)
                    yield pa.record_batch(
                        {
                            "key": windows[np.searchsorted(at, place)].view(np.int64),
                            "doc_id": np.repeat(ids[large], many),
                            "span": (place - own) << 8 | 1,
                            "words": pa.nulls(len(place), pa.list_(pa.int32())),
                        }
                    )

    return run


def deep_suffixes(group: np.ndarray, codes: np.ndarray, first: np.ndarray, windows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes under internal nodes of ``width`` words or more, as leaf number and word within the leaf.

    Leaf i belongs to subtree ``group[i]`` and has the words ``codes[first[i]:first[i + 1]]``, of which
    the first ``windows[i]`` start suffixes. The subtrees are held in array form: the suffixes sorted
    along their paths, where each internal node is a run of neighbours with a common prefix.
    """
    ends = np.cumsum(windows)
    leaf = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(int(ends[-1])) - np.repeat(ends - windows, windows)
    at = first[leaf] + offset
    path, depth, value = {1: mix(codes.astype(np.uint64) + np.uint64(1))}, 1, None
    while 2 * depth <= width:
        path[2 * depth] = path[depth].copy()
        path[2 * depth][:-depth] = mix(path[depth][:-depth] * np.uint64(3) + path[depth][depth:])
        depth *= 2
    done, value = 0, np.zeros(len(at), np.uint64)
    levels = []
    for step in sorted(path, reverse=True):
        if done + step <= width:
            value = mix(value * np.uint64(5) + path[step][at + done])
            done += step
            levels.append(value)
    order = np.lexsort((*reversed(levels), group[leaf]))
    same = (levels[-1][order][1:] == levels[-1][order][:-1]) & (group[leaf][order][1:] == group[leaf][order][:-1])
    node = np.zeros(len(order), dtype=bool)
    node[1:] |= same
    node[:-1] |= same
    found = order[node]
    return leaf[found], offset[found]


def _subtrees(width: int):
    """Rows arrive sorted by key; a subtree is built once all leaves of its key are there."""

    def repeats(table: pa.Table) -> pa.RecordBatch:
        lists = table.column("words").combine_chunks()
        first, span = lists.offsets.to_numpy(), table.column("span").to_numpy()
        codes = lists.values.to_numpy().view(np.uint32)
        leaf, offset = deep_suffixes(table.column("key").to_numpy(), codes, first.astype(np.int64), span & 255, width)
        return pa.record_batch(
            {"doc_id": table.column("doc_id").to_numpy()[leaf], "span": ((span[leaf] >> 8) + offset) << 8 | 1}
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_numpy()
            earlier = np.flatnonzero(keys != keys[-1])
            cut = int(earlier[-1]) + 1 if len(earlier) else 0
            if held and cut == 0 and held[-1].column("key")[-1].as_py() != keys[0]:
                yield repeats(pa.Table.from_batches(held))
                held = []
            if cut:
                yield repeats(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield repeats(pa.Table.from_batches(held))

    return run


def _cut(width: int):
    """Cut the words that repeated windows cover out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = find_words(piece.column("text"))
                lists = piece.column("spans")
                spans = lists.flatten().to_numpy()
                text = np.repeat(np.arange(piece.num_rows), np.diff(lists.offsets.to_numpy()) if len(lists) else 0)
                change = np.zeros(len(words.hash) + 1, np.int64)
                begin = words.first[text] + (spans >> 8)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + (spans & 255) + width - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                # A removed word goes with the white space up to the next word or the text's end.
                until = np.append(words.start[1:], len(words.data))
                last = words.first[1:][words.counts > 0] - 1
                until[last] = words.text_start[1:][words.counts > 0]
                edge = np.zeros(len(words.data) + 1, np.int64)
                np.add.at(edge, words.start[gone], 1)
                np.add.at(edge, until[gone], -1)
                keep = np.cumsum(edge[:-1]) == 0
                offsets = np.concatenate([[0], np.cumsum(keep)])[words.text_start]
                kept = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep])]
                ).cast(pa.string())
                yield pa.record_batch(
                    {"doc_id": piece.column("doc_id"), "n_words": words.counts, "n_removed": removed, "text": kept}
                )

    return run


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also starts elsewhere in the corpus.

    ``docs`` has ``doc_id`` (bigint, unique) and ``text``; other columns are not
    looked at. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (what
    is left; unchanged where nothing was removed). All copies of a passage go,
    the first included, and windows are judged on the texts as they came. NULL
    counts as the empty text. An empty table gives an empty result. ``width``
    may be from 1 to 200.
    """
    if not 1 <= width <= 200:
        raise ValueError(f"width must be from 1 to 200 words, not {width}")
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    found = stable(docs.mapInArrow(_stretches(width), "doc_id long, span long, anchor long, content long"), "stretches")
    leaves = stable(
        found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "span")).alias("at")),
        "leaves",
    )
    copied = found.join(leaves.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select("doc_id", "span")

    groups = leaves.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = (
        leaves.join(groups, "anchor")
        .groupBy("at.doc_id")
        .agg(F.collect_list(F.struct("anchor", "at.span", (F.col("n") > GROUP_LEAVES).alias("large"))).alias("leaves"))
    )
    suffixes = stable(
        docs.join(dealt, "doc_id").mapInArrow(_leaves(width), "key long, doc_id long, span long, words array<int>"), "suffixes"
    )
    subtrees = suffixes.where("words is not null").repartition("key").sortWithinPartitions("key")
    nodes = subtrees.mapInArrow(_subtrees(width), "doc_id long, span long")
    single = suffixes.where("words is null")
    counted = single.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    deep = single.join(counted, "key", "left_semi").select("doc_id", "span")

    repeated = copied.union(nodes).union(deep).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    marked = docs.join(repeated, "doc_id", "left").withColumn("spans", F.coalesce("spans", F.array().cast("array<bigint>")))
    return marked.mapInArrow(_cut(width), "doc_id long, n_words long, n_removed long, text string")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document of ``documents`` after passages of 35 repeated words are removed."""
    left = remove_repeated_passages(read_table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace("text", r"[ \t\n\x0B\f\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
