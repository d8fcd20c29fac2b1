"""Find stretches of text that repeat with a fixed period, and cut them to one period.

Two positions of one text whose following words agree for at least twice their
distance start a periodic stretch. They are found over the suffixes of the text
from the longest common prefix to the shortest, as in Kruskal's algorithm: each
step unites two classes of suffixes, and positions that become neighbours within
the united class are the only ones that can start a run with its smallest period.
Texts in which no stretch of words occurs twice are never sorted.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.words import Words, find_words, mix, pieces, shingles

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _texts_with_repeats(words: Words, width: int) -> np.ndarray:
    """Texts in which the same ``width`` words start at two places."""
    runs, at = shingles(words, width)
    text = np.searchsorted(words.first, at, side="right") - 1
    keys = np.sort(mix(runs + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    if not (keys[1:] == keys[:-1]).any():
        return np.zeros(0, np.int64)
    order = np.lexsort((runs, text))
    same = (runs[order][1:] == runs[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.unique(text[order][1:][same])


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``codes`` in sorted order, and how many codes each shares with the one before it.

    Ranks of prefixes double in length until all differ. The ranks of every
    length are kept, and comparing them from long to short gives the shared lengths.
    """
    n = len(codes)
    levels = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
    order = np.argsort(levels[0], kind="stable")
    while 1 << len(levels) - 1 < n:
        rank, reach = levels[-1], 1 << len(levels) - 1
        if rank[order[-1]] == n - 1:
            break
        key = rank * (n + 1)
        key[: n - reach] += rank[reach:] + 1
        order = np.argsort(key, kind="stable")
        new = np.ones(n, np.int64)
        new[0] = 0
        new[1:] = key[order][1:] != key[order][:-1]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        levels.append(rank)
    shared = np.zeros(n, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for k in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(a, b) + (1 << k) <= n)
        equal = inside[levels[k][a[inside]] == levels[k][b[inside]]]
        shared[equal + 1] += 1 << k
        a[equal] += 1 << k
        b[equal] += 1 << k
        inner = np.flatnonzero(np.maximum(a, b) < n)
        if not len(inner):
            break
    return order, shared


def periodic_runs(codes: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    """Maximal stretches (start, length, period) of ``codes`` with at least ``least`` codes and ``times`` smallest periods.

    ``times`` is 3 or more. A run of period q and length n starts two suffixes,
    q apart, that share n - q codes, at least twice q. No suffix between them
    shares as many, or the period would be smaller, so the two are neighbours
    once all suffixes that share n - q codes are united.
    """
    order, shared = suffix_order(codes)
    at, code = order.tolist(), codes.tolist()
    # The fewest codes that the two suffixes of a run can share.
    fewest = -(-least * (times - 1) // times)
    steps = np.flatnonzero(shared >= max(1, fewest))
    steps = steps[np.argsort(-shared[steps], kind="stable")]
    parent = list(range(len(at)))
    members: list[list[int]] = [[x] for x in at]
    found = []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for place, common in zip(steps.tolist(), shared[steps].tolist(), strict=True):
        large, small = root(place - 1), root(place)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        united, added = members[large], members[small]
        parent[small] = large
        members[small] = []
        for x in added:
            insort(united, x)
        reach = common // (times - 1)
        for k, x in enumerate(added):
            i = bisect_left(united, x)
            # Neighbours that come from the same class were neighbours before.
            if i and (k == 0 or united[i - 1] != added[k - 1]):
                before = united[i - 1]
                if x - before <= reach and common + x - before >= least and (before == 0 or code[before - 1] != code[x - 1]):
                    found.append((before, common + x - before, x - before))
            if i + 1 < len(united) and (k + 1 == len(added) or united[i + 1] != added[k + 1]):
                after = united[i + 1]
                if after - x <= reach and common + after - x >= least and (x == 0 or code[x - 1] != code[after - 1]):
                    found.append((x, common + after - x, after - x))
    found.sort(key=lambda run: (run[0], run[2]))
    return found


def _collapse(least: int, times: int):
    fewest = max(1, -(-least * (times - 1) // times))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = find_words(piece.column("text"))
                drop = np.zeros(len(words.hash) + 1, np.int64)
                runs: list[list[dict[str, int]]] = [[] for _ in range(piece.num_rows)]
                for text in _texts_with_repeats(words, fewest).tolist():
                    first, stop = words.first[text], words.first[text + 1]
                    for start, length, period in periodic_runs(words.hash[first:stop], least, times):
                        runs[text].append({"start": start, "length": length, "period": period})
                        drop[first + start + period] += 1
                        drop[first + start + length] -= 1
                keep = np.flatnonzero(np.cumsum(drop[:-1]) == 0)
                yield pa.record_batch(
                    {
                        "doc_id": piece.column("doc_id"),
                        "n_words": words.counts,
                        "runs": pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                        "text": _joined(words, keep),
                    }
                )

    return run


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The words ``keep`` of each text, joined by one space."""
    length = words.end[keep] - words.start[keep] + 1
    ends = np.cumsum(length)
    # Each word is copied with one byte more, which becomes the space.
    source = np.repeat(words.start[keep] - (ends - length), length) + np.arange(int(ends[-1]) if len(ends) else 0)
    data = np.append(words.data, np.uint8(0x20))[source]
    data[ends - 1] = 0x20
    until = np.append(0, ends)[np.searchsorted(keep, words.first)]
    whole = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(until) - 1, [None, pa.py_buffer(until.astype(np.int64)), pa.py_buffer(data)]
    )
    return pa.array([x[:-1] for x in whole.to_pylist()], pa.binary()).cast(pa.string())


def collapse_periodic_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """Report the periodic runs of each text, and cut every run to its first period.

    A run is a stretch of words with smallest period q, of at least ``least``
    words and ``times`` periods (3 or more), that no neighbouring word continues.
    ``docs`` has ``doc_id`` and ``text``; other columns are not looked at, rows
    may repeat, and ids may be NULL. Returns for each row ``doc_id``, ``n_words``,
    ``runs`` (start, length, period in words, by start, then period) and ``text``:
    the kept words, joined by one space. NULL and blank texts have no words, no
    runs, and an empty text. An empty table gives an empty result. A text is
    handled whole by one task, in memory that grows with its length.
    """
    if times < 3 or least < times:
        raise ValueError(f"a run needs 3 periods or more and a word for each, not {times} periods in {least} words")
    return docs.select("doc_id", "text").mapInArrow(
        _collapse(least, times), f"doc_id long, n_words long, runs array<{RUN}>, text string"
    )


def run_digest(collapsed: DataFrame) -> DataFrame:
    """Digest of :func:`collapse_periodic_runs`: the run that repeats most often, and checksums of runs and text."""
    runs = F.col("runs")
    # Length over period, compared exactly: a / b > c / d where a * d > c * b. Earlier runs win ties.
    most = F.aggregate(
        runs,
        F.lit(None).cast(RUN),
        lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best),
    )
    lines = F.transform(runs, lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size(runs) > 0, "\n").otherwise(""))
    return collapsed.withColumn("most", most).select(
        "doc_id",
        F.size(runs).cast("bigint").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
