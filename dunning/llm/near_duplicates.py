"""Near-duplicate documents by HyperMinHash sketches.

Each text's set of word shingles becomes a sketch of short registers: the
shingle hashes are dealt over buckets, and each bucket keeps of its smallest
hash only the number of leading zeros and a few mantissa bits. Runs of
registers (bands) that two documents share make them candidates. Inside a
family of candidates the Jaccard similarity is first estimated from the
registers, less the matches that chance gives such short registers, and then
confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.components import connected_components
from dunning.llm.tables import read_table
from dunning.llm.words import mix, pieces, shingle_sets
from dunning.operators.scan import stable

BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
EMPTY = 0xFFFF
#: Documents and shingles that a block of one family holds, about; larger
#: families have several blocks.
BLOCK, BLOCK_SHINGLES = 1000, 1 << 22
#: Members of a large family, about, that all of its blocks are compared with first.
REPRESENTATIVES = 16


def sketches(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Registers (one row per set) of sorted 64-bit shingle hashes; ``first`` bounds the sets.

    A register is leading zeros << 10 | mantissa. Buckets without a shingle
    borrow the register of another one, tried in an order that is the same for
    all documents, so that small sets compare by the same rule.
    """
    n = len(first) - 1
    out = np.full((n, REGISTERS), EMPTY, dtype=np.uint16)
    if len(sets):
        text = np.repeat(np.arange(n), np.diff(first))
        spread = (sets >> np.uint64(32)) * np.uint64(REGISTERS)
        bucket = (spread >> np.uint64(32)).astype(np.int64)
        new = np.ones(len(sets), dtype=bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (text[1:] != text[:-1])
        low = np.uint64(0xFFFFFFFF)
        rest = ((spread[new] & low) << np.uint64(32)) | (sets[new] & low)
        fraction, exponent = np.frexp(np.maximum(rest, 1).astype(np.float64))
        zeros = np.clip(64 - exponent, 0, 62)
        mantissa = ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64) & ((1 << MANTISSA_BITS) - 1)
        out[text[new], bucket[new]] = zeros << MANTISSA_BITS | mantissa
    filled = out != EMPTY
    rows = np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1))
    source, there = out[rows].copy(), filled[rows]
    open_row, open_bucket = np.nonzero(~there)
    attempt = 0
    while len(open_row):
        attempt += 1
        if attempt <= 4 * REGISTERS:
            order = mix(np.arange(REGISTERS, dtype=np.uint64) * np.uint64(100_003) + np.uint64(attempt))
            tried = (order % np.uint64(REGISTERS)).astype(np.int64)[open_bucket]
        else:
            tried = (open_bucket + attempt) % REGISTERS
        found = there[open_row, tried]
        out[rows[open_row[found]], open_bucket[found]] = source[open_row[found], tried[found]]
        open_row, open_bucket = open_row[~found], open_bucket[~found]
    return out


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; the band's number is part of it."""
    keys = np.zeros((len(registers), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + registers[:, row::ROWS].astype(np.uint64))
    return keys


def estimated_jaccard(one: np.ndarray, many: np.ndarray, n_one: int, n_many: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one set with many, from registers, corrected for chance matches."""
    binade = np.arange(64)

    def zeros_chance(n: np.ndarray) -> np.ndarray:
        load = np.maximum(np.asarray(n, float) / REGISTERS, 1.0)[..., None]
        return np.exp(-load * 0.5 ** (binade + 1)) - np.exp(-load * 0.5**binade)

    chance = zeros_chance(n_many) @ zeros_chance(np.array(n_one)) / (1 << MANTISSA_BITS)
    return ((many == one).mean(axis=1) - chance) / (1 - chance)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets, first = shingle_sets(piece.column("text"), width)
                total = np.zeros((2, len(sets) + 1), np.uint64)
                np.cumsum(mix(sets), out=total[0, 1:])
                np.cumsum(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), out=total[1, 1:])
                same = total[:, first[1:]] - total[:, first[:-1]]
                keys = band_keys(sketches(sets, first)).view(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": piece.column("doc_id"),
                        "n_shingles": np.diff(first),
                        "set_a": same[0].view(np.int64),
                        "set_b": same[1].view(np.int64),
                        "bands": pa.FixedSizeListArray.from_arrays(keys.ravel(), BANDS).cast(pa.list_(pa.int64())),
                    }
                )

    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets, first = shingle_sets(piece.column("text"), width)
                lists = pa.LargeListArray.from_arrays(first, sets.view(np.int64)).cast(pa.list_(pa.int64()))
                rest = {name: piece.column(name) for name in ("doc_id", "known", "tasks")}
                yield pa.record_batch(rest | {"shingles": lists})

    return run


def _find(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int, known: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the given sets as all their links with Jaccard >= percent / 100 would.

    Sets with the same ``known`` label are connected already. A pair is tested
    only while its two sides aren't connected yet, so at most one link fewer
    than there are labels comes out.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    first = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.concatenate(sets)
    registers = sketches(flat.view(np.uint64), first)
    distinct, flat = np.unique(flat, return_inverse=True)
    marked = np.zeros(len(distinct), dtype=bool)
    # Five standard deviations of the estimate below the threshold; small sets go straight to the exact test.
    share = percent / 100
    least = share - 5 * math.sqrt(share * (1 - share) / REGISTERS)
    _, first_of, label = np.unique(known, return_index=True, return_inverse=True)
    parent, links = first_of[label].tolist(), []
    for i in range(1, n):
        small, large = np.minimum(sizes[:i], sizes[i]), np.maximum(sizes[:i], sizes[i])
        near = np.flatnonzero((100 * small >= percent * large) & (label[:i] != label[i]))
        if len(near) > 8:
            estimate = estimated_jaccard(registers[i], registers[near], sizes[i], sizes[near])
            sure = small[near] < REGISTERS // 2
            near, estimate = near[sure | (estimate >= least)], estimate[sure | (estimate >= least)]
            near = near[np.argsort(-estimate, kind="stable")]
        marked[flat[first[i] : first[i + 1]]] = True
        step = 8
        while len(near):  # most likely partners first; what they connect needs no test
            now, near = near[:step], near[step:]
            for j in now.tolist():
                if _find(parent, j) != _find(parent, i):
                    both = int(np.count_nonzero(marked[flat[first[j] : first[j + 1]]]))
                    if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                        parent[_find(parent, j)] = _find(parent, i)
                        links.append((int(ids[i]), int(ids[j])))
            if len(near):
                roots = np.fromiter((_find(parent, x) for x in near.tolist()), np.int64, len(near))
                near = near[roots != _find(parent, i)]
            step *= 4
        marked[flat[first[i] : first[i + 1]]] = False
    return links


def _confirm(percent: int):
    def run(table: pa.Table) -> pa.Table:
        lists = table.column("shingles").combine_chunks()
        at = lists.offsets.to_numpy()
        values = lists.values.to_numpy()
        sets = [values[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        links = links_within(table.column("doc_id").to_numpy(), sets, percent, table.column("known").to_numpy())
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def _compare(docs: DataFrame, dealt: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) found inside each task. ``dealt`` has ``doc_id``, ``known`` (label of what is
    connected already) and ``tasks``, each a family and two block numbers."""
    # The families grow with the corpus, so they are never broadcast.
    sets = docs.join(dealt.hint("merge"), "doc_id").select("doc_id", "text", "known", "tasks").mapInArrow(
        _shingles(width),
        "doc_id long, known long, tasks array<struct<family: long, rest: long, block: long>>, shingles array<long>",
    )
    compared = sets.select("doc_id", "known", "shingles", F.explode("tasks").alias("task")).select("doc_id", "known", "shingles", "task.*")
    return compared.groupBy("family", "rest", "block").applyInArrow(_confirm(percent), "a long, b long")


def _tasks(rest: Column, block: Column) -> Column:
    """All tasks of a document for an array of rest numbers and one of block numbers."""
    task = lambda r, b: F.struct(F.col("family").alias("family"), r.cast("bigint").alias("rest"), b.cast("bigint").alias("block"))
    return F.flatten(F.transform(rest, lambda r: F.transform(block, lambda b: task(r, b))))


def _up_to(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(0).cast("bigint"), n - 1)).otherwise(F.array().cast("array<bigint>"))


def _family_links(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect the ``members`` (``doc_id``, ``family``, ``n_shingles``) of each family.

    Each block is compared with itself and the family's representatives, which
    connects most copies of one text. Then only documents outside the family's
    largest component, the rest, are compared with all blocks. The work on a
    family of near copies therefore grows with its size, not with the square.
    """
    n = F.count(F.lit(1))
    families = members.groupBy("family").agg(
        n.alias("n"), F.greatest(F.ceil(n / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    blocked = stable(members.join(families, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")), "blocks")
    represents = F.pmod(F.xxhash64(F.lit("representative"), "doc_id"), F.col("n")) < REPRESENTATIVES
    blocks = F.when(represents, _up_to(F.col("blocks"))).otherwise(F.array("block"))
    dealt = blocked.select("doc_id", F.col("doc_id").alias("known"), _tasks(F.array(F.lit(-1)), blocks).alias("tasks"))
    links = stable(_compare(docs, dealt, width, percent), "links")

    large = blocked.where("blocks > 1")
    if large.isEmpty():
        return links
    found = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    large = stable(large.join(found, "doc_id", "left").withColumn("known", F.coalesce("component", "doc_id")), "large")
    sizes = large.groupBy("family", "known").agg(n.alias("n"), F.sum("n_shingles").alias("size"))
    rests = sizes.groupBy("family").agg(
        F.max_by("known", F.struct("n", "known")).alias("main"),
        (F.sum("n") - F.max("n")).alias("n_rest"),
        (F.sum("size") - F.max_by("size", F.struct("n", "known"))).alias("size_rest"),
    )
    rests = rests.where("n_rest > 0").select(
        "family", "main", F.greatest(F.ceil(F.col("n_rest") / BLOCK), F.ceil(F.col("size_rest") / BLOCK_SHINGLES)).alias("rests")
    )
    own = F.when(F.col("known") != F.col("main"), F.array(F.pmod(F.xxhash64("doc_id", F.lit("rest")), "rests")))
    tasks = F.array_union(
        _tasks(_up_to(F.col("rests")), F.array("block")),
        F.coalesce(_tasks(own, _up_to(F.col("blocks"))), F.array().cast("array<struct<family: long, rest: long, block: long>>")),
    )
    dealt = large.join(rests, "family").select("doc_id", "known", tasks.alias("tasks"))
    return links.union(_compare(docs, dealt, width, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose lower-cased shingle sets have a Jaccard similarity of percent / 100 or more.

    ``docs`` has ``doc_id`` (bigint, unique) and ``text``; other columns are
    not looked at. Returns one row per document: ``doc_id``, ``n_shingles``
    (distinct ``width``-word shingles; a shorter text's whole word sequence is
    its only one), ``component_id`` (smallest doc_id reachable over links) and
    ``kept`` (whether that is the document itself). NULL, empty and blank texts
    have no shingles and are linked with nothing. An empty table gives an empty
    result.

    Documents with equal sets are one class from the start, whatever their
    number. Candidate families are connected over shared bands. A family is
    compared in blocks, and each comparison returns only the links that connect
    its documents.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    sketched = stable(
        docs.mapInArrow(_sketch(width), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches"
    )
    equal = ["n_shingles", "set_a", "set_b"]
    classes = stable(
        sketched.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("class_id")), "classes"
    )
    keys = (
        sketched.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", F.explode("bands").alias("band"))
    )
    lowest = keys.groupBy("band").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    families = connected_components(keys.join(lowest, "band").select(F.col("doc_id").alias("a"), "b"))
    members = families.union(families.select("component", "component").distinct()).toDF("doc_id", "family")
    members = members.join(sketched.select("doc_id", "n_shingles"), "doc_id")
    components = connected_components(_family_links(docs, members, width, percent))

    component = F.coalesce("component", "class_id", "doc_id")
    return (
        sketched.select("doc_id", *equal)
        .join(classes, equal, "left")
        .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: four-word shingles, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4)
