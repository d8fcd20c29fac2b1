"""Deal documents to shards of equal bytes by histogram sort.

Documents are ordered by a key that mixes sources and keeps copies of one text
side by side. Where to cut that order is found by counting: all partitions
count the bytes below a set of candidate keys, the candidates around each cut
are refined, and after a few counts every cut is known within the tolerance.
Only then do the texts move, once, straight to their place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunning.llm.tables import read_table
from dunning.operators.scan import stable

#: Candidate keys that one count tests, at least; each cut gets 16 or more.
PROBES = 4096
#: Bytes of text that one task sorts, about.
PART_BYTES = 256 << 20
_LOW, _HIGH = -(1 << 63), (1 << 63) - 1


def mixed_key(doc_id: Column, text: Column) -> Column:
    """A place for each row: 32 bits from its text, so that copies are neighbours, then 32 from its id.

    Even a text that fills a large part of the corpus can so be cut anywhere.
    """
    half = F.lit((1 << 32) - 1).cast("bigint")
    return F.shiftleft(F.xxhash64(text), 32).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(half))


def _count_below(probes: np.ndarray):
    """Bytes and rows of this partition between neighbouring probes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch.column("key").to_numpy(), side="right")
            np.add.at(size, at, batch.column("size").to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.record_batch({"gap": used, "size": size[used], "n": rows[used]})

    return run


def find_cuts(keys: DataFrame, parts: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys that cut ``keys`` (columns key, size) into ``parts`` of equal size, and the rows below each.

    A row belongs below a cut when its key is smaller. Each cut misses its exact
    place by at most ``tolerance`` of a part, or by half of the rows that share one key.
    """
    size, n = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    wanted = np.arange(1, parts) * (size / parts)
    # For each cut the tightest known keys around it, each with the size and the rows below it.
    low = np.tile(np.array([[_LOW], [0], [0]], np.int64), parts - 1)
    high = np.tile(np.array([[_HIGH], [size], [n]], np.int64), parts - 1)
    while True:
        width = high[0].astype(np.float64) - low[0]
        near = np.minimum(wanted - low[1], high[1] - wanted) <= tolerance * size / parts
        open_cuts = np.flatnonzero(~near & (high[2] - low[2] > 1) & (high[0].view(np.uint64) - low[0].view(np.uint64) > 1))
        if not len(open_cuts):
            break
        each = max(16, PROBES // len(open_cuts))
        steps = (width[open_cuts, None] / (each + 1)) * np.arange(1, each + 1)
        probes = low[0][open_cuts, None] + np.maximum(steps, 1).astype(np.uint64).view(np.int64)
        probes = np.unique(probes[(probes > low[0][open_cuts, None]) & (probes < high[0][open_cuts, None])])
        counted = keys.mapInArrow(_count_below(probes), "gap long, size long, n long").groupBy("gap").agg(F.sum("size"), F.sum("n"))
        below = np.zeros((3, len(probes) + 1), np.int64)
        for gap, bytes_there, rows_there in counted.collect():  # at most one row for each probe
            below[1:, gap] = bytes_there, rows_there
        below = np.cumsum(below, axis=1)[:, :-1]
        below[0] = probes
        after = np.searchsorted(below[1], wanted[open_cuts], side="right")
        for cut, i in zip(open_cuts.tolist(), after.tolist(), strict=True):
            if i > 0 and below[0, i - 1] > low[0, cut]:
                low[:, cut] = below[:, i - 1]
            if i < len(probes) and below[0, i] < high[0, cut]:
                high[:, cut] = below[:, i]
    nearer = np.where(wanted - low[1] <= high[1] - wanted, low, high) if parts > 1 else low
    return nearer[0], nearer[2]


def shard_by_bytes(docs: DataFrame, shards: int = 8, tolerance: float = 0.001) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards that hold equally many bytes.

    A row counts its text's UTF-8 bytes plus one; NULL counts as the empty text.
    ``docs`` has ``doc_id`` (bigint) and ``text``. Returns all its columns and
    ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0,
    without gaps), which replace columns of these names. Shards differ from an
    equal share by ``tolerance`` of it, or by the one text that lies on a cut.
    Sources are mixed, and copies of one text are neighbours. Rows with the same
    id and text, or the same text and no id, stay in one shard, in any order. An
    empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    key, size = mixed_key(F.col("doc_id"), F.col("text")), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    keys = stable(docs.select(key.alias("key"), size.alias("size")), "keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    in_each = 1 + int(total // (shards * PART_BYTES))  # parts that are sorted on their own
    cuts, below = find_cuts(keys, shards * in_each, tolerance)

    @F.arrow_udf("int")
    def part_of(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, key.to_numpy(), side="right").astype(np.int32))

    first = np.concatenate([[0], below])
    parts = docs.sparkSession.createDataFrame(
        [(i, i // in_each, int(first[i] - first[i - i % in_each])) for i in range(len(first))], "_part int, shard int, _first long"
    )
    place = F.row_number().over(Window.partitionBy("_part").orderBy("_key", "doc_id"))
    dealt = docs.withColumn("_key", key).withColumn("_part", part_of("_key")).withColumn("_place", place)
    # One row for each part, as many as tasks that sort them.
    return dealt.join(F.broadcast(parts), "_part").select(*docs.columns, "shard", (F.col("_first") + F.col("_place") - 1).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each of the ``documents`` in eight shards of equal bytes."""
    return shard_by_bytes(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
