"""Group documents of similar length into batches of a token budget, with as little padding as can be."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.tables import read_table
from dunning.operators.scan import running_totals, stable

#: Lengths are counted exactly up to this, then in 128 steps for each doubling.
EXACT_LENGTHS = 128


def white_space_tokens(text: Column) -> Column:
    """Words of a text plus one end mark; NULL and blank texts have the end mark alone."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), "")
    return (F.size(words) + 1).cast("bigint")


def bucket_widths(longest: np.ndarray, count: np.ndarray, total: np.ndarray, buckets: int) -> np.ndarray:
    """Widths of at most ``buckets`` buckets that minimise padding, by dynamic programming.

    The histogram's bins, shortest first, have the given longest length, number
    of documents and sum of lengths. Each bucket takes consecutive bins and is
    as wide as its longest document.
    """
    n, t = np.concatenate([[0], np.cumsum(count)]).astype(float), np.concatenate([[0], np.cumsum(total)]).astype(float)
    bins = len(longest)
    # padding[i, j]: of one bucket with the bins i to j - 1.
    padding = longest[None, :] * (n[None, 1:] - n[:-1, None]) - (t[None, 1:] - t[:-1, None])
    padding = np.where(np.arange(bins)[:, None] <= np.arange(bins)[None, :], padding, np.inf)
    best, cuts = padding[0], []
    for _ in range(min(buckets, bins) - 1):
        options = np.concatenate([[0.0], best[:-1]])[:, None] + padding
        cuts.append(options.argmin(axis=0))
        best = options.min(axis=0)
    widths, last = [], bins - 1
    for cut in reversed(cuts):
        widths.append(longest[last])
        last = cut[last] - 1
        if last < 0:
            break
    if last >= 0:
        widths.append(longest[last])
    return np.array(sorted(set(widths)), np.int64)


def pack_by_length(docs: DataFrame, buckets: int = 16, budget: int = 65_536, length: Column | None = None) -> DataFrame:
    """Put every document into a batch of its length bucket.

    ``docs`` has ``doc_id`` and, unless ``length`` gives the number of tokens,
    ``text``; other columns are not looked at. Bucket widths come from the
    histogram of all lengths. A batch of a bucket holds as many documents as fit
    ``budget`` when padded to the bucket's width; a longer document is a batch
    of its own. Only the last batch of a bucket may have room left.

    Returns ``doc_id``, ``n_tokens``, ``width``, ``batch`` (number within the
    width) and ``slot`` (place in the batch). Documents are mixed by a hash of
    their id, so neighbours in the corpus do not share a batch. An empty table
    gives an empty result.
    """
    tokens = white_space_tokens(F.col("text")) if length is None else length
    lengths = stable(docs.select("doc_id", tokens.cast("bigint").alias("n_tokens")), "lengths")
    step = F.expr(f"shiftleft(1L, greatest(0, length(bin(n_tokens)) - length(bin({EXACT_LENGTHS}L))))")
    bins = (
        lengths.groupBy(F.ceil(F.col("n_tokens") / step) * step)
        .agg(F.max("n_tokens").alias("longest"), F.count(F.lit(1)).alias("n"), F.sum("n_tokens").alias("total"))
        .select("longest", "n", "total")
        .orderBy("longest")
        .collect()  # 128 rows for each doubling of the longest length at most
    )
    if not bins:
        return lengths.selectExpr("doc_id", "n_tokens", "n_tokens AS width", "n_tokens AS batch", "n_tokens AS slot")
    widths = bucket_widths(*np.array(bins, np.int64).T, buckets)
    width = F.coalesce(*[F.when(F.col("n_tokens") <= int(w), int(w)) for w in widths]).cast("bigint")
    placed = running_totals(
        lengths.withColumn("width", width), [F.xxhash64("doc_id"), F.col("doc_id")], {"place": F.lit(1)}, segment=["width"]
    )
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("width")))
    return placed.select(
        "doc_id",
        "n_tokens",
        "width",
        F.floor(F.col("place") / room).cast("bigint").alias("batch"),
        (F.col("place") % room).cast("bigint").alias("slot"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length-bucketed batches of all ``documents``."""
    return pack_by_length(read_table(spark, folder, "documents"))
