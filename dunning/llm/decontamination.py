"""Find benchmark passages in documents by a prefix-filtered set join, in SQL functions alone.

An item's window of words occurs in a document only if all of its shingles do.
Shingles are ordered by how rare they are in the corpus, and the rarest one of
each window, its necessary prefix, is all that is joined. What remains is
bounded by position and length, then confirmed word for word by the shingles
that cover the window.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.tables import read_table
from dunning.operators.scan import stable

SHINGLE = 5


def benchmark_words(text: Column) -> Column:
    """Words of ASCII letters and digits and of any other characters beyond ASCII; A-Z count as a-z."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _shingles(table: DataFrame, width: int, keep: list[str]) -> DataFrame:
    """One row per run of ``width`` words: the columns ``keep``, its position ``at`` and its hash ``shingle``."""
    parts = ", ".join(f"words[i + {k}]" for k in range(width))
    runs = F.expr(f"transform(sequence(0, size(words) - {width}), i -> xxhash64({parts}))")
    return table.where(F.size("words") >= width).select(*keep, F.posexplode(runs).alias("at", "shingle"))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Mark the documents that hold a window of ``window`` consecutive words of a benchmark item.

    ``docs`` has ``doc_id`` (unique) and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are not looked at. An item of fewer words, but not
    none, is one window. ``window`` is at most two shingles, 10 words, so that a
    window's first and last shingle cover all of it. Returns one row per
    document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``items`` (sorted ids of the items found, as strings) and ``contaminated``.
    Items may share an id, and an item without one hits but is not listed. NULL
    texts have no words, and empty tables give no hits or no rows.
    """
    if not 1 <= window <= 2 * SHINGLE:
        raise ValueError(f"window must be from 1 to {2 * SHINGLE} words, not {window}")
    docs = docs.select("doc_id", benchmark_words(F.col("text")).alias("words")).where(F.col("doc_id").isNotNull())
    items = items.select("item_id", benchmark_words(F.col("text")).alias("words")).where("size(words) > 0")
    items = items.withColumn("item", F.xxhash64("words"))  # the id may stand for several texts
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    # Windows shorter than a shingle are one short shingle each; at most SHINGLE - 1 such widths exist.
    short = [r[0] for r in items.where(f"length < {SHINGLE}").select("length").distinct().collect()]
    widths = sorted({SHINGLE, *short})

    tokens = None
    for width in widths:
        fits = items.where(F.least("length", F.lit(SHINGLE)) == width).withColumn("item_words", F.size("words"))
        part = _shingles(fits, width, ["item", "item_id", "length", "item_words"]).withColumn("width", F.lit(width))
        tokens = part if tokens is None else tokens.union(part)
    tokens = stable(tokens, "item-shingles")
    wanted = stable(tokens.select("shingle").distinct(), "wanted-shingles")

    found = None
    for width in widths:
        part = _shingles(docs.withColumn("n_words", F.size("words")), width, ["doc_id", "n_words"])
        part = part.join(wanted, "shingle").withColumn("width", F.lit(width))
        found = part if found is None else found.union(part)
    found = stable(found, "found-shingles")
    rarity = found.groupBy("shingle", "width").agg(F.count(F.lit(1)).alias("uses"))

    # Each window with its rarest shingle and the two that cover its first and last words.
    starts = F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - F.col("length") + F.col("width")), F.least("at", F.col("item_words") - F.col("length"))))
    uses = tokens.join(rarity, ["shingle", "width"], "left").select("*", starts.alias("start"))
    windows = (
        uses.groupBy("item", "item_id", "start", "length", "width", "item_words")
        .agg(
            F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "shingle", (F.col("at") - F.col("start")).alias("offset"))).alias("prefix"),
            F.min_by("shingle", "at").alias("head"),
            F.max_by("shingle", "at").alias("tail"),
        )
        .where("prefix.uses > 0")
        .groupBy("prefix.shingle", "prefix.offset", "width", "length", "head", "tail")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )
    placed = (
        found.join(windows, ["shingle", "width"])
        .withColumn("start", F.col("at") - F.col("offset"))
        .where("start >= 0 and start + length <= n_words")
        .select("doc_id", "start", "length", "width", "head", "tail", "items")
    )
    heads = found.select("doc_id", "width", F.col("at").alias("start"), F.col("shingle").alias("head"))
    tails = found.select("doc_id", "width", F.col("at").alias("tail_at"), F.col("shingle").alias("tail"))
    confirmed = (
        placed.join(heads, ["doc_id", "width", "start", "head"], "left_semi")
        .withColumn("tail_at", F.col("start") + F.col("length") - F.col("width"))
        .join(tails, ["doc_id", "width", "tail_at", "tail"], "left_semi")
    )
    covered = F.expr(
        """aggregate(array_sort(collect_set(struct(start, start + length as stop))),
                     named_struct('upto', 0, 'words', 0L),
                     (seen, hit) -> named_struct('upto', greatest(seen.upto, hit.stop),
                                                 'words', seen.words + greatest(0, hit.stop - greatest(seen.upto, hit.start))),
                     seen -> seen.words)"""
    )
    hits = confirmed.groupBy("doc_id").agg(
        covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    return (
        docs.select("doc_id", F.size("words").cast("bigint").alias("n_words"))
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which of all ``documents`` hold ten consecutive words of a ``benchmark`` item."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
