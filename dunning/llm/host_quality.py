"""Text quality rules per document, and what their failures say about the host, in SQL functions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.tables import read_table
from dunning.operators.categories import look_up
from dunning.operators.scan import stable

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: A host is rejected when its shrunk failure rate is more than WORSE times that of the
#: usual host and more than LEAST_RATE, or when it is more than MAX_FAILURE_RATE.
WORSE, LEAST_RATE, MAX_FAILURE_RATE = 2.0, 0.2, 0.5


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Measure each whole text: the columns ``keep``, then counts of words, characters, symbols and repeats.

    Repeats inside a text are found by sorting it: each three-word window
    becomes one number, its hash above its position, so equal windows end up
    side by side. The hash keeps all bits that the positions leave free.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    split = docs.select(
        *keep,
        F.array_remove(F.split("text", r"[ \t\n\x0B\f\r]+"), "").alias("words"),
        F.length(F.translate("text", WHITE, "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
    ).withColumn("bits", F.length(F.bin(F.size("words").cast("bigint"))))
    measured = split.select(
        *keep,
        F.size("words").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        "bits",
        F.expr(
            """CASE WHEN size(words) < 3 THEN cast(array() AS array<bigint>) ELSE sort_array(transform(
                 sequence(0, size(words) - 3),
                 i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i)) END"""
        ).alias("windows"),
    )
    # Equal hashes side by side differ only in the position bits.
    twice = F.expr(
        """filter(windows, (w, i) -> coalesce(shiftright(w ^ get(windows, i - 1), bits) = 0, false)
                                  OR coalesce(shiftright(w ^ get(windows, i + 1), bits) = 0, false))"""
    )
    places = measured.withColumn("twice", twice).withColumn(
        "twice", F.expr("sort_array(transform(twice, w -> w & (shiftleft(1L, bits) - 1)))")
    )
    repeated = F.expr(
        """aggregate(twice, named_struct('last', -3L, 'words', 0L),
                     (seen, at) -> named_struct('last', at, 'words', seen.words + least(3L, at - seen.last)),
                     seen -> seen.words)"""
    )
    return places.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"))


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """Share of failed documents per ``host``, shrunk towards what hosts are usually like.

    The beta prior is fitted to the hosts' own rates by their mean and variance,
    less the variance that chance gives rates of so few documents. A host with
    few documents is therefore judged mostly by the others; where hosts differ by
    no more than chance, each has the mean. ``rejected`` compares the rate with
    the prior's mean.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("base_failed").cast("bigint")).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    mean, variance, chance = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))).first()
    mean = mean or 0.0
    own_variance = (variance or 0.0) - mean * (1 - mean) * (chance or 0.0)
    shrunk = F.lit(mean)
    if own_variance > 0:
        strength = max(mean * (1 - mean) / own_variance - 1, 1.0)
        shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    rejected = F.col("failure_rate") > min(MAX_FAILURE_RATE, max(LEAST_RATE, WORSE * mean))
    return hosts.select("host", "documents", "failures", shrunk.alias("failure_rate")).withColumn("rejected", rejected)


def judge_by_host(docs: DataFrame, host: str = "source") -> DataFrame:
    """Judge documents by their own text and by the record of their host (column ``host``).

    ``docs`` has ``doc_id``, ``text`` and the host column; others are not looked
    at. A document fails by itself with fewer than 50 words, or when over half
    of its words stand in three-word windows that the text repeats. It is kept
    if it passes and its host is not rejected (:func:`host_failure_rates`). NULL texts count as empty and fail; documents without
    a host are judged by themselves alone. Returns ``doc_id``, the measures of
    :func:`text_measures`, ``base_failed``, ``host_failure_rate`` and ``kept``.
    """
    texts = docs.select("doc_id", F.col(host).cast("string").alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = stable(text_measures(texts, ["doc_id", "host"]).withColumn("base_failed", failed), "measures")
    rates = stable(host_failure_rates(judged), "hosts")
    verdicts = rates.select(
        F.lit("host").alias("feature"), F.col("host").alias("value"), F.col("documents").alias("rows"), F.struct("failure_rate", "rejected").alias("verdict")
    )
    # A host may hold most documents, so they are not dealt by host.
    found = look_up(judged, verdicts, ["host"], "verdict", "_")
    kept = ~F.col("base_failed") & ~F.coalesce("_host.rejected", F.lit(False))
    return found.select(*[c for c in judged.columns if c != "host"], F.col("_host.failure_rate").alias("host_failure_rate"), kept.alias("kept"))


def documents_by_host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``, whose host is its source."""
    return judge_by_host(read_table(spark, folder, "documents")).drop("host_failure_rate")
