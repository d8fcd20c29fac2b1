"""One spelling for each category value of the payment log, and ids without white space around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning.operators.categories import category_table, look_up
from dunning.operators.scan import stable

IDS = ["order_id", "customer_id"]
#: Categories whose spellings are united. Gateway results are not: only exactly 'success' is one.
SPELLED = ["provider", "payment_method", "currency", "country", "device", "transaction_type"]
#: Unicode white space, as the inside of a character class.
WHITE = r"\p{Z}\t-\r\x{85}"


def trimmed(text: Column | str) -> Column:
    """Text without Unicode white space around it; NULL when nothing is left."""
    return F.nullif(F.regexp_replace(text, f"^[{WHITE}]+|[{WHITE}]+$", ""), F.lit(""))


def spellings(log: DataFrame, features: list[str]) -> DataFrame:
    """(feature, value, rows, spelling) for each distinct value of trimmed columns.

    Values that agree in lower case without white space, '-' and '_' share the
    spelling that most rows have, the smallest of equally frequent ones. Where
    nothing is left of a value, its spelling is NULL.
    """
    counted = stable(category_table(log, features), "spellings")
    keyed = counted.withColumn("key", F.lower(F.regexp_replace("value", rf"[{WHITE}\-_]+", "")))
    best = keyed.groupBy("feature", "key").agg(F.min(F.struct(-F.col("rows"), "value"))["value"].alias("spelling"))
    chosen = F.when(F.col("key") != "", F.col("spelling")).alias("spelling")
    return stable(keyed.join(best, ["feature", "key"]).select("feature", "value", "rows", chosen), "spellings")


def clean_transactions(log: DataFrame) -> DataFrame:
    """Trim the ids and unite the spellings of the categories, row by row; other columns stay.

    The vocabulary is counted over the whole log. Cleaning a clean log changes nothing.
    """
    tidy = log.withColumns({c: trimmed(c) for c in IDS + SPELLED})
    found = look_up(tidy, spellings(tidy, SPELLED), SPELLED, "spelling", "_as_")
    return found.select(*[F.col(f"_as_{c}").alias(c) if c in SPELLED else F.col(c) for c in log.columns])
