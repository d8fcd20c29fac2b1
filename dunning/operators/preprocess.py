"""Model preprocessing, fitted on training rows only.

Numeric features: fill NULLs with the training median, then standardise with
the training mean and population deviation (scale 1 for a constant column).
Categorical features: fill NULLs with the most frequent training value, then
one indicator per training category in code point order (unseen values give
all zeros). A feature with no training value at all is dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.operators.categories import category_table, look_up
from dunning.operators.quantiles import approx_quantiles, exact_quantiles, quantiles_of_parts
from dunning.operators.scan import global_rank, running_totals, stable
from dunning.schema import (
    CATEGORICAL_FEATURES,
    FEATURE_COLUMNS,
    ID_COLUMNS,
    LABEL,
    NUMERIC_FEATURES,
    TRAIN_CUTOFF,
)


def split_column(cutoff: dt.date = TRAIN_CUTOFF) -> Column:
    """'train' before the cutoff, 'test' on or after it, NULL without a date."""
    d = F.col("invoice_date")
    return F.when(d < F.lit(cutoff), "train").when(d >= F.lit(cutoff), "test")


def feature_roles(schema: T.StructType, label: str = LABEL, excluded: tuple[str, ...] = tuple(ID_COLUMNS)):
    """(column, role, position) for every column, from types alone.

    Integer, decimal and floating columns other than the label are numeric;
    strings other than the excluded ids are categorical; dates, booleans and
    the ids are excluded. Positions number numeric features first, then
    categorical ones, each in table order.
    """
    numeric, categorical, roles = [], [], {}
    for f in schema.fields:
        if f.name == label:
            roles[f.name] = "label"
        elif isinstance(f.dataType, T.NumericType):
            roles[f.name] = "numeric"
            numeric.append(f.name)
        elif isinstance(f.dataType, T.StringType) and f.name not in excluded:
            roles[f.name] = "categorical"
            categorical.append(f.name)
        else:
            roles[f.name] = "excluded"
    positions = {c: i + 1 for i, c in enumerate(numeric + categorical)}
    return [(f.name, roles[f.name], positions.get(f.name)) for f in schema.fields]


def training_order() -> list[Column]:
    """Row order of training: order_id, then every other feature column in
    table order, ascending, NULLs last. Only identical rows tie."""
    return [F.col(c).asc_nulls_last() for c in FEATURE_COLUMNS]


def numeric_medians(train: DataFrame, features: list[str] = NUMERIC_FEATURES) -> dict[str, float | None]:
    """Exact median of each feature's non-NULL training values (None if none)."""
    q = exact_quantiles(train, features, [0.5])
    return {f: q[f][0.5] for f in features}


def approx_numeric_medians(train: DataFrame, features: list[str] = NUMERIC_FEATURES, accuracy: int = 10_000):
    """Sketch-based medians for very large training sets: each is an actual
    value within n / accuracy ranks of the median."""
    q = approx_quantiles(train, features, [0.5], accuracy)
    return {f: q[f][0] for f in features}


def standardize_stats(train: DataFrame, medians: dict[str, float | None]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (1 when 0) of each kept feature after filling."""
    kept = [f for f, m in medians.items() if m is not None]
    if not kept:
        return {}
    filled = {f: F.coalesce(F.col(f).cast("double"), F.lit(medians[f])) for f in kept}
    row = train.agg(
        *[F.avg(filled[f]).alias(f"m_{f}") for f in kept],
        *[F.stddev_pop(filled[f]).alias(f"s_{f}") for f in kept],
    ).first()
    return {f: (row[f"m_{f}"], row[f"s_{f}"] if row[f"s_{f}"] else 1.0) for f in kept}


def categorical_modes(train: DataFrame, features: list[str] = CATEGORICAL_FEATURES) -> dict[str, str | None]:
    """Most frequent non-NULL training value of each feature; ties go to the
    smallest value in code point order; None when a feature has no value.
    One row per feature leaves the aggregation, however many values there are."""
    best = category_table(train, features).groupBy("feature").agg(F.min(F.struct(-F.col("rows"), "value")).alias("best"))
    found = {r["feature"]: r["best"]["value"] for r in best.collect()}
    return {f: found.get(f) for f in features}


def vocabulary_positions(train: DataFrame, kept_numeric: list[str]) -> DataFrame:
    """Design positions (feature, value, position) as a table: the numeric
    features, then every training category value, by feature and code point."""
    spark = train.sparkSession
    numeric = spark.createDataFrame([(f, None, i) for i, f in enumerate(kept_numeric, 1)], "feature string, value string, position int")
    at = F.array_position(F.array(*[F.lit(f) for f in CATEGORICAL_FEATURES]), F.col("feature"))
    ranked = global_rank(category_table(train).select("feature", "value"), [at.asc(), F.col("value").asc()], "position")
    return numeric.union(ranked.select("feature", "value", (F.col("position") + len(kept_numeric)).cast("int")))


def fold_medians(train: DataFrame, left_out: list[int], features: list[str]) -> list[dict[str, float | None]]:
    """:func:`numeric_medians` of the rows outside each fold of ``left_out`` (-1 for all rows)."""
    parts = [F.lit(True) if f < 0 else F.col("fold") != f for f in left_out]
    return [{f: q[f][0.5] for f in features} for q in quantiles_of_parts(train, features, [0.5], parts)]


def fold_stats(train: DataFrame, medians: list[dict[str, float | None]], left_out: list[int]) -> list[dict[str, tuple[float, float]]]:
    """:func:`standardize_stats` of the rows outside each fold, in one pass."""
    wanted = {}
    for i, (f, median) in enumerate(zip(left_out, medians, strict=True)):
        for feature, m in median.items():
            if m is not None:
                filled = F.coalesce(F.col(feature).cast("double"), F.lit(m))
                wanted[i, feature] = filled if f < 0 else F.when(F.col("fold") != f, filled)
    row = train.agg(F.lit(0), *[g(x) for x in wanted.values() for g in (F.avg, F.stddev_pop)]).first()[1:]
    found: list[dict[str, tuple[float, float]]] = [{} for _ in left_out]
    for (i, feature), mean, scale in zip(wanted, row[::2], row[1::2], strict=True):
        found[i][feature] = (mean, scale or 1.0)
    return found


def design_long(rows: DataFrame, train: DataFrame) -> DataFrame:
    """(split, row_number, position, value) of each row's design under the
    statistics of ``train``: a row per numeric feature and per category value
    that has a position. ``rows`` has ``split`` and ``row_number``."""
    medians = numeric_medians(train)
    stats = standardize_stats(train, medians)
    modes = categorical_modes(train)
    positions = vocabulary_positions(train, list(stats)).where("value is not null")
    table = positions.join(category_table(train), ["feature", "value"])
    numbers = [F.coalesce(F.col(f).cast("double"), F.lit(medians[f])) for f in stats]
    entries = [
        F.struct(F.lit(i).alias("position"), ((x - F.lit(mean)) / F.lit(scale)).alias("value"))
        for i, (x, (mean, scale)) in enumerate(zip(numbers, stats.values(), strict=True), 1)
    ]
    kept = [f for f, mode in modes.items() if mode is not None]
    filled = rows.select("split", "row_number", F.array(*entries).alias("numbers"), *[F.coalesce(f, F.lit(modes[f])).alias(f) for f in kept])
    found = look_up(filled, stable(table, "positions"), kept, "position", "_p_")
    categories = [F.struct(F.col(f"_p_{f}").alias("position"), F.lit(1.0).alias("value")) for f in kept]
    both = F.concat("numbers", F.array(*categories)) if kept else F.col("numbers")
    return (
        found.select("split", "row_number", F.explode(both).alias("e"))
        .where("e.position is not null")
        .select("split", "row_number", F.col("e.position").cast("int").alias("position"), F.col("e.value").alias("value"))
    )


def number_rows(rows: DataFrame) -> DataFrame:
    """Add ``row_number`` in training order (distributed global rank)."""
    return global_rank(rows, training_order(), "row_number")


def class_weights(train: DataFrame, label: str = LABEL) -> list[tuple[int, int, float]]:
    """(label, rows, weight) per class present: weight = n / (c * rows)."""
    counts = [(r[label], r["count"]) for r in train.groupBy(label).count().collect()]
    n = sum(c for _, c in counts)
    c = len(counts)
    return sorted((lab, rows, n / (c * rows)) for lab, rows in counts)


def _fold_ends(sizes: dict[int, int], first: int, k: int) -> dict[int, list[int]]:
    """For each class the number of its rows in folds 0 to i, for every i.

    Class c with n_c rows gives fold i n_c div k rows, plus one when
    (i - o) mod k < n_c mod k; o is 0 for the class that appears first and that
    class's size for the other.
    """
    too_small = [c for c in (0, 1) if sizes.get(c, 0) < k]
    if too_small:
        raise ValueError(f"classes {too_small} have fewer training rows than the {k} folds")
    ends, offset = {}, 0
    for c in sorted(sizes, key=lambda c: c != first):
        n, end = sizes[c], 0
        ends[c] = [end := end + n // k + ((i - offset) % k < n % k) for i in range(k)]
        offset += n
    return ends


def _first_class(train: DataFrame, label: str) -> int:
    return train.orderBy(*training_order()).select(label).first()[0]


def _fold_at(label: str, place: Column, ends: dict[int, list[int]]) -> Column:
    """The fold of the row with ``place`` rows of its class before it."""
    cases = [F.when((F.col(label) == c) & (place < end), i) for c, upto in ends.items() for i, end in enumerate(upto)]
    return F.coalesce(*cases).cast("int")


def stratified_folds(train: DataFrame, k: int = 3, label: str = LABEL) -> DataFrame:
    """Add ``row_number`` (training order) and ``fold`` (0..k-1).

    Each class fills the folds in consecutive runs in row order (for their
    sizes see :func:`_fold_ends`). Ranks within each class come from one
    distributed running count, never a per-class window. A fit needs no row
    numbers; :func:`calibration_folds` gives it the same folds without the sort.
    """
    sizes = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    ends = _fold_ends(sizes, _first_class(train, label) if sizes else 0, k)
    measures = {"row_number": F.lit(1)} | {f"_class{c}": (F.col(label) == c).cast("int") for c in ends}
    counted = running_totals(train, training_order(), measures, inclusive=True)
    place = F.coalesce(*[F.when(F.col(label) == c, F.col(f"_class{c}") - 1) for c in ends])
    return counted.withColumn("fold", _fold_at(label, place, ends)).drop(*[f"_class{c}" for c in ends])


def _at_or_below(pivots: list, value: Column, kind: str = "string") -> Column:
    """How many of the ascending ``pivots`` of type ``kind`` are at or below ``value``, by binary search. NULL has none."""
    table = F.lit(pivots).cast(f"array<{kind}>")
    steps = [1 << i for i in reversed(range(len(pivots).bit_length()))]
    further = lambda found, step: found + F.when(F.get(table, found + step - 1) <= value, step).otherwise(0)
    return F.aggregate(F.lit(steps).cast("array<int>"), F.lit(0), further)


def calibration_folds(train: DataFrame, k: int = 3, label: str = LABEL, ranges: int = 64) -> DataFrame:
    """Add the ``fold`` of :func:`stratified_folds` without sorting all rows.

    Some order ids cut the training order into about ``ranges`` ranges. Counting
    each class per range shows which ranges lie in one fold; only the few that a
    fold ends in are sorted. The ids chosen decide the work, not the result.
    """
    ids = train.select("order_id").where("order_id is not null").distinct()
    pivots = sorted(r.order_id for r in ids.orderBy(F.xxhash64("order_id"), "order_id").limit(ranges - 1).collect())
    last = len(pivots) + 1  # rows without an order id come last
    placed = train.withColumn("_range", F.when(F.col("order_id").isNull(), last).otherwise(_at_or_below(pivots, F.col("order_id"))))
    counts = {(r[label], r["_range"]): r["count"] for r in placed.groupBy(label, "_range").count().collect()}
    sizes: dict[int, int] = {}
    for (c, _), n in counts.items():
        sizes[c] = sizes.get(c, 0) + n
    ends = _fold_ends(sizes, _first_class(train, label) if sizes else 0, k)

    folds, before = {}, {}
    for c, upto in ends.items():
        seen = 0
        for i in range(last + 1):
            before[c, i], n = seen, counts.get((c, i), 0)
            fold = next((f for f, end in enumerate(upto) if seen < end), k - 1)
            folds[c, i] = fold if seen + n <= upto[fold] else None
            seen += n

    def by_class(find: Callable[[int], Column]) -> Column:
        return F.coalesce(*[F.when(F.col(label) == c, find(c)) for c in ends])

    def whole_fold(c: int) -> Column:
        """The fold of a row's range, told by the few order ids at which it changes; NULL where a fold ends."""
        fold = F.when(F.col("order_id").isNull(), F.lit(folds[c, last]).cast("int"))
        for i in range(last - 1):
            if folds[c, i] != folds[c, i + 1]:
                fold = fold.when(F.col("order_id") < pivots[i], F.lit(folds[c, i]).cast("int"))
        return fold.otherwise(F.lit(folds[c, last - 1]).cast("int"))

    whole = placed.withColumn("fold", by_class(whole_fold))
    cut = running_totals(whole.where("fold is null"), training_order(), {"_place": F.lit(1)}, segment=[label, "_range"])
    cut = cut.withColumn("fold", _fold_at(label, F.col("_place") + by_class(lambda c: F.get(F.lit([before[c, i] for i in range(last + 1)]), F.col("_range"))), ends))
    return whole.where("fold is not null").drop("_range").unionByName(cut.drop("_range", "_place"))
