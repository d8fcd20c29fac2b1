"""Global ranks and running totals without a single-partition window.

A window with no ``partitionBy`` sends every row to one task, and a window
partitioned by a skewed key (one customer, one label class) sends that whole
key to one task. Both break at scale. The operators here instead:

1. sort globally (range partitioning on the full order plus a tie-break
   column, so even exact copies of one row are spread over many partitions);
2. tag every row with its partition and its position inside it, and cut the
   lineage with a reliable checkpoint so the tags stay fixed if a task is rerun;
3. add up inside each partition where it is sorted, and carry over from
   earlier partitions what a small table with one row per partition holds.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

PART = "_scan_part"
POS = "_scan_pos"
TIE = "_scan_tie"
# monotonically_increasing_id keeps the row index inside a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the SparkContext or the session's ``spark.checkpoint.dir``. When
    neither names one, a folder under the SQL warehouse is used, which is shared
    storage on a cluster only if the warehouse is.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


_WRITTEN: list[str] = []
_SCOPE: ContextVar[list[str] | None] = ContextVar("temporary tables of this scope", default=None)


def temporary_path(spark: SparkSession, name: str) -> str:
    """A :func:`scratch_path` whose files are deleted when the current
    :func:`temporary_tables` scope ends, or else when this process exits."""
    path = scratch_path(spark, name)
    scope = _SCOPE.get()
    (_WRITTEN if scope is None else scope).append(path)
    return path


def _delete(paths: list[str]) -> None:
    sc = SparkContext._active_spark_context
    if sc is None:
        return
    conf = sc._jsc.hadoopConfiguration()
    while paths:
        hpath = sc._jvm.org.apache.hadoop.fs.Path(paths[-1])
        hpath.getFileSystem(conf).delete(hpath, True)
        paths.pop()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the intermediate tables written inside the ``with`` block at its
    end. For jobs that write their result inside it, such as a stream's batches;
    frames built inside must not be read afterwards."""
    token = _SCOPE.set([])
    try:
        yield
    finally:
        paths = _SCOPE.get()
        _SCOPE.reset(token)
        _delete(paths)


def _remove_written_tables() -> None:
    """Delete the intermediate tables this process wrote, once it is done."""
    try:
        _delete(_WRITTEN)
    except Exception:  # the session may already be gone
        return


atexit.register(_remove_written_tables)


def stable(df: DataFrame, name: str = "scan") -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint: the written rows, not a
    recomputation, are what later jobs see, even if executors are lost. A
    columnar table is cheaper to write and read than serialised row blocks.
    The table is an intermediate result: persisted frames may read it for the
    rest of the run, and it is deleted when its :func:`temporary_tables` scope
    or the Python process ends.
    """
    spark = df.sparkSession
    path = temporary_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def sorted_partitions(df: DataFrame, order: list[Column]) -> DataFrame:
    """Sort ``df`` globally by ``order`` and tag each row with its partition
    (``_scan_part``) and its 0-based position inside it (``_scan_pos``).

    A tie-break on a per-row id is appended so identical rows can fall into
    different partitions; rows equal in ``order`` are interchangeable for every
    caller. The result is checkpointed, so the tags survive recomputation.
    """
    ordered = df.withColumn(TIE, F.monotonically_increasing_id()).orderBy(*order, F.col(TIE).asc())
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias(PART),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_INDEX_MASK)).alias(POS),
    ).drop(TIE)
    return stable(tagged)


def _partition_offsets(tagged: DataFrame) -> DataFrame:
    """Rows before each partition of a tagged frame; one row per partition."""
    sizes = tagged.groupBy(PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank (bigint) following ``order``; ties take distinct ranks.

    The only full shuffle is the range sort. Per-partition row counts (one row
    per partition) are prefix-summed and broadcast back.
    """
    tagged = sorted_partitions(df, order)
    offsets = _partition_offsets(tagged)
    ranked = tagged.join(F.broadcast(offsets), PART)
    return ranked.withColumn(name, (F.col("_offset") + F.col(POS) + 1).cast("bigint")).drop(
        PART, POS, "_offset"
    )


def running_totals(
    df: DataFrame,
    order: list[Column],
    measures: dict[str, Column],
    segment: list[Column | str] | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """For each row, add the sum of every measure over the rows before it.

    Rows are taken in ``order``; with ``segment`` the sums restart for each
    distinct value of those columns (which must not be NULL). With
    ``inclusive`` the row's own measure is included. Each new column is named
    after its key in ``measures`` and is 0, never NULL, when nothing precedes.

    Measures are whole numbers; NULL counts as 0. Whole rows are shuffled once,
    by the sort, with nothing added but a tie-break: each task works out the
    measures and adds up its partition in the stage that sorts it.
    Only the segment that a partition begins with can have rows before it, in
    earlier partitions; what they add is one row for each partition. So work is
    balanced whatever the skew, as a large segment is split like any other.
    """
    segment, names = [F.col(s) if isinstance(s, str) else s for s in segment or []], list(measures)
    own = [F.coalesce(measures[k].cast("bigint"), F.lit(0)).alias(f"_m_{k}") for k in names]
    key = F.xxhash64(*segment) if segment else F.lit(0).cast("bigint")
    base = df.withColumn(TIE, F.monotonically_increasing_id())
    ordered = base.orderBy(*[s.asc() for s in segment], *order, F.col(TIE).asc()).select(*df.columns, *own, key.alias("_key"))
    upto = _running_sums("_key", *[f"_m_{k}" for k in names])
    tagged = stable(ordered.select("*", F.spark_partition_id().alias(PART), F.monotonically_increasing_id().alias(POS), upto.alias("_upto")))

    ends = tagged.groupBy(PART).agg(F.min_by("_key", POS), F.max_by(F.struct("_key", "_upto"), POS))
    carried, last, before = [], None, np.zeros(len(names), np.int64)
    for part, first, end in sorted(ends.collect(), key=lambda row: row[0]):  # one row for each partition
        before = before if last == first else np.zeros(len(names), np.int64)
        carried.append((part, before.tolist()))
        alone, *totals = end["_upto"]
        last, before = end["_key"], np.array(totals) + (before if alone else 0)
    carry = df.sparkSession.createDataFrame(carried, f"{PART} int, _carry array<bigint>")
    joined = tagged.join(F.broadcast(carry), PART)
    begins = F.get("_upto", F.lit(0)) == 1
    sums = [
        F.get("_upto", F.lit(i + 1)) + F.when(begins, F.get("_carry", F.lit(i))).otherwise(0) - (0 if inclusive else F.col(f"_m_{k}"))
        for i, k in enumerate(names)
    ]
    return joined.select(*df.columns, *[x.alias(k) for x, k in zip(sums, names, strict=True)])


@F.arrow_udf(ArrayType(LongType()))
def _running_sums(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """For each row of a sorted partition: 1 in the partition's first segment, else 0,
    and the measures summed over the row's segment so far, the row included."""
    last, held, begins = None, None, 1
    for key, *measures in batches:
        keys, values = key.to_numpy(), np.column_stack([m.to_numpy() for m in measures])
        if not len(keys):
            yield pa.array([], pa.list_(pa.int64()))
            continue
        new = np.append(last is not None and keys[0] != last, keys[1:] != keys[:-1])
        # Sums restart by taking off what the batch had summed before the row's segment.
        before = np.vstack([np.zeros((1, values.shape[1]), np.int64) if held is None else -held, (np.cumsum(values, axis=0) - values)[new]])
        segment = np.cumsum(new)
        sums = np.cumsum(values, axis=0) - before[segment]
        first = begins * (segment == 0)
        last, held, begins = keys[-1], sums[-1:], int(first[-1])
        rows = np.column_stack([first, sums]).astype(np.int64)
        yield pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())
