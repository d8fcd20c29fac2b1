"""CSV exports of scored invoices."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame

from dunning.schema import REPORT_COLUMNS


def priority_csv_name(run_ts: dt.datetime) -> str:
    """File name of a batch export: scored_invoices_YYYYMMDD_HHMM."""
    return f"scored_invoices_{run_ts.strftime('%Y%m%d_%H%M')}"


# Text is written as it is, and reads back unchanged with these options.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_ordered_csv(df: DataFrame, path: str, order_column: str, columns: list[str]) -> str:
    """Write ``columns`` of ``df`` as CSV with a header, rows in ``order_column`` order.

    The part files, read in name order, hold the whole export in order. The
    sort deals rows by range, so no single task merges them. An existing
    ``path`` is an error, never replaced.
    """
    df.orderBy(order_column).select(*columns).write.options(**CSV_OPTIONS).csv(path)
    return path


def write_priority_csv(scored: DataFrame, out_dir: str, run_ts: dt.datetime | None = None) -> str:
    """Write every scored row's 12 report columns in export order to
    ``out_dir/scored_invoices_YYYYMMDD_HHMM``; the folder is created if missing."""
    run_ts = run_ts or dt.datetime.now()
    path = os.path.join(out_dir, priority_csv_name(run_ts))
    return write_ordered_csv(scored, path, "export_position", REPORT_COLUMNS)


def write_scored_csv(scored: DataFrame, path: str, order_column: str = "rank") -> str:
    """Write every scored row with all its columns, in rank order."""
    return write_ordered_csv(scored, path, order_column, scored.columns)


def write_features_csv(features: DataFrame, path: str, file_rows: int = 1_000_000) -> str:
    """Write a feature table as CSV with a header, to be read back by ``read_features_csv``.

    A file with line breaks in its cells is read by one task, so no file holds
    more than ``file_rows`` rows. An existing ``path`` is an error.
    """
    features.write.options(maxRecordsPerFile=file_rows, **CSV_OPTIONS).csv(path)
    return path
