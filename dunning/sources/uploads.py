"""Uploaded feature files: every cell arrives as text.

Uploads come from analysts, so they are dirty: stray header lines, repeats,
'NaN' amounts, day-first dates, '2.0' counts. Reading them never drops a row
and never fails on a cell; a cell that does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.functions.parsing import (
    empty_as_null,
    parse_amount,
    parse_binary_label,
    parse_flag,
    parse_iso_date,
    parse_number,
    parse_whole,
)
from dunning.schema import FEATURE_SCHEMA, LABEL
from dunning.sources.exports import CSV_OPTIONS
from dunning.sources.transactions import spread


def _typed(name: str, data_type: T.DataType, text: Column) -> Column:
    cell = empty_as_null(text)
    if name == LABEL:
        return parse_binary_label(cell)
    if isinstance(data_type, T.StringType):
        return cell
    if isinstance(data_type, T.DecimalType):
        return parse_amount(cell)
    if isinstance(data_type, T.IntegerType):
        return parse_whole(cell)
    if isinstance(data_type, T.DoubleType):
        return parse_number(cell)
    if isinstance(data_type, T.DateType):
        return parse_iso_date(cell)
    if isinstance(data_type, T.BooleanType):
        return parse_flag(cell)
    raise TypeError(f"no text parser for {data_type}")


def type_uploaded_features(text: DataFrame) -> DataFrame:
    """Apply the 22-column feature layout, by column name, to a frame of text.

    Text columns keep their exact text ('NA' stays 'NA', '007' stays '007');
    numbers and dates are parsed after trimming; an empty cell is NULL.
    Columns missing from the upload are left out, so a later feature check
    can name them; extra columns are kept as they are.
    """
    present = set(text.columns)
    cols = [
        _typed(f.name, f.dataType, F.col(f.name).cast("string")).alias(f.name)
        for f in FEATURE_SCHEMA.fields
        if f.name in present
    ]
    known = {f.name for f in FEATURE_SCHEMA.fields}
    extra = [F.col(c) for c in text.columns if c not in known]
    return text.select(*cols, *extra)


def read_uploaded_features(spark: SparkSession, path: str) -> DataFrame:
    """Read an uploaded feature file stored as Parquet text columns."""
    return type_uploaded_features(spread(spark.read.parquet(path)))


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an uploaded CSV with a header: every cell is read as text (no
    type inference, so 'NA' and '007' survive), then typed like any upload.
    A quoted cell may hold commas, quotes and line breaks."""
    text = spark.read.options(multiLine=True, inferSchema=False, **CSV_OPTIONS).csv(path)
    return type_uploaded_features(text)
