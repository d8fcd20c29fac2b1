"""Reading the feature view, or any query over it, from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """Read a table, view or SELECT statement over JDBC.

    A statement starting with SELECT is sent as a subquery. With a numeric
    ``partition_column`` and bounds, Spark issues ``num_partitions`` range
    queries in parallel instead of one. Credentials and driver settings go in
    ``options`` (for example ``user``, ``password``, ``driver``, ``fetchsize``).
    """
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("dbtable", f"({table_or_query}) AS q")
    else:
        reader = reader.option("dbtable", table_or_query)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
