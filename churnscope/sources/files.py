"""File and database sources and sinks.

CSV is read with a declared schema, never inferred, so zip codes keep
their leading zeros and a file's content cannot change column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Text is kept exactly: no trimming; an unquoted empty field is null and a
# quoted empty field ("") is the empty string.
_KEEP_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_NULL_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Reads headered CSV under ``schema``. A missing path is an error."""
    reader = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
              .options(**_KEEP_TEXT).option("nullValue", _NULL_MARK).option("emptyValue", ""))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, **options) -> None:
    """Writes headered CSV, replacing ``path``. Nulls become empty fields;
    decimals keep their declared scale (money with two decimals)."""
    writer = df.write.mode("overwrite").option("header", True).options(**_KEEP_TEXT).option("emptyValue", '""')
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Reads the result of ``query`` from a JDBC database.

    With ``partition_column`` and bounds the query runs as ``num_partitions``
    parallel range reads, one per task; without them it is a single read.
    Credentials and the driver class go in ``properties``.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.option("query", query).load()
    if lower_bound is None or upper_bound is None:
        raise ValueError("partitioned reads need lower_bound and upper_bound")
    return (
        reader.option("dbtable", f"({query}) AS q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions)
        .load()
    )
